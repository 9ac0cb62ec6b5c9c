"""Null-safe arithmetic, safe division and great-circle distances."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    lit,
    radians,
    sin,
    sqrt,
    try_divide,
    when,
)

from footfall.functions.columns import ColumnOrName, as_column

# Earth's radius in miles, and the miles-to-kilometers conversion factor.
EARTH_RADIUS_MILES = 3961
KM_PER_MILE = 1.60934


def safe_add(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Add the operands, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, (first, *others)))


def safe_subtract(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Subtract the other operands from the first, treating nulls as 0."""
    return reduce(operator.sub, map(or_zero, (first, *others)))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if an operand is null or the denominator is 0."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def or_zero(number: ColumnOrName) -> Column:
    """Coalesce null to 0."""
    return coalesce(number, lit(0))


def sum_money(amount: ColumnOrName, scale: int = 2) -> Column:
    """Aggregate amounts to an exact, maximum-precision decimal sum, or 0 if there are no values."""
    return or_zero(F.sum(amount)).cast(f"decimal(38,{scale})")


def haversine_distance(
    from_latitude: ColumnOrName,
    from_longitude: ColumnOrName,
    to_latitude: ColumnOrName,
    to_longitude: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance, in 'mi' or 'km', between two points given in degrees."""
    if unit not in ("mi", "km"):
        raise ValueError(f"Unknown unit {unit!r}; choose 'mi' or 'km'")
    radius = EARTH_RADIUS_MILES * (KM_PER_MILE if unit == "km" else 1)
    lat1 = radians(from_latitude)
    lat2 = radians(to_latitude)
    delta_lon = radians(to_longitude) - radians(from_longitude)
    hav_angle = _haversine(lat2 - lat1) + cos(lat1) * cos(lat2) * _haversine(delta_lon)
    # Clamp to 1: for antipodal points, rounding can give just over 1, where asin is undefined.
    return (
        2 * radius * asin(sqrt(when(hav_angle.between(1, 2), 1.0).otherwise(hav_angle)))
    )


def _haversine(angle: Column) -> Column:
    return F.pow(sin(angle / 2), 2)
