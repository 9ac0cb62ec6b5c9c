"""Exact quantiles for groups of any size.

Spark's `percentile` holds all the distinct values of a group in one task's memory. This module
counts and ranks them in parallel instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnotnull, when

from footfall.operators import ordered
from footfall.operators.reshape import value_counts
from footfall.operators.skew import lookup_join
from footfall.storage.scratch import materialize_if_large


def exact_quantiles(
    df: DataFrame,
    column: str,
    fractions: Mapping[str, float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles per group, with one column per named fraction (0.5 is the median).

    The q-quantile of n sorted non-null values lies at position q * (n - 1), interpolated linearly.
    Groups with only null values are omitted.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError("Quantile fractions must lie between 0 and 1")
    counts = value_counts(df, *group_by, column, condition=isnotnull(column))
    ranked = ordered.with_window_measures(
        materialize_if_large(counts),
        group_by,
        [column],
        {
            "_below": ordered.sum_before("row_count"),
            "_total": ordered.group_sum("row_count"),
        },
    )

    def get_value_at(position: Column) -> Column:
        return F.max(when(col("_below") <= position, col(column).cast("double")))

    def interpolate_quantile(fraction: float) -> Column:
        position = (col("_total") - 1) * float(fraction)
        low = get_value_at(floor(position))
        high = get_value_at(ceil(position))
        return low + (high - low) * F.max(position % 1)

    return ranked.groupBy(*group_by).agg(
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in fractions.items()
        )
    )


def with_group_quantiles(
    df: DataFrame,
    column: str,
    fractions: Mapping[str, float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add each group's exact quantiles to its rows, or nulls if the group has only null values."""
    quantiles = materialize_if_large(exact_quantiles(df, column, fractions, group_by))
    if not group_by:
        return df.withColumns(
            {name: quantiles.select(name).scalar() for name in fractions}
        )
    return lookup_join(df, quantiles, group_by, "left")
