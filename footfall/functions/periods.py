"""Arithmetic on wall-clock timestamps (TIMESTAMP_NTZ) in units from seconds to years.

Spark's `date_trunc`, `timestampdiff`, `date_format` and `unix_timestamp` convert these values
through the session time zone, which shifts timestamps that fall in a daylight-saving gap. The
functions in this module avoid that conversion. Weeks start on Monday.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_add,
    date_sub,
    datediff,
    floor,
    lit,
    month,
    rpad,
    split_part,
    timestamp_add,
    to_date,
    trunc,
    year,
)

from footfall.functions.columns import ColumnOrName, as_column

TimestampLike = dt.date | dt.datetime | str | Column

_SECONDS_IN = {"second": 1, "minute": 60, "hour": 3600}
_DAYS_IN = {"day": 1, "week": 7}
_MONTHS_IN = {"month": 1, "quarter": 3, "year": 12}
UNITS = (*_SECONDS_IN, *_DAYS_IN, *_MONTHS_IN)

_MICROSECONDS_IN = {"seconds": 1_000_000, "milliseconds": 1_000, "microseconds": 1}
_EPOCH = "1970-01-01"
_MONDAY_BEFORE_EPOCH = "1969-12-29"


@dataclass(frozen=True)
class Interval:
    """A positive time interval, such as 7 days or 3 calendar months."""

    amount: int
    unit: str

    def __post_init__(self) -> None:
        _validate_unit(self.unit)
        if self.amount < 1:
            raise ValueError(f"A span must be positive, not {self.amount} {self.unit}")

    @classmethod
    def of(cls, interval: Interval | str) -> Interval:
        """Parse a string such as '7 days' or '1 month', or return an Interval unchanged."""
        if isinstance(interval, Interval):
            return interval
        parts = interval.lower().split()
        if len(parts) != 2 or not parts[0].isdecimal():
            raise ValueError(
                f"Expected a number and a unit, like '7 days', not {interval!r}"
            )
        return cls(int(parts[0]), parts[1].removesuffix("s"))

    def after(self, moment: ColumnOrName) -> Column:
        """Add this interval to `moment`."""
        return add_periods(moment, self.amount, self.unit)

    def before(self, moment: ColumnOrName) -> Column:
        """Subtract this interval from `moment`."""
        return add_periods(moment, -self.amount, self.unit)

    def block(self, moment: ColumnOrName) -> Column:
        """Return the time bucket index of `moment`, using this interval as the bucket width."""
        return floor(period_number(moment, self.unit) / self.amount)


def to_timestamp_ntz(value: TimestampLike) -> Column:
    """Cast a date, naive datetime, ISO string or expression to TIMESTAMP_NTZ."""
    column = value if isinstance(value, Column) else lit(str(value))
    return column.cast("timestamp_ntz")


def add_periods(moment: ColumnOrName, amount: int | Column, unit: str) -> Column:
    """Add periods to a timestamp. Adding months keeps the time and day, clamped to month end."""
    _validate_unit(unit)
    return timestamp_add(unit, lit(amount), to_timestamp_ntz(as_column(moment)))


def period_number(moment: ColumnOrName, unit: str) -> Column:
    """Return the index of the period containing `moment`; consecutive periods differ by one."""
    _validate_unit(unit)
    if unit in _SECONDS_IN:
        return floor(to_epoch_seconds(moment) / _SECONDS_IN[unit])
    if unit in _DAYS_IN:
        return floor(datediff(moment, lit(_MONDAY_BEFORE_EPOCH)) / _DAYS_IN[unit])
    return floor(((year(moment) - 1970) * 12 + month(moment) - 1) / _MONTHS_IN[unit])


def period_start(period_index: ColumnOrName, unit: str) -> Column:
    """Return the start timestamp of a period, given its index from `period_number`."""
    origin = _MONDAY_BEFORE_EPOCH if unit in _DAYS_IN else _EPOCH
    return add_periods(to_timestamp_ntz(origin), as_column(period_index), unit)


def truncate(moment: ColumnOrName, unit: str) -> Column:
    """Truncate `moment` to the start of its period."""
    return period_start(period_number(moment, unit), unit)


def first_day(moment: ColumnOrName, unit: str) -> Column:
    """Return the first date of the day, week, month, quarter or year containing `moment`."""
    _validate_unit(unit, (*_DAYS_IN, *_MONTHS_IN))
    return to_date(moment) if unit == "day" else trunc(moment, unit)


def last_day(moment: ColumnOrName, unit: str) -> Column:
    """Return the last date of the day, week, month, quarter or year containing `moment`."""
    start_date = first_day(moment, unit)
    if unit in _DAYS_IN:
        return date_add(start_date, _DAYS_IN[unit] - 1)
    return date_sub(add_months(start_date, _MONTHS_IN[unit]), 1)


def periods_between(start: ColumnOrName, end: ColumnOrName, unit: str) -> Column:
    """Count the period boundaries between two timestamps, e.g. 23:00 to 01:00 is one day."""
    return period_number(end, unit) - period_number(start, unit)


def nearest_midnight(moment: ColumnOrName) -> Column:
    """Round a timestamp to the nearest day; noon rounds up."""
    return truncate(add_periods(moment, 12, "hour"), "day")


def to_epoch_seconds(moment: ColumnOrName) -> Column:
    """Convert a UTC timestamp to Unix epoch seconds, rounding down."""
    elapsed = to_timestamp_ntz(as_column(moment)) - to_timestamp_ntz(_EPOCH)
    return floor(elapsed.cast("decimal(18,6)")).cast("bigint")


def from_epoch(epoch_time: ColumnOrName, resolution: str = "seconds") -> Column:
    """Convert Unix epoch seconds, milliseconds or microseconds to a UTC timestamp."""
    _validate_unit(resolution, tuple(_MICROSECONDS_IN))
    microseconds = as_column(epoch_time).cast("bigint") * _MICROSECONDS_IN[resolution]
    return timestamp_add("microsecond", microseconds, to_timestamp_ntz(_EPOCH))


def convert_timezone(moment: ColumnOrName, target: str, source: str = "UTC") -> Column:
    """Convert a wall-clock timestamp from the `source` time zone to `target`."""
    return F.convert_timezone(
        lit(source), lit(target), to_timestamp_ntz(as_column(moment))
    )


def date_part(part: str, moment: ColumnOrName) -> Column:
    """Extract 'epoch' or any field supported by Spark's `date_part`."""
    if part.lower() == "epoch":
        return to_epoch_seconds(moment)
    return F.date_part(lit(part), moment)


def timestamp_text(moment: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss.SSSSSS."""
    text = as_column(moment).cast("string")
    date_time, fraction = (split_part(text, lit("."), lit(part)) for part in (1, 2))
    return concat(date_time, lit("."), rpad(fraction, 6, "0"))


def _validate_unit(unit: str, valid_units: tuple[str, ...] = UNITS) -> None:
    if unit not in valid_units:
        raise ValueError(f"Unknown unit {unit!r}; choose from {', '.join(valid_units)}")
