"""Relative date expressions, such as 'yesterday' or 'two months ago'."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import current_timestamp, unix_micros

from footfall.functions import periods
from footfall.functions.columns import ColumnOrName


@dataclass(frozen=True)
class Clock:
    """A reference time and time zone for computing relative dates.

    Weeks and months are represented by their first day. Pass the result to `month_name` or
    `F.month` to get, for example, the name or number of last month.

    Attributes:
        as_of: Reference time in UTC. Set it to make a report reproducible. Defaults to the query
            start time.
        zone: Time zone used for calendar calculations.
    """

    as_of: periods.TimestampLike | None = None
    zone: str = "UTC"

    def now(self) -> Column:
        """Return the reference time as a local wall-clock timestamp."""
        if self.as_of is None:
            utc_time = periods.from_epoch(
                unix_micros(current_timestamp()), "microseconds"
            )
        else:
            utc_time = periods.to_timestamp_ntz(self.as_of)
        return periods.convert_timezone(utc_time, self.zone)

    def away(self, amount: int, unit: str) -> Column:
        """Return the start date of the day, week, month, quarter or year `amount` periods ahead."""
        return periods.first_day(periods.add_periods(self.now(), amount, unit), unit)

    def ago(self, amount: int, unit: str) -> Column:
        """Return the start date of the day, week, month, quarter or year `amount` periods ago."""
        return self.away(-amount, unit)

    def today(self) -> Column:
        """Return today's local date."""
        return self.away(0, "day")

    def yesterday(self) -> Column:
        """Return yesterday's local date."""
        return self.ago(1, "day")

    def tomorrow(self) -> Column:
        """Return tomorrow's local date."""
        return self.away(1, "day")

    def last(self, unit: str) -> Column:
        """Return the start date of the previous week, month, quarter or year."""
        return self.ago(1, unit)

    def next(self, unit: str) -> Column:
        """Return the start date of the next week, month, quarter or year."""
        return self.away(1, unit)

    def periods_since(self, local_time: ColumnOrName, unit: str) -> Column:
        """Count the period boundaries crossed since `local_time`; negative for future periods."""
        return periods.periods_between(local_time, self.now(), unit)
