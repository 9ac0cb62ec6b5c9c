"""Checks for data freshness and missing time periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from footfall.functions.clock import Clock
from footfall.functions.periods import (
    TimestampLike,
    Interval,
    to_timestamp_ntz,
    period_number,
    period_start,
    truncate,
)
from footfall.operators.spines import evaluate


def find_stale_groups(
    rows: DataFrame,
    time_column: str,
    max_age: Interval | str,
    *,
    clock: Clock = Clock(),
    group_by: Sequence[str] = (),
    dates_only: bool = False,
) -> DataFrame:
    """Return the groups whose `most_recent` timestamp is before `threshold` (now minus `max_age`).

    A group with no non-null timestamps passes. With `dates_only`, both timestamps are truncated to
    midnight.
    """
    most_recent = F.max(time_column)
    threshold = Interval.of(max_age).before(clock.now())
    if dates_only:
        most_recent = truncate(most_recent, "day")
        threshold = truncate(threshold, "day")
    latest_df = rows.groupBy(*group_by).agg(most_recent.alias("most_recent"))
    return latest_df.withColumn("threshold", threshold).where(
        col("most_recent") < threshold
    )


def find_missing_periods(
    rows: DataFrame,
    time_column: str,
    frequency: Interval | str = "1 day",
    *,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Return the `period_start` of each empty period. Filter the result to exclude known gaps.

    Args:
        frequency: The length of a period. Periods are aligned to the time unit containing `start`.
        start: The inclusive start of the range. Defaults to the earliest timestamp in the data.
        end: The exclusive end of the range. By default, checks through the data's latest period.
    """
    interval = Interval.of(frequency)
    unit_index = period_number(time_column, interval.unit)
    bounds = (
        (
            F.min(unit_index)
            if start is None
            else period_number(to_timestamp_ntz(start), interval.unit)
        ),
        (
            F.max(unit_index) + 1
            if end is None
            else period_number(to_timestamp_ntz(end), interval.unit)
        ),
    )
    spark = rows.sparkSession
    infer_bounds = start is None or end is None
    start_index, end_index = (
        rows.agg(*bounds).first() if infer_bounds else evaluate(spark, *bounds)
    )
    if start_index is None or end_index is None:
        start_index = end_index = 0
    expected_df = spark.range(start_index, end_index, interval.amount)
    observed_df = rows.select(
        (unit_index - pmod(unit_index - start_index, interval.amount)).alias("id")
    )
    missing_df = expected_df.join(observed_df.distinct(), "id", "left_anti")
    return missing_df.select(period_start("id", interval.unit).alias("period_start"))
