"""Daily aggregates over active date ranges, without exploding each range into one row per day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from footfall.functions.numbers import or_zero
from footfall.operators import ordered


def aggregate_active_ranges_by_day(
    ranges: DataFrame,
    start: dt.date,
    end: dt.date,
    *,
    group_by: Sequence[str],
    holder: str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Aggregate the active ranges per group and `date_day`, from `start` to `end` (exclusive).

    Each range emits a positive delta on its start date and a negative delta on its end date, so a
    running sum over at most one row per day gives the totals.

    Args:
        ranges: Active from `started_on` (inclusive) to `ended_on` (exclusive; null if open-ended).
        holder: The column whose distinct non-null values are counted as `active_holders`.
        amounts: The expressions to sum, keyed by output column name.
    """
    range_start = greatest("started_on", lit(start))
    range_end = least("ended_on", lit(end))
    is_active = isnotnull("started_on") & (range_start < range_end)
    # Collapse a never-active range to zero length at `start`, so that its group is still output.
    clipped = ranges.select(
        *group_by,
        holder,
        when(is_active, range_start).otherwise(lit(start)).alias("_first"),
        when(is_active, range_end).otherwise(lit(start)).alias("_stop"),
        *(amount.alias(name) for name, amount in amounts.items()),
    )
    measures = {"_covered_until": ordered.max_before("_stop")}
    with_coverage = ordered.with_window_measures(
        clipped, [*group_by, holder], ["_first", "_stop"], measures
    )

    # Count a holder only for the part of a range that does not overlap their earlier ranges.
    uncovered_start = least(greatest("_first", "_covered_until"), "_stop")
    boundary_events = array(
        _delta_struct(lit(start), amount=0, holders=0),
        _delta_struct(col("_first"), amount=1, holders=0),
        _delta_struct(uncovered_start, amount=0, holders=1),
        _delta_struct(col("_stop"), amount=-1, holders=-1),
    )
    deltas = {
        "active_holders": when(isnotnull(holder), col("_holders")),
        **{name: col("_amount") * col(name) for name in amounts},
    }
    day_window = Window.partitionBy(*group_by).orderBy("_day")
    running_totals = (
        with_coverage.select("*", inline(boundary_events))
        .where(col("_day") < lit(end))
        .groupBy(*group_by, "_day")
        .agg(*(F.sum(delta).alias(name) for name, delta in deltas.items()))
        .withColumns({name: or_zero(F.sum(name).over(day_window)) for name in deltas})
        .withColumn(
            "_last_day", date_sub(coalesce(lead("_day").over(day_window), lit(end)), 1)
        )
    )
    date_day = explode(sequence("_day", "_last_day")).alias("date_day")
    return running_totals.select(date_day, *group_by, *deltas)


def _delta_struct(day: Column, amount: int, holders: int) -> Column:
    return struct(
        day.alias("_day"),
        lit(amount).cast("bigint").alias("_amount"),
        lit(holders).alias("_holders"),
    )
