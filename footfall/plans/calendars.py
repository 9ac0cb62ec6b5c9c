"""Date dimensions and calendar-based activity and revenue reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    convert_timezone,
    count,
    explode,
    expr,
    hour,
    inline,
    lit,
    minute,
    month,
    sequence,
    struct,
    to_date,
)

from footfall.functions import dates, periods
from footfall.functions.clock import Clock
from footfall.functions.numbers import sum_money, or_zero
from footfall.operators.calendars import FiscalCalendar, with_date_attributes
from footfall.operators.reshape import value_counts
from footfall.operators.spines import full_year_day_spine, recent_spine
from footfall.plans.settings import AS_OF, DEFAULT_TIME_ZONE
from footfall.plans.warehouse import open_table
from footfall.sources.tables import read_table

RETAIL_CALENDAR = FiscalCalendar(year_end_month=1, week_start_day=1)


def date_dimension(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the date dimension for all calendar years spanned by the site events."""
    spine = full_year_day_spine(read_table(spark, data_dir, "event_data"), "ts")
    return open_table(spark, warehouse, "date_dimension").replace(
        with_date_attributes(spine)
    )


def fiscal_calendar_revenue(
    spark: SparkSession, data_dir: str, first_year: int = 2015, last_year: int = 2025
) -> DataFrame:
    """Return the 4-5-4 retail calendar with daily and period-to-date ledger revenue."""
    calendar = RETAIL_CALENDAR.with_periods(
        RETAIL_CALENDAR.days(spark, first_year, last_year)
    )
    daily_revenue = (
        read_table(spark, data_dir, "payment_ledger")
        .groupBy(to_date("created_at").alias("date_day"))
        .agg(sum_money("total_amount", scale=4).alias("revenue"))
    )
    window = Window.partitionBy("fiscal_year_number", "fiscal_period_number").orderBy(
        "date_day"
    )
    return (
        calendar.join(daily_revenue, "date_day", "left")
        .withColumn("revenue", or_zero("revenue"))
        .withColumn("period_to_date_revenue", F.sum("revenue").over(window))
    )


def localized_activity_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activities by month and weekday, with labels in every supported language."""
    activity_counts = (
        read_table(spark, data_dir, "activity_log")
        .groupBy(
            month("ts").alias("month_of_year"),
            dates.day_of_week("ts").alias("day_of_week_iso"),
        )
        .agg(count("*").alias("activity_count"), F.min("ts").alias("example"))
    )
    labels = (
        struct(
            lit(language).alias("language_code"),
            dates.month_name("example", language=language).alias("month_name"),
            dates.day_name("example", language=language).alias("day_name"),
        )
        for language in dates.LANGUAGES
    )
    return activity_counts.select("*", inline(array(*labels))).select(
        "language_code",
        "month_of_year",
        "day_of_week_iso",
        "month_name",
        "day_name",
        "activity_count",
    )


def local_time_enrichment(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = AS_OF,
    zone: str = DEFAULT_TIME_ZONE,
) -> DataFrame:
    """Return each activity's local time, epoch seconds and age in local calendar periods."""
    clock = Clock(as_of, zone)
    activity_log = read_table(spark, data_dir, "activity_log")
    return activity_log.withColumn(
        "local_ts", periods.convert_timezone("ts", zone)
    ).select(
        "activity_id",
        "local_ts",
        hour("local_ts").alias("local_hour"),
        to_date(periods.nearest_midnight("local_ts")).alias("nearest_day"),
        periods.to_epoch_seconds("ts").alias("epoch_seconds"),
        periods.from_epoch(periods.to_epoch_seconds("ts")).alias("epoch_ts"),
        *(
            clock.periods_since("local_ts", unit).cast("int").alias(f"{unit}s_since")
            for unit in ("day", "week", "month", "quarter")
        ),
    )


def recent_hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = AS_OF,
    zone: str = DEFAULT_TIME_ZONE,
    days: int = 182,
) -> DataFrame:
    """Count site events per local hour over the last `days` days, zero-filling empty hours.

    Returns one row per elapsed hour up to `as_of`, with `hour_start` in UTC and `date_hour` in
    local time. `date_hour` skips or repeats an hour at daylight saving time transitions.
    """
    clock = Clock(as_of, zone)
    end_ts = periods.to_timestamp_ntz(as_of)

    def to_utc(local_ts: Column) -> Column:
        return convert_timezone(lit(zone), lit("UTC"), local_ts)

    midnight = col("date_day")
    day_bounds = to_utc(midnight), to_utc(periods.add_periods(midnight, 1, "day"))
    hours = array_remove(sequence(*day_bounds, expr("INTERVAL 1 HOUR")), day_bounds[1])
    spine = recent_spine(spark, "day", days, clock).select(
        explode(hours).alias("hour_start")
    )

    start_ts = to_utc(periods.to_timestamp_ntz(clock.ago(days, "day")))
    ts = col("ts")
    events = read_table(spark, data_dir, "event_data").where(
        (ts >= start_ts) & (ts < end_ts)
    )
    # Time zone conversion is slow and offsets are whole minutes, so pre-aggregate by minute.
    minute_counts = value_counts(
        events, periods.truncate("ts", "minute").alias("minute")
    )
    local_minute = minute(periods.convert_timezone("minute", zone))
    hour_start = periods.add_periods(col("minute"), -local_minute, "minute").alias(
        "hour_start"
    )
    hourly_counts = minute_counts.groupBy(hour_start).agg(
        F.sum("row_count").alias("count")
    )
    elapsed_hours = spine.where(col("hour_start") < end_ts)
    return elapsed_hours.join(hourly_counts, "hour_start", "left").select(
        "hour_start",
        periods.convert_timezone("hour_start", zone).alias("date_hour"),
        or_zero("count").alias("event_count"),
    )
