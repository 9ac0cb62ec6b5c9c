"""Reports on customer subscription periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    month,
    struct,
    when,
)

from footfall.functions.clock import Clock
from footfall.functions.dates import month_name
from footfall.functions.numbers import (
    sum_money,
    or_zero,
    safe_add,
    safe_divide,
    safe_subtract,
)
from footfall.functions.periods import last_day
from footfall.operators.coverage import aggregate_active_ranges_by_day
from footfall.plans.settings import AS_OF, DEFAULT_TIME_ZONE, REPORTING_START
from footfall.sources.tables import read_table

# Maps each reporting period to its (offset, unit) relative to the current period.
RELATIVE_PERIODS = {
    "today": (0, "day"),
    "yesterday": (-1, "day"),
    "tomorrow": (1, "day"),
    "7_days_ago": (-7, "day"),
    "7_days_away": (7, "day"),
    "last_week": (-1, "week"),
    "next_week": (1, "week"),
    "4_weeks_ago": (-4, "week"),
    "4_weeks_away": (4, "week"),
    "last_month": (-1, "month"),
    "next_month": (1, "month"),
    "2_months_ago": (-2, "month"),
    "2_months_away": (2, "month"),
}


def subscription_safe_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null-safe gross and open amounts, charge per seat and discount rate per period."""
    gross = safe_add("list_price", "tax")
    return read_table(spark, data_dir, "subscriptions").select(
        "period_id",
        gross.cast("decimal(38,2)").alias("gross_amount"),
        safe_subtract(gross, "discount", "charged")
        .cast("decimal(38,2)")
        .alias("open_amount"),
        safe_divide("charged", "seats").alias("charge_per_seat"),
        safe_divide("discount", "list_price").alias("discount_rate"),
    )


def subscription_day_spine(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = REPORTING_START,
    as_of: dt.datetime = AS_OF,
) -> DataFrame:
    """Count active periods, customers and seats per plan for each day up to `as_of`."""
    daily = aggregate_active_ranges_by_day(
        read_table(spark, data_dir, "subscriptions").where(isnotnull("plan_name")),
        start,
        as_of.date(),
        group_by=["plan_name"],
        holder="customer",
        amounts={"active_periods": lit(1), "active_seats": col("seats")},
    )
    active_customers = col("active_holders").alias("active_customers")
    return daily.select(
        "date_day", "plan_name", "active_periods", active_customers, "active_seats"
    )


def relative_period_report(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = AS_OF,
    zone: str = DEFAULT_TIME_ZONE,
) -> DataFrame:
    """Summarize the subscription periods ending in each reporting period relative to `as_of`."""
    clock = Clock(as_of, zone)

    def summarize_period(name: str, offset: int, unit: str) -> Column:
        start = clock.away(offset, unit)
        end = last_day(start, unit)
        ends_in_period = col("ended_on").between(start, end)
        return struct(
            lit(name).alias("period_name"),
            start.alias("start_date"),
            end.alias("end_date"),
            or_zero(F.sum(when(ends_in_period, col("periods")))).alias("ending_count"),
            sum_money(when(ends_in_period, col("charged"))).alias("ending_charged"),
        )

    summaries = array(
        *(summarize_period(name, *spec) for name, spec in RELATIVE_PERIODS.items())
    )
    return (
        read_table(spark, data_dir, "subscriptions")
        .groupBy("ended_on")
        .agg(count("*").alias("periods"), F.sum("charged").alias("charged"))
        .agg(summaries.alias("summaries"))
        .select(inline("summaries"))
        .select(
            "period_name",
            "start_date",
            "end_date",
            month("start_date").alias("month_number"),
            month_name("start_date", short=True).alias("month_name"),
            "ending_count",
            "ending_charged",
        )
    )
