"""Customer profiles and activity, churn and retention reports for the shop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_entries,
    max_by,
    min_by,
    sequence,
    struct,
    to_date,
    when,
)

from footfall.functions.numbers import sum_money, or_zero, safe_divide
from footfall.functions.periods import (
    Interval,
    first_day,
    to_timestamp_ntz,
    periods_between,
)
from footfall.functions.sketches import distinct_sketch
from footfall.operators.funnel import match_funnel_steps
from footfall.operators.relations import scalar_subquery
from footfall.operators.reshape import value_counts
from footfall.operators.snapshots import update_scd2_snapshot
from footfall.operators.spines import number_series
from footfall.operators.streams import (
    JOIN_KEY,
    TIME_ORDER,
    filter_activities,
    activity_timestamp,
    with_join_key,
)
from footfall.plans.settings import AS_OF
from footfall.plans.warehouse import open_table
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize_if_large
from footfall.storage.table import Table

CHURN_SILENCE = Interval(30, "day")
FUNNEL_STEPS = ("started_session", "viewed_product", "added_to_cart", "made_purchase")
FUNNEL_DEADLINE = Interval(7, "day")
ACTIVE_WINDOW_DAYS = (1, 7, 30)
TRACKED_COLUMNS = ("signed_up_at", "device_count", "purchase_count", "lifetime_revenue")


def dim_customers(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write one row per identified customer with their first and last activity and totals."""
    customers = build_customer_profiles(read_table(spark, data_dir, "activity_log"))
    return open_table(spark, warehouse, "dim_customers").replace(customers)


def customer_history_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of: dt.datetime = AS_OF,
) -> DataFrame:
    """Add an SCD Type 2 version, valid from `as_of`, to the history of each changed customer."""
    table = open_table(spark, warehouse, "customer_history")
    snapshot_customers(table, read_table(spark, data_dir, "activity_log"), as_of)
    return table.read()


def snapshot_customers(
    history: Table, activity_log: DataFrame, run_time: dt.datetime
) -> None:
    """Update the SCD Type 2 history of each customer's sign-up, device and purchase attributes."""
    update_scd2_snapshot(
        history,
        build_customer_profiles(activity_log),
        ["customer"],
        TRACKED_COLUMNS,
        run_time,
    )


def build_customer_profiles(activity_log: DataFrame) -> DataFrame:
    """Aggregate an activity log to one row per identified customer."""
    activity = col("activity")
    sort_key = struct(*TIME_ORDER)
    view_sort_key = when(activity == "viewed_product", sort_key)
    return (
        activity_log.where(isnotnull("customer"))
        .groupBy("customer")
        .agg(
            F.min("ts").alias("first_seen_at"),
            F.max("ts").alias("last_seen_at"),
            F.min(activity_timestamp("signed_up")).alias("signed_up_at"),
            count_distinct("anonymous_customer_id").alias("device_count"),
            count_if(activity == "started_session").alias("session_count"),
            count_if(activity == "made_purchase").alias("purchase_count"),
            sum_money("revenue_impact").alias("lifetime_revenue"),
            min_by("link", view_sort_key).alias("first_product_link"),
            max_by(activity, sort_key).alias("last_activity"),
        )
    )


def fct_daily_activities(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write daily revenue and counts of events, people and first-time people per activity."""
    person_days = (
        with_join_key(read_table(spark, data_dir, "activity_log"))
        .groupBy("activity", JOIN_KEY, to_date("ts").alias("activity_date"))
        .agg(count("*").alias("rows"), F.sum("revenue_impact").alias("revenue"))
    )
    # Pre-aggregating limits skew: each window partition has at most one row per day.
    first_date = F.min("activity_date").over(Window.partitionBy("activity", JOIN_KEY))
    facts = (
        person_days.withColumn("is_new", col("activity_date") == first_date)
        .groupBy("activity_date", "activity")
        .agg(
            F.sum("rows").alias("activity_count"),
            count(JOIN_KEY).alias("person_count"),
            count_if(col("is_new") & isnotnull(JOIN_KEY)).alias("new_person_count"),
            sum_money("revenue").alias("revenue"),
        )
    )
    return open_table(spark, warehouse, "fct_daily_activities").replace(
        materialize_if_large(facts)
    )


def churn_analysis(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of: dt.datetime = AS_OF,
) -> DataFrame:
    """Write churn (30 days without a session) by sign-up month for buyers and non-buyers."""
    signup_ts = F.min(activity_timestamp("signed_up"))

    def get_latest_ts_after_signup(activity: str) -> Column:
        latest_ts = F.max(activity_timestamp(activity))
        return when(latest_ts > signup_ts, latest_ts)

    people = (
        _read_activity_history(
            spark, data_dir, as_of, "signed_up", "started_session", "made_purchase"
        )
        .groupBy(JOIN_KEY)
        .agg(
            signup_ts.alias("signed_up"),
            get_latest_ts_after_signup("started_session").alias("last_session"),
            get_latest_ts_after_signup("made_purchase")
            .isNotNull()
            .alias("has_purchased"),
        )
        .where(isnotnull("signed_up"))
    )
    is_churned = ~(
        col("last_session") >= CHURN_SILENCE.before(to_timestamp_ntz(as_of))
    ).eqNullSafe(True)
    days_to_last_session = when(is_churned, datediff("last_session", "signed_up"))
    signup_month = first_day("signed_up", "month").alias("signup_month")
    report = people.groupBy(signup_month, "has_purchased").agg(
        count("*").alias("person_count"),
        count_if(is_churned).alias("churned_count"),
        (count_if(is_churned) / count("*")).alias("churn_rate"),
        avg(days_to_last_session).alias("mean_days_to_last_session"),
    )
    return open_table(spark, warehouse, "churn_analysis").replace(report)


def weekly_retention(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Compute the share of each weekly sign-up cohort with a session in each week since sign-up."""
    person_weeks = (
        _read_activity_history(spark, data_dir, as_of, "signed_up", "started_session")
        .groupBy(JOIN_KEY, first_day("ts", "week").alias("week"))
        .agg(
            F.min(activity_timestamp("signed_up")).alias("signed_up"),
            F.max(activity_timestamp("started_session")).alias("last_session"),
        )
        # Pre-aggregating limits skew: each window partition has at most one row per week.
        .withColumn("signed_up", F.min("signed_up").over(Window.partitionBy(JOIN_KEY)))
        .where(isnotnull("signed_up"))
    )
    weekly_counts = person_weeks.groupBy(
        first_day("signed_up", "week").alias("cohort_week"),
        periods_between("signed_up", "week", "week").cast("int").alias("weeks_since"),
    ).agg(
        count("*").alias("people"),
        count_if(col("last_session") > col("signed_up")).alias("active"),
    )
    cohorts = weekly_counts.groupBy("cohort_week").agg(
        F.sum(when(col("weeks_since") == 0, col("people"))).alias("cohort_size"),
        map_from_entries(collect_list(struct("weeks_since", "active"))).alias(
            "by_week"
        ),
    )
    inclusive_end_ts = to_timestamp_ntz(as_of - dt.timedelta.resolution)
    cohort_age = periods_between("cohort_week", inclusive_end_ts, "week").cast("int")
    active_count = or_zero(col("by_week")[col("weeks_since")])
    return cohorts.withColumn(
        "weeks_since", explode(sequence(lit(0), cohort_age))
    ).select(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        active_count.alias("active_count"),
        (active_count / col("cohort_size")).alias("retention"),
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly sessions that lead to a product view, add-to-cart and purchase within 7 days."""
    funnels = match_funnel_steps(
        read_table(spark, data_dir, "activity_log"), FUNNEL_STEPS
    )
    view_ts, cart_ts, purchase_ts = (
        get("later", step) for step in range(len(FUNNEL_STEPS) - 1)
    )
    deadline = FUNNEL_DEADLINE.after("ts")
    elapsed_seconds = (purchase_ts - col("ts")).cast("decimal(18,6)").cast("double")
    return funnels.groupBy(first_day("ts", "week").alias("week_start")).agg(
        count("*").alias("session_count"),
        count_if(view_ts <= deadline).alias("viewed_count"),
        count_if(cart_ts <= deadline).alias("carted_count"),
        count_if(purchase_ts <= deadline).alias("purchased_count"),
        avg(when(purchase_ts <= deadline, elapsed_seconds)).alias(
            "mean_seconds_to_purchase"
        ),
    )


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of buyers by purchase count, from one to the observed maximum."""
    purchases = filter_activities(
        read_table(spark, data_dir, "activity_log"), "made_purchase"
    )
    buyers = value_counts(
        with_join_key(purchases), JOIN_KEY, condition=isnotnull(JOIN_KEY)
    )
    histogram = materialize_if_large(
        value_counts(buyers, col("row_count").alias("purchases"))
    )
    total_buyers = scalar_subquery(histogram.agg(F.sum("row_count")))
    max_purchases = histogram.agg(or_zero(F.max("purchases"))).first()[0]
    series = number_series(spark, max(max_purchases, 1)).toDF("purchases")
    count_spine = series.where(col("purchases") <= max_purchases)
    return count_spine.join(histogram, "purchases", "left").select(
        "purchases",
        or_zero("row_count").alias("person_count"),
        safe_divide(or_zero("row_count"), total_buyers).alias("share"),
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling daily, weekly and monthly active people from daily HyperLogLog sketches."""
    daily_sketches = (
        with_join_key(read_table(spark, data_dir, "activity_log"))
        .groupBy(to_date("ts").alias("day"))
        .agg(distinct_sketch(JOIN_KEY).alias("people"))
    )
    day_offsets = explode(sequence(lit(0), lit(max(ACTIVE_WINDOW_DAYS) - 1)))

    def estimate_active_count(window_days: int) -> Column:
        merged_sketch = hll_union_agg(when(col("age") < window_days, col("people")))
        return hll_sketch_estimate(merged_sketch).alias(f"active_{window_days}d")

    return (
        daily_sketches.withColumn("age", day_offsets)
        .groupBy(date_add("day", "age").alias("date_day"))
        .agg(
            *map(estimate_active_count, ACTIVE_WINDOW_DAYS),
            (F.min("age") == 0).alias("has_rows"),
        )
        .where("has_rows")
        .drop("has_rows")
    )


def _read_activity_history(
    spark: SparkSession, data_dir: str, as_of: dt.datetime, *activities: str
) -> DataFrame:
    df = with_join_key(
        filter_activities(read_table(spark, data_dir, "activity_log"), *activities)
    )
    return df.where(isnotnull(JOIN_KEY) & (col("ts") < to_timestamp_ntz(as_of)))
