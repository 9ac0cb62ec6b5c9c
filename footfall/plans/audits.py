"""Data quality checks for the raw tables. Each job returns its failures by `check_name`."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    date_format,
    dayofmonth,
    inline,
    isnotnull,
    isnull,
    lit,
    month,
    stddev,
    struct,
    to_date,
    when,
)

from footfall.functions.clock import Clock
from footfall.functions.numbers import or_zero
from footfall.functions.periods import Interval, truncate
from footfall.operators.relations import union_with_labels
from footfall.operators.reshape import value_counts
from footfall.plans.settings import AS_OF, REPORTING_START
from footfall.plans.usage import unpivot_usage
from footfall.quality import (
    anomalies,
    groups,
    keys,
    rules,
    sequences,
    timeliness,
    value_sets,
)
from footfall.quality.comparisons import (
    compare_row_counts_to_table,
    compare_row_counts_to_value,
)
from footfall.quality.groups import Quantile, expect_between, expect_equal
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize_if_large

OFFERED_PLANS = (
    ("solo", "monthly"),
    ("solo", "weekly"),
    ("team", "monthly"),
    ("team", "weekly"),
    ("firm", "monthly"),
)
SITE_SECTIONS = ("/", "/chat%", "/docs%", "/blog/%", "/forum/%", "/gallery/%")
ATTRIBUTES_PER_CALL = 4
WEEKS_CHECKED = 4


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in site events, shop web events and subscription periods."""
    events = read_table(spark, data_dir, "event_data").selectExpr("uuid AS key_text")
    web_events = read_table(spark, data_dir, "web_events").selectExpr(
        "user_id AS key_text", "ts AS key_ts"
    )
    periods = read_table(spark, data_dir, "subscriptions").selectExpr(
        "customer AS key_text", "period_no AS key_number"
    )
    return _union_check_failures(
        event_uuid=keys.find_duplicate_keys(events, *events.columns),
        web_user_time=keys.find_duplicate_keys(web_events, *web_events.columns),
        customer_period=keys.find_duplicate_keys(
            periods, *periods.columns, skip_if_missing="any"
        ),
    ).select("check_name", "key_text", "key_ts", "key_number", "row_count")


def check_row_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find model calls that violate null, blank, range or length rules."""
    is_embedding = col("model") == "nuvo-embed"
    call_rules = {
        "email_filled": isnotnull("email"),
        "embed_device_null": when(is_embedding, isnull("anonymous_customer_id")),
        "model_not_blank": rules.not_blank("model"),
        "prompt_range": rules.between("prompt_token", 0, 32_000),
        "completion_range": rules.between("completion_tokens", 0, 8_000, strictly=True),
        "email_length": rules.length_between("email", 32, 32),
        "model_length": rules.length_between("model", 6, 10),
    }
    calls = read_table(spark, data_dir, "model_usage")
    return rules.find_rule_violations(calls, call_rules).select("check_name", "uuid")


def check_row_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscription periods that violate cross-column consistency rules."""
    price = col("list_price")
    charged = col("charged")
    period_rules = {
        "charge_adds_up": charged == price - or_zero("discount") + or_zero("tax"),
        "end_after_start": col("ended_on") > col("started_on"),
        "price_covers_discount": price >= col("discount"),
        "plain_price": when(
            rules.is_missing(["discount", "tax"], "all"), charged == price
        ),
        "plan_cycle_pair": rules.combination_in(
            ["plan_name", "billing_cycle"], OFFERED_PLANS
        ),
        "amounts_differ": rules.all_different(
            [price, "discount", "tax"], skip_if_missing="any"
        ),
    }
    periods = read_table(spark, data_dir, "subscriptions")
    return rules.find_rule_violations(periods, period_rules).select(
        "check_name", "period_id"
    )


def check_text_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page paths that violate regex or LIKE rules. Each distinct path is checked once."""
    path_rules = {
        "regex_match": rules.matches_patterns("path", "^/"),
        "regex_forbidden": ~rules.matches_patterns("path", "admin", flags="i"),
        "regex_all": rules.matches_patterns("path", "^/", "[a-z]", need="all"),
        "regex_none": ~rules.matches_patterns("path", "//", "[0-9a-f]{10}"),
        "like_match": rules.like("path", "/_%"),
        "like_forbidden": ~rules.like("path", "%.php"),
        "like_any": rules.like("path", *SITE_SECTIONS),
        "like_none": ~rules.like("path", "% %", "/share/%"),
    }
    events = read_table(spark, data_dir, "event_data")
    path_counts = value_counts(events, "path", condition=isnotnull("path"))
    return rules.find_rule_violations(path_counts, path_rules)


def check_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are disallowed, missing, or unexpectedly among the most frequent."""
    events = read_table(spark, data_dir, "event_data")
    payments = read_table(spark, data_dir, "payment_data")
    calls = read_table(spark, data_dir, "model_usage")
    return _union_check_failures(
        event_accepted=value_sets.find_unexpected_values(
            events, "event", ["$pageview", "$identify", "$pageleave"]
        ),
        status_forbidden=value_sets.find_forbidden_values(
            payments, "payment_status", ['"failed"', '"refunded"']
        ),
        model_required=value_sets.find_missing_values(
            calls, "model", ["varo-mini", "varo-pro", "varo-max"]
        ),
        webhook_set_equal=value_sets.find_set_differences(
            payments,
            "webhook_type",
            ["credit.topup", "credit.auto_refill", "credit.gift"],
        ),
        path_most_common=value_sets.find_unexpected_top_values(
            events, "path", ["/", "/pricing"], top_n=3
        ),
    )


def check_consistent_casing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event names, paths and customers with variants that differ only in case."""
    events = read_table(spark, data_dir, "event_data")
    return keys.find_inconsistent_casing(events, "event", "path", "hash_email")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find API calls and payments whose customer has no valid sign-up."""
    calls = read_table(spark, data_dir, "model_usage").where("apiinitiated")
    payments = read_table(spark, data_dir, "payment_data").where(
        col("total_amount") > 0
    )
    sources = {
        "model_usage": calls.selectExpr("uuid AS row_id", "email"),
        "payment_data": payments.selectExpr("unique_id AS row_id", "email"),
    }
    signups = read_table(spark, data_dir, "signed_up_data").where(
        isnotnull("signedup_at")
    )
    return keys.find_orphan_rows(
        union_with_labels("source", sources), "email", signups, "customer"
    )


def check_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in ledger entry IDs and per-customer period numbers and dates."""
    ledger = read_table(spark, data_dir, "payment_ledger")
    periods = read_table(spark, data_dir, "subscriptions")
    weekly_periods = periods.where(col("billing_cycle") == "weekly")
    violations = {
        "period_numbers": sequences.find_sequence_violations(
            periods, "period_no", 1, ["customer"]
        ),
        "weekly_starts": sequences.find_sequence_violations(
            weekly_periods, "started_on", Interval(7, "day"), ["customer"]
        ),
        "ledger_entries": sequences.find_sequence_violations(ledger, "entry_id"),
    }
    casts = {name: col(name).cast("string") for name in ("value", "previous_value")}
    return _union_check_failures(
        **{name: df.withColumns(casts) for name, df in violations.items()}
    )


def check_monotonic_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-increasing booking times, increasing discounts and non-sequential period numbers."""
    ledger = read_table(spark, data_dir, "payment_ledger")
    periods = read_table(spark, data_dir, "subscriptions")
    window_kwargs = {"sort_by": ["started_on", "period_id"], "group_by": ["customer"]}
    booking_failures = sequences.find_monotonicity_violations(
        ledger, "booked_at", ["entry_id"]
    )
    discount_failures = sequences.find_monotonicity_violations(
        periods, "discount", rising=False, strictly=False, **window_kwargs
    )
    period_failures = sequences.find_monotonicity_violations(
        periods, "period_no", step=1, **window_kwargs
    )

    def select_row_ids(df: DataFrame, id_column: str) -> DataFrame:
        return df.selectExpr(
            f"{id_column} AS row_id", f"previous.{id_column} AS previous_row_id"
        )

    return _union_check_failures(
        booking_times_rise=select_row_ids(booking_failures, "entry_id"),
        discounts_fall=select_row_ids(discount_failures, "period_id"),
        periods_step_up=select_row_ids(period_failures, "period_id"),
    )


def check_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps and invalid lengths in each customer's periods, under each gap rule."""
    bounds = ("lower_bound", "upper_bound")
    periods = read_table(spark, data_dir, "subscriptions").selectExpr(
        "period_id",
        "customer",
        "coalesce(started_on, DATE '1900-01-01') AS lower_bound",
        "coalesce(ended_on, DATE '2099-12-31') AS upper_bound",
    )
    ranges = sequences.with_next_lower_bound(
        periods, *bounds, ["customer"], tie_break=["period_id"]
    )
    rule_results = (
        struct(
            lit(rule).alias("gaps"),
            *sequences.range_violation_flags(
                *bounds, rule, zero_length_allowed=rule == "required"
            ),
        )
        for rule in sequences.GAP_RULES
    )
    return (
        ranges.select("*", inline(array(*rule_results)))
        .where(col("bad_length") | col("bad_gap"))
        .select("gaps", *ranges.columns, "bad_length", "bad_gap")
    )


def check_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find models that fail completeness, non-constant or cardinality expectations."""
    expectations = {
        "at_least_one": groups.expect_any_non_null("completion_tokens"),
        "not_constant": groups.expect_not_constant("apiinitiated"),
        "not_null_proportion": expect_between(
            groups.non_null_ratio("anonymous_customer_id"), 0.75
        ),
        "distinct_equal": expect_equal(count_distinct("apiinitiated"), 2),
        "distinct_greater": expect_between(
            count_distinct("email"), minimum=10, strictly=True
        ),
        "distinct_less": expect_between(
            count_distinct(to_date("ts")), maximum=150, strictly=True
        ),
        "distinct_between": expect_between(count_distinct("prompt_token"), 5, 2_000),
        "unique_proportion": expect_between(groups.distinct_ratio("uuid"), 0.995),
    }
    calls = read_table(spark, data_dir, "model_usage")
    return groups.find_failing_groups(calls, expectations, ["model"])


def check_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find models whose token count statistics fall outside the expected bounds."""
    column = "prompt_token"
    expectations = {
        "mean": expect_between(avg(column), 300, 900),
        "median": expect_between(Quantile(column), 200, 500),
        "quantile_95": expect_between(Quantile(column, 0.95), 1_000, 3_000),
        "stdev": expect_between(stddev(column), 100, 2_000),
        "min": expect_between(F.min(column), 0, 50),
        "max": expect_between(F.max(column), 1_000, 32_000),
        "sum": expect_between(F.sum(column), 1_000, 5_000_000),
        "token_total": expect_equal(
            groups.grand_total(column, "completion_tokens"), 1_000_000
        ),
    }
    calls = read_table(spark, data_dir, "model_usage")
    return groups.find_failing_groups(calls, expectations, ["model"])


def check_recency(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Find stale data in the sign-up feed and in the usage of each model and API customer."""
    clock = Clock(as_of)
    signups = read_table(spark, data_dir, "signed_up_data")
    calls = read_table(spark, data_dir, "model_usage")
    model_calls = calls.selectExpr("model AS group_value", "ts")
    api_calls = calls.where("apiinitiated").selectExpr("email AS group_value", "ts")
    kwargs = {"clock": clock, "group_by": ["group_value"]}
    return _union_check_failures(
        models=timeliness.find_stale_groups(
            model_calls, "ts", "7 days", dates_only=True, **kwargs
        ),
        api_customers=timeliness.find_stale_groups(
            api_calls, "ts", "30 days", **kwargs
        ),
        signups=timeliness.find_stale_groups(
            signups, "signedup_at", "1 hour", clock=clock
        ),
    )


def check_missing_periods(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Find days, six-hour intervals and January 2025 hours that have no page views."""
    page_views = read_table(spark, data_dir, "event_data").where(
        col("event") == "$pageview"
    )
    hours = materialize_if_large(
        page_views.select(truncate("ts", "hour").alias("ts")).distinct()
    )
    is_christmas = (month("period_start") == 12) & (dayofmonth("period_start") == 25)
    return _union_check_failures(
        every_day=timeliness.find_missing_periods(hours, "ts").where(~is_christmas),
        every_hour=timeliness.find_missing_periods(
            hours, "ts", "1 hour", start="2025-01-01", end="2025-02-01"
        ),
        every_6_hours=timeliness.find_missing_periods(
            hours, "ts", "6 hours", start=REPORTING_START, end=as_of
        ),
    )


def check_moving_anomalies(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Find recent days when a model's token volume changed far more than in the preceding week."""
    calls = read_table(spark, data_dir, "model_usage")
    anomalous_days = anomalies.find_trend_anomalies(
        calls, "prompt_token", "ts", clock=Clock(as_of), group_by=["model"]
    )
    return anomalous_days.selectExpr(
        "model",
        "to_date(period_start) AS date_day",
        "total AS daily_total",
        "change AS log_change",
        "sigma",
    )


def check_group_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose prompt token total is over three standard deviations from the mean."""
    calls = read_table(spark, data_dir, "model_usage").where(isnotnull("email"))
    return anomalies.find_outlier_groups(
        calls, "prompt_token", ["email"]
    ).withColumnsRenamed(
        {"total": "total_tokens", "mean": "mean_tokens", "stdev": "stdev_tokens"}
    )


def _union_check_failures(**failures: DataFrame) -> DataFrame:
    return union_with_labels("check_name", failures)


def check_expected_row_counts(
    spark: SparkSession, data_dir: str, first_week: dt.date = dt.date(2025, 2, 1)
) -> DataFrame:
    """Return actual and expected row counts for both passing and failing checks.

    Every model call should unpivot to four non-null attribute rows, and a customer on a weekly
    plan should have four periods in the four weeks starting at `first_week`.
    """
    calls = read_table(spark, data_dir, "model_usage")
    attributes = unpivot_usage(spark, data_dir)
    day = date_format("ts", "yyyy-MM-dd").alias("group_value")
    last_day = first_week + dt.timedelta(weeks=WEEKS_CHECKED, days=-1)
    in_date_range = col("started_on").between(first_week, last_day)
    in_scope = (col("billing_cycle") == "weekly") & in_date_range
    periods = read_table(spark, data_dir, "subscriptions")
    customer = col("customer")
    checks = {
        "complete_attributes": compare_row_counts_to_table(
            attributes,
            calls,
            ATTRIBUTES_PER_CALL,
            group_by=[day],
            condition=isnotnull("value"),
        ),
        "unpivot_total": compare_row_counts_to_table(
            attributes, calls, ATTRIBUTES_PER_CALL
        ),
        "weekly_periods": compare_row_counts_to_value(
            periods,
            WEEKS_CHECKED,
            group_by=[customer.alias("group_value")],
            condition=in_scope,
        ),
    }
    return union_with_labels("check_name", checks)
