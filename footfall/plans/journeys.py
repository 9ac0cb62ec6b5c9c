"""Customer journey analysis using temporal joins on the shop's activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.periods import Interval
from footfall.operators import identity
from footfall.operators.streams import ACTIVITY_COLUMNS
from footfall.operators.temporal import (
    JOIN_TYPES,
    TemporalJoin,
    multi_temporal_join,
    temporal_join,
)
from footfall.plans.identity import IDENTITY_SOURCES, extract_identity_events
from footfall.plans.staging import read_staged
from footfall.plans.streams import shop_activities, shop_stream_by_device
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize_if_large

CLICK = "clicked_campaign"
SESSION = "started_session"
VIEW = "viewed_product"
PURCHASE = "made_purchase"


def temporal_first_ever(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the person's first-ever product view."""
    return temporal_join(
        _read_activity_log(spark, data_dir), PURCHASE, VIEW, "first_ever"
    )


def temporal_last_ever(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each person's first sign-up to their latest session."""
    activity_log = _read_activity_log(spark, data_dir)
    return temporal_join(
        activity_log, "signed_up", SESSION, "last_ever", cohort_filter="first"
    )


def temporal_aggregate_all_ever(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each person's last session to their lifetime purchase totals."""
    activity_log = _read_activity_log(spark, data_dir)
    return temporal_join(
        activity_log, SESSION, PURCHASE, "aggregate_all_ever", cohort_filter="last"
    )


def temporal_first_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the person's first-ever campaign click, if in the prior 30 days."""
    return temporal_join(
        _read_activity_log(spark, data_dir),
        PURCHASE,
        CLICK,
        "first_before",
        window="30 days",
    )


def temporal_last_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the last product view before it."""
    return temporal_join(
        _read_activity_log(spark, data_dir), PURCHASE, VIEW, "last_before"
    )


def temporal_aggregate_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the person's purchase count and revenue before each session."""
    return temporal_join(
        _read_activity_log(spark, data_dir), SESSION, PURCHASE, "aggregate_before"
    )


def temporal_first_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session to the first purchase in the next seven days."""
    return temporal_join(
        _read_activity_log(spark, data_dir),
        SESSION,
        PURCHASE,
        "first_after",
        window="7 days",
    )


def temporal_last_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each campaign click to the last product view in the next seven days."""
    return temporal_join(
        _read_activity_log(spark, data_dir), CLICK, VIEW, "last_after", window="7 days"
    )


def temporal_aggregate_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase count and revenue over the 30 days after each campaign click."""
    activity_log = _read_activity_log(spark, data_dir)
    return temporal_join(
        activity_log, CLICK, PURCHASE, "aggregate_after", window="30 days"
    )


def temporal_calendar_month_window(
    spark: SparkSession, data_dir: str, window: Interval | str = "1 month"
) -> DataFrame:
    """Aggregate the person's purchases over the calendar month before each purchase."""
    activity_log = _read_activity_log(spark, data_dir)
    return temporal_join(
        activity_log, PURCHASE, PURCHASE, "aggregate_before", window=window
    )


def temporal_first_in_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session to the first product view between it and the person's next session."""
    return temporal_join(
        _read_activity_log(spark, data_dir), SESSION, VIEW, "first_in_between"
    )


def temporal_last_in_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session to the last product view between it and the person's next session."""
    return temporal_join(
        _read_activity_log(spark, data_dir), SESSION, VIEW, "last_in_between"
    )


def temporal_aggregate_in_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase count and revenue between each session and the person's next session."""
    return temporal_join(
        _read_activity_log(spark, data_dir), SESSION, PURCHASE, "aggregate_in_between"
    )


def multi_temporal_second_purchase(
    spark: SparkSession, data_dir: str, cohort_filter: str = "nth", nth: int = 2
) -> DataFrame:
    """Join each person's second purchase to the last prior click and next quarter's purchases."""
    joins = [
        TemporalJoin("touch", CLICK, "last_before", "14 days"),
        TemporalJoin("repeat", PURCHASE, "aggregate_after", "1 quarter"),
    ]
    activity_log = _read_activity_log(spark, data_dir)
    return multi_temporal_join(
        activity_log, PURCHASE, joins, cohort_filter=cohort_filter, nth=nth
    )


def support_contact_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each support contact to purchases using all twelve join types and a 30-day window."""
    joins = [
        TemporalJoin(join_type, PURCHASE, join_type, "30 days")
        for join_type in JOIN_TYPES
    ]
    activity_log = _read_activity_log(spark, data_dir)
    return multi_temporal_join(
        activity_log, "contacted_support", joins, cohort_filter="all"
    )


def shop_purchase_browsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product views over the two weeks before each purchase on the shop's website.

    Hits are numbered per device. Anonymous hits are attributed to the device's owner, resolved from
    logins, payments and the shop's own signed-in hits.
    """
    hits = read_table(spark, data_dir, "web_events")
    staged = read_staged(spark, data_dir, *IDENTITY_SOURCES)
    identity_inputs = [extract_identity_events(staged), shop_activities(hits)]
    windows = identity.build_ownership_windows(
        identity.collect_identity_events(identity_inputs)
    )
    numbered_hits = materialize_if_large(shop_stream_by_device(hits, PURCHASE, VIEW))
    resolved_hits = identity.resolve_customers(
        numbered_hits, materialize_if_large(windows)
    )
    stream = materialize_if_large(resolved_hits)
    return temporal_join(stream, PURCHASE, VIEW, "aggregate_before", window="2 weeks")


def _read_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_log").select(*ACTIVITY_COLUMNS)
