"""Activity streams built from the product's sources and from the shop's web events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from footfall.functions.hashing import surrogate_key
from footfall.functions.parsing import json_object
from footfall.functions.periods import timestamp_text
from footfall.operators.identity import (
    DEVICE_COLUMN,
    build_activity_stream,
    collect_identity_events,
    build_ownership_windows,
)
from footfall.operators.packed_ids import pack_ids, unpack_ids, get_packable_columns
from footfall.operators.relations import deduplicate, union_all
from footfall.operators.repeats import drop_sparse_duplicates
from footfall.operators.streams import (
    ACTIVITY_COLUMNS,
    REVENUE_TYPE,
    STREAM_COLUMNS,
    TIME_ORDER,
    number_occurrences,
    filter_activities,
)
from footfall.plans.identity import identity_time_windows, extract_identity_events
from footfall.plans.staging import FEATURE_PREFIX, read_staged
from footfall.plans.warehouse import open_table
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize_if_large

_SHOP_FEATURES = ("product_id", "category", "utm_source")
# Shop hits have no ID, so the remaining columns break ties between equal timestamps.
_SHOP_ORDER = (
    "ts",
    DEVICE_COLUMN,
    "own_customer",
    "revenue_impact",
    "link",
    *_SHOP_FEATURES,
)


def product_activities(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Return the latest received record for each staged activity, in the standard schema."""
    activities = union_all(staged.values()).where(
        isnotnull("activity") & isnotnull("ts")
    )

    def get_column_or_null(name: str, data_type: str) -> Column:
        return (col(name) if name in activities.columns else lit(None)).cast(data_type)

    received_at_desc = get_column_or_null("received_at", "timestamp_ntz").desc()
    deduplicated = drop_sparse_duplicates(
        activities, ["activity_id", "activity"], [received_at_desc]
    )
    feature_columns = sorted(
        name for name in activities.columns if name.startswith(FEATURE_PREFIX)
    )
    derived_columns = {
        "revenue_impact": get_column_or_null("feature_total_amount", REVENUE_TYPE),
        "link": get_column_or_null("feature_path", "string"),
        "feature_json": json_object(
            {name.removeprefix(FEATURE_PREFIX): name for name in feature_columns}
        ),
    }
    return deduplicated.withColumns(derived_columns).select(*ACTIVITY_COLUMNS)


def session_starts(staged_events: DataFrame) -> DataFrame:
    """Derive a 'started_session' activity from the first page view of each session."""
    is_view = (col("activity") == "viewed_page") & isnotnull("ts")
    views = staged_events.where(is_view & isnotnull("feature_session_id"))
    derived_columns = {
        "activity": lit("started_session"),
        "revenue_impact": lit(None).cast(REVENUE_TYPE),
        "link": col("feature_path"),
        "feature_json": json_object({"session_id": "feature_session_id"}),
    }
    id_columns = get_packable_columns(
        views, ["feature_session_id", DEVICE_COLUMN, "customer"]
    )
    first_views = deduplicate(
        pack_ids(views, id_columns), ["feature_session_id"], TIME_ORDER
    )
    return (
        unpack_ids(first_views, id_columns)
        .withColumns(derived_columns)
        .select(*ACTIVITY_COLUMNS)
    )


def shop_activities(web_events: DataFrame) -> DataFrame:
    """Map shop hits to the standard schema, with a surrogate key on device and timestamp."""
    return web_events.select(
        surrogate_key("user_id", timestamp_text("ts"), null_as="").alias("activity_id"),
        col("user_id").alias(DEVICE_COLUMN),
        "customer",
        col("event_type").alias("activity"),
        "ts",
        col("revenue_amount").alias("revenue_impact"),
        col("page_url").alias("link"),
        json_object({name: name for name in _SHOP_FEATURES}).alias("feature_json"),
        col("customer").alias("own_customer"),
        *_SHOP_FEATURES,
    )


def shop_stream_by_device(web_events: DataFrame, *activities: str) -> DataFrame:
    """Return shop hits of the given types, numbered per device, without identity resolution."""
    hits = filter_activities(shop_activities(web_events), *activities)
    return number_occurrences(hits, [DEVICE_COLUMN, "activity"], _SHOP_ORDER).select(
        *STREAM_COLUMNS
    )


def own_rows_activity_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    identity_activities: Sequence[str] = ("signed_up", "made_purchase"),
) -> DataFrame:
    """Rebuild the shop app's stream, resolving customers from its log's `identity_activities`."""

    def build_windows(identified_df: DataFrame) -> DataFrame:
        events = collect_identity_events(
            [filter_activities(identified_df, *identity_activities)]
        )
        return materialize_if_large(build_ownership_windows(events))

    activity_log = read_table(spark, data_dir, "activity_log").select(*ACTIVITY_COLUMNS)
    stream = build_activity_stream(activity_log, build_windows)
    return open_table(spark, warehouse, "own_rows_activity_stream").replace(stream)


def activity_stream_build(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the ownership windows, then the activity stream of the four product sources."""
    staged = read_staged(spark, data_dir)

    def rebuild_windows(identified_df: DataFrame) -> DataFrame:
        # Every payment webhook delivery counts as an identity event, not just the latest.
        events = extract_identity_events({**staged, "event_data": identified_df})
        table = open_table(spark, warehouse, "identity_time_windows")
        return table.replace(build_ownership_windows(events))

    stream = build_activity_stream(
        product_activities(staged), rebuild_windows, store_input=False
    )
    return open_table(spark, warehouse, "activity_stream_build").replace(stream)


def person_stream_started_session(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the ownership windows, then the stream of session starts."""
    windows = identity_time_windows(spark, data_dir, warehouse)
    start_events = session_starts(
        read_staged(spark, data_dir, "event_data")["event_data"]
    )
    stream = build_activity_stream(start_events, windows)
    return open_table(spark, warehouse, "person_stream_started_session").replace(stream)


def person_stream_made_purchase(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the stream of shop purchases, numbered per device."""
    stream = shop_stream_by_device(
        read_table(spark, data_dir, "web_events"), "made_purchase"
    )
    return open_table(spark, warehouse, "person_stream_made_purchase").replace(stream)


def person_stream_viewed_product(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the ownership windows, then the stream of product views (mostly anonymous)."""
    windows = identity_time_windows(spark, data_dir, warehouse)
    hits = shop_activities(read_table(spark, data_dir, "web_events"))
    views = build_activity_stream(
        filter_activities(hits, "viewed_product"), windows, _SHOP_ORDER
    )
    stream = views.select(*STREAM_COLUMNS)
    return open_table(spark, warehouse, "person_stream_viewed_product").replace(stream)
