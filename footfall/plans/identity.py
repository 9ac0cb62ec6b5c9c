"""Identity layer jobs: full and incremental builds of the device-to-customer mapping."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from footfall.functions.clock import Clock
from footfall.functions.periods import to_timestamp_ntz
from footfall.operators import identity
from footfall.operators.components import connected_components
from footfall.operators.identity import DEVICE_COLUMN, DEVICE_CUSTOMER_KEY
from footfall.operators.relations import union_all, union_with_labels
from footfall.operators.skew import lookup_join, prefiltered_lookup_join
from footfall.plans.settings import AS_OF
from footfall.plans.staging import read_staged
from footfall.plans.warehouse import open_table
from footfall.storage.scratch import materialize, materialize_if_large
from footfall.storage.table import Table

IDENTITY_SOURCES = ("event_data", "payment_data")
WINDOW_LOOKBACK_DAYS = 7

_INITIAL_WATERMARK = dt.datetime(1900, 1, 1)


def extract_identity_events(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Return the login and payment events that link a device to a customer."""
    logins = staged["event_data"].where(col("activity") == "identify")
    return identity.collect_identity_events([staged["payment_data"], logins])


def build_device_summary(events: DataFrame) -> DataFrame:
    """Summarize each device's latest identity event time and associated customers."""
    return identity.summarize_devices(identity.aggregate_pair_stats(events))


def upsert_summary_after_watermark(table: Table, events: DataFrame) -> None:
    """Upsert a summary of the events after the table's event-time watermark.

    Only new events are read, so an updated row loses the device's history and late-arriving events
    are missed. Use this for change detection and `refresh_summary_incrementally` for reporting.
    """
    if table.exists():
        (watermark,) = table.read().agg(F.max("last_identity_event")).first()
        events = events.where(
            col("ts") > to_timestamp_ntz(watermark or _INITIAL_WATERMARK)
        )
    table.add(build_device_summary(events))


def refresh_summary_incrementally(
    table: Table, staged: Mapping[str, DataFrame]
) -> None:
    """Update the summary to match a full rebuild, regardless of the time since the last run.

    Each table version stores the latest processed `received_at` as a watermark in its note. The
    next run recomputes the devices with rows received since then. A version without a watermark,
    such as one written by `upsert_summary_after_watermark`, triggers a full rebuild.
    """
    watermark = table.note()
    received_at = col("received_at")
    is_new = received_at >= to_timestamp_ntz(watermark) if watermark else lit(True)
    new_rows = {name: staged[name].where(is_new) for name in IDENTITY_SOURCES}
    (max_received_at,) = union_all(new_rows.values()).agg(F.max(received_at)).first()
    events = extract_identity_events(staged)
    next_watermark = max_received_at.isoformat() if max_received_at else watermark
    if watermark:
        changed_devices = (
            extract_identity_events(new_rows).select(DEVICE_COLUMN).distinct()
        )
        table.add(
            build_device_summary(_filter_by_devices(events, changed_devices)),
            next_watermark,
        )
    else:
        table.replace(build_device_summary(events), next_watermark)


def upsert_recent_windows(
    table: Table, events: DataFrame, summary: DataFrame, run_date: dt.date
) -> None:
    """Upsert ownership windows for devices active in `summary` since a week before `run_date`.

    Runs a full build if the table does not exist.
    """
    if table.exists():
        lookback_start = to_timestamp_ntz(
            Clock(run_date).ago(WINDOW_LOOKBACK_DAYS, "day")
        )
        events = _filter_by_devices(
            events, summary.where(col("last_identity_event") >= lookback_start)
        )
    table.add(identity.build_ownership_windows(events))


def identity_events(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the identity events table, with a sequence number per device and customer."""
    numbered_events = identity.number_identity_events(
        _read_identity_events(spark, data_dir)
    )
    return open_table(spark, warehouse, "identity_events").replace(numbered_events)


def identity_change_detector(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the per-device identity summary."""
    summary = build_device_summary(_read_identity_events(spark, data_dir))
    return open_table(spark, warehouse, "identity_change_detector").replace(summary)


def identity_time_windows(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the ownership windows that map each device to its customers over time."""
    windows = identity.build_ownership_windows(_read_identity_events(spark, data_dir))
    return open_table(spark, warehouse, "identity_time_windows").replace(windows)


def identity_change_detector_incremental(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Update the per-device summary from events after its watermark, or build it if missing."""
    table = open_table(spark, warehouse, "identity_change_detector")
    upsert_summary_after_watermark(table, _read_identity_events(spark, data_dir))
    return table.read()


def identity_summary_late_arrivals(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Update the per-device summary with rows received since the last run, including late data."""
    table = open_table(spark, warehouse, "identity_change_detector")
    refresh_summary_incrementally(
        table, read_staged(spark, data_dir, *IDENTITY_SOURCES)
    )
    return table.read()


def identity_time_windows_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of: dt.datetime = AS_OF,
) -> DataFrame:
    """Update the summary, then upsert windows for devices with identity events in the past week."""
    summary = identity_summary_late_arrivals(spark, data_dir, warehouse)
    table = open_table(spark, warehouse, "identity_time_windows")
    upsert_recent_windows(
        table, _read_identity_events(spark, data_dir), summary, as_of.date()
    )
    return table.read()


def identity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily page views that are already identified, resolved, anonymous or missing an ID."""
    staged = read_staged(spark, data_dir, *IDENTITY_SOURCES)
    ts = col("ts")
    # A known device's windows cover this entire range, so there is no need to join to them.
    start = to_timestamp_ntz(identity.FIRST_WINDOW_START)
    end = to_timestamp_ntz(identity.LAST_WINDOW_END)
    in_span = (start < ts) & (ts <= end)
    view_columns = [
        to_date(ts).alias("activity_date"),
        isnotnull("customer").alias("is_own"),
        in_span.alias("in_span"),
        when(isnull("customer"), col(DEVICE_COLUMN)).alias(DEVICE_COLUMN),
    ]
    views = staged["event_data"].where(
        (col("activity") == "viewed_page") & ts.isNotNull()
    )
    deduplicated_views = (
        views.select(*view_columns, "activity_id").distinct().drop("activity_id")
    )
    daily_device_counts = deduplicated_views.groupBy(
        *deduplicated_views.columns
    ).count()
    known_devices = (
        extract_identity_events(staged)
        .select(DEVICE_COLUMN)
        .distinct()
        .withColumn("is_known", lit(True))
    )
    resolution_status = (
        when(col("is_own"), "own")
        .when(col("is_known") & col("in_span"), "resolved")
        .when(isnull(DEVICE_COLUMN), "no_id")
        .otherwise("anonymous")
    )
    status_counts = (
        F.sum(when(resolution_status == status, col("count")).otherwise(0)).alias(
            f"{status}_count"
        )
        for status in ("own", "resolved", "anonymous", "no_id")
    )
    return (
        daily_device_counts.join(known_devices, DEVICE_COLUMN, "left")
        .groupBy("activity_date")
        .agg(F.sum("count").alias("view_count"), *status_counts)
        .withColumn("coverage", expr("(own_count + resolved_count) / view_count"))
    )


def identity_graph_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices and customers into the connected components of the identity graph.

    A large cluster suggests a shared or spoofed device. The cluster ID is the minimum customer ID
    in the cluster.
    """
    return cluster_identities(_read_identity_events(spark, data_dir))


def cluster_identities(events: DataFrame) -> DataFrame:
    """Return each device and customer with its cluster ID and cluster size."""
    pairs = materialize(events.select(*DEVICE_CUSTOMER_KEY).distinct())
    # Contract each device into its minimum customer so that only shared devices connect nodes.
    device_nodes = materialize_if_large(
        pairs.groupBy(DEVICE_COLUMN).agg(F.min("customer").alias("node"))
    )
    edges = lookup_join(pairs, device_nodes, [DEVICE_COLUMN], "inner").select(
        "customer", "node"
    )
    nodes_by_type = {
        "device": device_nodes.toDF("node_id", "node"),
        "customer": pairs.select("customer", "customer")
        .toDF("node_id", "node")
        .distinct(),
    }
    nodes = materialize_if_large(union_with_labels("node_type", nodes_by_type))
    node_components = materialize(
        lookup_join(nodes, connected_components(edges), ["node"], "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    clusters = node_components.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        count_if(col("node_type") == "customer").alias("cluster_customers"),
        count_if(col("node_type") == "device").alias("cluster_devices"),
    )
    return lookup_join(node_components, clusters, ["component"], "inner").drop(
        "node", "component"
    )


def _read_identity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_identity_events(read_staged(spark, data_dir, *IDENTITY_SOURCES))


def _filter_by_devices(events: DataFrame, devices: DataFrame) -> DataFrame:
    return prefiltered_lookup_join(
        events, materialize_if_large(devices.select(DEVICE_COLUMN)), [DEVICE_COLUMN]
    )
