"""Streaming jobs that maintain the identity layer from site events and payment webhooks."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    stack,
    struct,
    to_date,
)

from footfall.operators import identity
from footfall.operators.identity import (
    DEVICE_COLUMN,
    UNRESOLVED_COLUMN,
    DEVICE_CUSTOMER_KEY,
)
from footfall.operators.relations import union_all
from footfall.operators.skew import SAMPLED_COLUMN, lookup_join, with_sample_flag
from footfall.plans.identity import IDENTITY_SOURCES, extract_identity_events
from footfall.plans.staging import stage_source
from footfall.sources.tables import stream_table
from footfall.storage.layout import by_date, by_key
from footfall.storage.scratch import materialize
from footfall.storage.table import Table
from footfall.streaming.base import StreamingJob, lookup_join_filter, semi_join_filter


class DeviceSummaries(StreamingJob):
    """Maintains the per-device identity summary, upserting the devices in each micro-batch."""

    @property
    def table(self) -> Table:
        schema = (
            "anonymous_customer_id string, last_identity_event timestamp_ntz, customer_count long, "
            "customers string, total_identity_events long"
        )
        return _device_table(self, "devices", [DEVICE_COLUMN], schema)

    @property
    def tallies(self) -> Table:
        """The event count and latest event timestamp for each device-customer pair."""
        schema = (
            "anonymous_customer_id string, customer string, last_identity_event timestamp_ntz, "
            "total_identity_events long"
        )
        return _device_table(self, "tallies", DEVICE_CUSTOMER_KEY, schema)

    def source(self) -> DataFrame:
        return extract_identity_events(_staged_streams(self.spark, self.inbox))

    def apply(self, batch: DataFrame, version: int) -> None:
        stats_table = self.tallies.at_version(version)
        summary_table = self.table.at_version(version)
        batch_stats = materialize(identity.aggregate_pair_stats(batch))
        shards = stats_table.layout.folders_of(batch_stats)
        existing_stats = materialize(
            stats_table.read(
                semi_join_filter(batch_stats, *DEVICE_CUSTOMER_KEY), shards
            )
        )
        stats_table.add(
            identity.merge_pair_stats(batch_stats.unionByName(existing_stats))
        )

        # Rebuild customer lists only for devices with a new customer; update others incrementally.
        devices_to_rebuild = materialize(
            batch_stats.join(existing_stats, [*DEVICE_CUSTOMER_KEY], "left_anti")
            .select(DEVICE_COLUMN)
            .distinct()
        )
        rebuild_stats = stats_table.at_version(version + 1).read(
            lookup_join_filter(devices_to_rebuild, DEVICE_COLUMN), shards
        )
        increments = batch_stats.groupBy(DEVICE_COLUMN).agg(
            F.max("last_identity_event").alias("_latest"),
            F.sum("total_identity_events").alias("_more"),
        )
        existing_summaries = summary_table.read(
            lookup_join_filter(
                increments.join(devices_to_rebuild, DEVICE_COLUMN, "left_anti"),
                DEVICE_COLUMN,
            ),
            shards,
        )
        update_exprs = {
            "last_identity_event": greatest("last_identity_event", "_latest"),
            "total_identity_events": col("total_identity_events") + col("_more"),
        }
        updated = existing_summaries.withColumns(update_exprs).drop("_latest", "_more")
        summary_table.add(
            identity.summarize_devices(rebuild_stats).unionByName(updated)
        )


class ResolvedPageViews(StreamingJob):
    """Resolves page views to customers on arrival and updates them on later identity events."""

    @property
    def table(self) -> Table:
        schema = (
            "activity_id string, anonymous_customer_id string, customer string, ts timestamp_ntz, "
            "came_anonymous boolean"
        )
        path = f"{self.folder}/views"
        return Table(
            self.spark, path, key=["activity_id"], layout=by_date("ts"), schema=schema
        )

    @property
    def windows(self) -> Table:
        """The identity windows, each with the timestamp and ID of the event that opened it."""
        schema = (
            "anonymous_customer_id string, customer string, ts timestamp_ntz, activity_id string, "
            "window_start timestamp_ntz, window_end timestamp_ntz"
        )
        return _device_table(self, "windows", DEVICE_CUSTOMER_KEY, schema)

    @property
    def anonymous_days(self) -> Table:
        """Index of the dates (`ts`) on which each device has views received without a customer."""
        schema = "anonymous_customer_id string, ts date"
        return _device_table(self, "anonymous_days", [DEVICE_COLUMN, "ts"], schema)

    def read(self) -> DataFrame:
        return super().read().drop("came_anonymous")

    def source(self) -> DataFrame:
        staged = _staged_streams(self.spark, self.inbox)
        events = extract_identity_events(staged)
        views = staged["event_data"].where(
            (col("activity") == "viewed_page") & isnotnull("ts")
        )
        return events.unionByName(views.select(*events.columns))

    def apply(self, batch: DataFrame, version: int) -> None:
        # Materialize the batch, or each use would rescan all its files regardless of later filters.
        flagged = batch.withColumn("_is_view", col("activity") == "viewed_page")
        events = identity.materialize_for_resolution(flagged, "_is_view")
        reassigned_intervals = self._update_windows(
            events.where("NOT _is_view"), version
        )
        new_views = events.where("_is_view").select(
            "activity_id", *DEVICE_CUSTOMER_KEY, "ts", UNRESOLVED_COLUMN, SAMPLED_COLUMN
        )
        affected_views = materialize(
            with_sample_flag(self._views_in_doubt(reassigned_intervals, version))
        )

        # The index rows cover the same devices as the new anonymous views, in far fewer rows.
        device_days = new_views.where(UNRESOLVED_COLUMN).select(
            DEVICE_COLUMN, to_date("ts").alias("ts")
        )
        index_rows = self.anonymous_days.at_version(version).add(device_days.distinct())
        devices = index_rows.select(DEVICE_COLUMN).unionByName(
            affected_views.select(DEVICE_COLUMN)
        )
        windows_table = self.windows.at_version(version + 1)
        shards = windows_table.layout.folders_of(devices)
        windows = windows_table.read(semi_join_filter(devices, DEVICE_COLUMN), shards)

        pending = union_all(
            [new_views, affected_views.withColumn(UNRESOLVED_COLUMN, lit(True))]
        )
        with_anonymous_flag = pending.withColumn("came_anonymous", isnull("customer"))
        resolved = identity.resolve_customers(with_anonymous_flag, materialize(windows))
        is_new_or_changed = isnull("stored") | ~col("customer").eqNullSafe(
            col("stored.customer")
        )
        upserts = resolved.where(is_new_or_changed).drop(
            "stored", UNRESOLVED_COLUMN, SAMPLED_COLUMN
        )
        self.table.at_version(version).add(upserts.dropDuplicates(["activity_id"]))

    def _update_windows(self, events: DataFrame, version: int) -> DataFrame:
        """Upsert new or changed identity windows; return the intervals whose customer changed."""
        table = self.windows.at_version(version)
        shards = table.layout.folders_of(events)
        existing = materialize(
            table.read(semi_join_filter(events, DEVICE_COLUMN), shards)
        )
        recomputed = identity.with_window_bounds(
            identity.get_first_identity_events(union_all([existing, events]))
        )
        old_bounds = existing.select(
            *DEVICE_CUSTOMER_KEY, struct("window_start", "window_end").alias("old")
        )
        changed = table.add(recomputed.subtract(existing)).join(
            old_bounds, [*DEVICE_CUSTOMER_KEY], "left"
        )
        start_extension = col("window_start"), least("window_end", "old.window_start")
        end_extension = greatest("window_start", "old.window_end"), col("window_end")
        intervals = changed.select(
            DEVICE_COLUMN,
            stack(lit(2), *start_extension, *end_extension).alias("_from", "_to"),
        )
        return intervals.where(col("_from") < col("_to"))

    def _views_in_doubt(self, intervals: DataFrame, version: int) -> DataFrame:
        """Return the originally anonymous views that need to be resolved again.

        For each device and day, this spans from the first reassigned interval to the last.
        """
        intervals = materialize(intervals)
        # The index has only key columns, so skip merge-on-read: collect_set deduplicates the rows.
        index_table = dataclasses.replace(
            self.anonymous_days.at_version(version), key=()
        )
        device_days = index_table.read(
            semi_join_filter(intervals, DEVICE_COLUMN),
            index_table.layout.folders_of(intervals),
        )
        days_by_device = device_days.groupBy(DEVICE_COLUMN).agg(
            collect_set("ts").alias("days")
        )
        overlapping_days = F.filter(
            "days", lambda day: day.between(to_date("_from"), to_date("_to"))
        )
        with_days = lookup_join(intervals, days_by_device, [DEVICE_COLUMN], "inner")
        daily_bounds = materialize(
            with_days.withColumn("_day", explode(overlapping_days))
            .groupBy(DEVICE_COLUMN, "_day")
            .agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"))
        )
        device_day_filter = lookup_join_filter(daily_bounds, DEVICE_COLUMN, "_day")

        def filter_affected_views(views: DataFrame) -> DataFrame:
            anonymous = device_day_filter(
                views.where("came_anonymous").withColumn("_day", to_date("ts"))
            )
            return anonymous.where(
                (col("ts") > col("_from")) & (col("ts") <= col("_to"))
            )

        table = self.table.at_version(version)
        affected_views = table.read(
            filter_affected_views,
            table.layout.folders_of(daily_bounds.withColumnRenamed("_day", "ts")),
        )
        return affected_views.select(
            "activity_id", DEVICE_COLUMN, "ts", struct("customer").alias("stored")
        )


def _device_table(
    job: StreamingJob, name: str, key: Sequence[str], schema: str
) -> Table:
    layout = by_key(DEVICE_COLUMN, shards=job.shards)
    return Table(
        job.spark, f"{job.folder}/{name}", key=key, layout=layout, schema=schema
    )


def _staged_streams(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    return {
        name: stage_source(stream_table(spark, input_dir, name), name)
        for name in IDENTITY_SOURCES
    }
