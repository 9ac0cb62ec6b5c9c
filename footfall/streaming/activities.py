"""Streaming jobs that maintain hourly activity counts, occurrence numbers and conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from footfall.functions.periods import Interval, truncate
from footfall.operators import ordered
from footfall.operators.relations import join_null_safe, union_all
from footfall.operators.streams import (
    JOIN_KEY,
    OCCURRENCE_COLUMN,
    PERSON_ACTIVITY_KEY,
    REPEATED_AT_COLUMN,
    TIME_ORDER,
    filter_activities,
    with_join_key,
)
from footfall.plans.staging import stage_source
from footfall.sources.tables import stream_table
from footfall.storage.layout import by_date, by_key
from footfall.storage.scratch import materialize, materialize_if_large
from footfall.storage.table import Table
from footfall.streaming.base import StreamingJob, lookup_join_filter, semi_join_filter


class HourlyActivities(StreamingJob):
    """Counts page views and logins per hour, deduplicating redelivered events."""

    @property
    def table(self) -> Table:
        schema = "hour_start timestamp_ntz, activity string, event_count long, anonymous_count long"
        key = ["hour_start", "activity"]
        layout = by_date("hour_start", folders="month")
        return Table(
            self.spark, f"{self.folder}/hours", key=key, layout=layout, schema=schema
        )

    @property
    def seen(self) -> Table:
        """Events already counted. Duplicates share a timestamp, so only a batch's days are read."""
        schema = "activity_id string, activity string, ts timestamp_ntz, is_anonymous boolean"
        return Table(
            self.spark, f"{self.folder}/seen", layout=by_date("ts"), schema=schema
        )

    def source(self) -> DataFrame:
        events = stage_source(
            stream_table(self.spark, self.inbox, "event_data"), "event_data"
        )
        return events.where(isnotnull("activity") & isnotnull("ts")).select(
            "activity_id", "activity", "ts", isnull("customer").alias("is_anonymous")
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        seen_table = self.seen.at_version(version)
        hourly_table = self.table.at_version(version)
        events = materialize(batch.distinct())
        partitions = seen_table.layout.folders_of(events)
        seen_events = seen_table.read(
            semi_join_filter(events, "activity_id"), partitions
        )
        new_events = seen_table.add(
            events.join(seen_events, "activity_id", "left_anti")
        )
        increments = new_events.select(
            truncate("ts", "hour").alias("hour_start"),
            "activity",
            lit(1).alias("event_count"),
            col("is_anonymous").cast("int").alias("anonymous_count"),
        )
        existing = hourly_table.read(
            semi_join_filter(increments, *hourly_table.key),
            hourly_table.layout.folders_of(increments),
        )
        combined = increments.unionByName(existing)
        totals = (
            F.sum(name).alias(name) for name in ("event_count", "anonymous_count")
        )
        hourly_table.add(combined.groupBy(*hourly_table.key).agg(*totals))


class ActivityOccurrences(StreamingJob):
    """Maintains each person's occurrence numbers and next-occurrence times, handling late data.

    Renumbering starts at the last stored row before a person's earliest new row. For in-order data
    that is the person's latest row, so no history is read.
    """

    @property
    def table(self) -> Table:
        schema = (
            "activity_id string, activity string, join_key string, ts timestamp_ntz, "
            "activity_occurrence int, activity_repeated_at timestamp_ntz"
        )
        path = f"{self.folder}/activities"
        return Table(
            self.spark, path, key=["activity_id"], layout=by_date("ts"), schema=schema
        )

    @property
    def latest(self) -> Table:
        """State per person and activity: the latest row and the dates that contain rows."""
        schema = (
            "join_key string, activity string, days array<date>, "
            "row struct<ts timestamp_ntz, activity_id string, activity_occurrence int>"
        )
        path = f"{self.folder}/latest"
        layout = by_key(JOIN_KEY, shards=self.shards)
        return Table(
            self.spark, path, key=PERSON_ACTIVITY_KEY, layout=layout, schema=schema
        )

    def source(self) -> DataFrame:
        activity_log = with_join_key(
            stream_table(self.spark, self.inbox, "activity_log")
        )
        return activity_log.select("activity_id", "activity", JOIN_KEY, "ts")

    def apply(self, batch: DataFrame, version: int) -> None:
        new_rows = materialize(batch)
        state_table = self.latest.at_version(version)
        batch_stats = new_rows.groupBy(*PERSON_ACTIVITY_KEY).agg(
            F.min("ts").alias("_since"), collect_set(to_date("ts")).alias("_new_days")
        )
        shards = state_table.layout.folders_of(new_rows)
        existing_state = state_table.read(
            semi_join_filter(new_rows, *PERSON_ACTIVITY_KEY), shards
        )
        state = materialize(
            join_null_safe(batch_stats, existing_state, PERSON_ACTIVITY_KEY, "left")
        )

        measures = {
            "_first_number": ordered.group_first(OCCURRENCE_COLUMN),
            "_place": ordered.row_number(),
            "_next_time": ordered.following("ts"),
        }
        combined = materialize_if_large(
            union_all([self._tails(state, version), new_rows])
        )
        occurrence = (coalesce("_first_number", lit(1)) + col("_place") - 1).cast("int")
        next_ts = col("_next_time")
        is_unchanged = occurrence.eqNullSafe(
            col(OCCURRENCE_COLUMN)
        ) & next_ts.eqNullSafe(col(REPEATED_AT_COLUMN))
        changed = ordered.with_window_measures(
            combined, PERSON_ACTIVITY_KEY, TIME_ORDER, measures
        ).where(~is_unchanged)
        renumbered = changed.withColumns(
            {OCCURRENCE_COLUMN: occurrence, REPEATED_AT_COLUMN: next_ts}
        )
        upserted = self.table.at_version(version).add(renumbered.drop(*measures))

        row_struct = struct(*TIME_ORDER, OCCURRENCE_COLUMN).alias("row")
        latest_rows = upserted.where(isnull(REPEATED_AT_COLUMN)).select(
            *PERSON_ACTIVITY_KEY, row_struct
        )
        days = array_union("_new_days", coalesce("days", "_new_days")).alias("days")
        state_table.add(
            join_null_safe(
                state.select(*PERSON_ACTIVITY_KEY, days),
                latest_rows,
                PERSON_ACTIVITY_KEY,
                "inner",
            )
        )

    def _tails(self, state: DataFrame, version: int) -> DataFrame:
        """Return stored rows per person and activity, starting at the last one before `_since`."""
        table = self.table.at_version(version)
        is_late = col("_since") <= col("row.ts")
        late_keys = state.where(is_late)
        first_day = to_date("_since")
        previous_active_day = array_max(F.filter("days", lambda day: day < first_day))
        days = array_append(
            F.filter("days", lambda day: day >= first_day), previous_active_day
        )
        late_key_filter = lookup_join_filter(
            late_keys.select(*PERSON_ACTIVITY_KEY, "_since"), *PERSON_ACTIVITY_KEY
        )

        def filter_affected_rows(df: DataFrame) -> DataFrame:
            is_affected = isnull(REPEATED_AT_COLUMN) | (
                col(REPEATED_AT_COLUMN) >= col("_since")
            )
            return late_key_filter(df).where(is_affected).drop("_since")

        partitions = table.layout.folders_of(
            late_keys.select(explode(days).alias("ts"))
        )
        in_order_rows = state.where(~is_late).select(*PERSON_ACTIVITY_KEY, "row.*")
        return union_all([table.read(filter_affected_rows, partitions), in_order_rows])


class SessionConversions(StreamingJob):
    """Matches each session to the person's first purchase within one hour of its start.

    Sessions and purchases may arrive out of order and days late. A late-arriving purchase with an
    earlier timestamp replaces the stored match.
    """

    WINDOW = Interval(1, "hour")
    SESSION, PURCHASE = "started_session", "made_purchase"

    @property
    def table(self) -> Table:
        schema = (
            "activity_id string, join_key string, ts timestamp_ntz, target_activity_id string, "
            "target_timestamp timestamp_ntz, target_revenue decimal(12,2)"
        )
        path = f"{self.folder}/conversions"
        return Table(
            self.spark, path, key=["activity_id"], layout=by_date("ts"), schema=schema
        )

    @property
    def history(self) -> Table:
        """All sessions and purchases received so far."""
        return Table(self.spark, f"{self.folder}/history", layout=by_date("ts"))

    def source(self) -> DataFrame:
        activity_log = with_join_key(
            stream_table(self.spark, self.inbox, "activity_log")
        )
        events = filter_activities(activity_log, self.SESSION, self.PURCHASE).where(
            isnotnull(JOIN_KEY)
        )
        hour_bucket = self.WINDOW.block("ts").alias("hour")
        return events.select(
            "activity_id", "activity", JOIN_KEY, "ts", "revenue_impact", hour_bucket
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        new_rows = self.history.at_version(version).add(batch)
        window_bounds = explode(
            array(self.WINDOW.before("ts"), self.WINDOW.after("ts"))
        )
        partitions = self.history.layout.folders_of(
            new_rows.select(window_bounds.alias("ts"))
        )
        # A new row can affect sessions in its own hour bucket and the previous one. Their matching
        # purchases fall in those two buckets or the next.
        bucket_offsets = {self.SESSION: (-1, 0), self.PURCHASE: (-1, 0, 1)}
        buckets = (
            struct(
                lit(activity).alias("activity"), (col("hour") + offset).alias("hour")
            )
            for activity, offsets in bucket_offsets.items()
            for offset in offsets
        )
        affected_keys = new_rows.select(JOIN_KEY, inline(array(*buckets)))
        history_table = self.history.at_version(version + 1)
        candidates = history_table.read(
            semi_join_filter(affected_keys, *affected_keys.columns), partitions
        )
        self.table.at_version(version).add(
            self._conversions(materialize_if_large(candidates))
        )

    def _conversions(self, events: DataFrame) -> DataFrame:
        is_session = col("activity") == self.SESSION
        purchase = struct(
            col("activity_id").alias("target_activity_id"),
            col("ts").alias("target_timestamp"),
            col("revenue_impact").alias("target_revenue"),
        )
        # A purchase must be strictly after the session, so purchases sort first on timestamp ties.
        with_next_purchase = ordered.with_window_measures(
            events.withColumn("_is_session", is_session),
            [JOIN_KEY],
            ["ts", "_is_session", "activity_id"],
            {"next": ordered.following(when(~is_session, purchase))},
        )
        is_in_window = col("next.target_timestamp") <= self.WINDOW.after("ts")
        return with_next_purchase.where(is_session & is_in_window).select(
            "activity_id", JOIN_KEY, "ts", "next.*"
        )
