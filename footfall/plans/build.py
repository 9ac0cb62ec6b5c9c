"""Scheduled build from raw sources to conversion reports, resumable after an interruption."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from footfall.functions.numbers import or_zero
from footfall.operators.identity import (
    build_activity_stream,
    number_identity_events,
    build_ownership_windows,
)
from footfall.operators.relations import union_all
from footfall.operators.streams import prune_to_first_occurrences
from footfall.plans import conversion, identity, staging, streams
from footfall.plans.warehouse import LAYER_BY_TABLE, LAYERS, open_table
from footfall.quality import suite
from footfall.storage import filesystem
from footfall.storage.scratch import new_scratch_path, temporary_scratch
from footfall.storage.table import Table

log = logging.getLogger(__name__)

_REQUEST_FILE = "_request"

# Table builders in dependency order. Each reads staged sources or tables listed before it.
STEPS: dict[str, Callable[[Build], DataFrame]] = {
    "staging_tests": lambda build: suite.build_report(
        staging.build_staging_checks(build.staged)
    ),
    "identity_events": lambda build: number_identity_events(
        identity.extract_identity_events(build.staged)
    ),
    "identity_change_detector": lambda build: identity.build_device_summary(
        build["identity_events"]
    ),
    "identity_time_windows": lambda build: build_ownership_windows(
        _get_first_events(build)
    ),
    "activity_stream_build": lambda build: build_activity_stream(
        streams.product_activities(build.staged),
        build["identity_time_windows"],
        store_input=False,
    ),
    "person_stream_started_session": lambda build: build_activity_stream(
        streams.session_starts(build.staged["event_data"]),
        build["identity_time_windows"],
    ),
    "conversion_analysis": lambda build: conversion.signup_conversion(
        prune_to_first_occurrences(
            build["activity_stream_build"], "signed_up", "used_model"
        )
    ),
    "session_conversion_analysis": lambda build: conversion.session_conversion(
        prune_to_first_occurrences(
            build["person_stream_started_session"].unionByName(
                build["activity_stream_build"]
            ),
            "started_session",
            *conversion.MILESTONES,
        )
    ),
}

# Merge functions that upsert new events into the incremental tables.
MERGES: dict[str, Callable[[Build, Table], None]] = {
    "identity_change_detector": lambda build, table: identity.upsert_summary_after_watermark(
        table, build["identity_events"]
    ),
    "identity_time_windows": lambda build, table: _merge_windows(build, table),
}


class Build:
    """A run that builds the `STEPS` tables in `warehouse` from the raw tables in `data_dir`.

    Existing tables in `MERGES` are updated incrementally from recent events; others are rebuilt.
    Each run writes completion markers to its own directory under `_runs`. A marker is written only
    after its table is published, so a partially written table is rebuilt on resume.

    Args:
        run_date: Determines which devices count as recently active. Defaults to today in UTC.
        full_refresh: Rebuild every table, picking up late-arriving events that merges miss.
        staged: Staged sources to use instead of reading them from `data_dir`.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse: str,
        run_date: dt.date | None = None,
        full_refresh: bool = False,
        staged: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.run_date = run_date or dt.datetime.now(dt.UTC).date()
        self.staged = staged or staging.read_staged(spark, data_dir)
        self._spark = spark
        self._warehouse = warehouse
        self._full_refresh = full_refresh
        self._request = repr((data_dir, run_date, full_refresh))
        self._progress = self._progress_folder()

    def __getitem__(self, name: str) -> DataFrame:
        return self._table(name).read()

    def run(self, through_layer: str = "mart") -> list[str]:
        """Build pending tables up to and including `through_layer` and return their names.

        Resumes the latest run if it is incomplete and has the same parameters; otherwise starts a
        new one. Staging test failures are recorded in their report and do not stop the build.
        """
        layers = list(LAYERS)[: list(LAYERS).index(through_layer) + 1]
        staging.register_views(self.staged)
        self._progress = self._progress_folder()
        if not filesystem.exists(self._spark, f"{self._progress}/{_REQUEST_FILE}"):
            filesystem.write_text(
                self._spark, f"{self._progress}/{_REQUEST_FILE}", self._request
            )
        finished = filesystem.list_names(self._spark, self._progress)
        pending = [
            name
            for name in STEPS
            if name not in finished and LAYER_BY_TABLE[name] in layers
        ]
        for name in pending:
            with temporary_scratch():
                action = self._build(name)
            log.info("%s: %s", name, action)
            filesystem.write_text(self._spark, f"{self._progress}/{name}", action)
        return pending

    def inventory(self) -> DataFrame:
        """Summarize the staging views and the models completed in this run.

        Each row has the layer, materialization, `action` ('create', 'merge' or 'replace'), row
        count, and number of rows or underlying events with an identified customer.
        """
        names = set(filesystem.list_names(self._spark, self._progress)) & set(STEPS)
        actions = {
            n: filesystem.read_text(self._spark, f"{self._progress}/{n}") for n in names
        }
        view_action = actions.pop("staging_tests", "create")
        view_summaries = [
            _summarize_table(
                self._spark.table(view), view, "staging", "view", view_action
            )
            for view in staging.register_views(self.staged)
        ]
        table_summaries = [
            _summarize_table(
                self[name], name, LAYER_BY_TABLE[name], "table", actions[name]
            )
            for name in STEPS
            if name in actions
        ]
        return union_all(view_summaries + table_summaries)

    def _build(self, name: str) -> str:
        table = self._table(name)
        existed = table.exists()
        if existed and name in MERGES and not self._full_refresh:
            MERGES[name](self, table)
            return "merge"
        table.replace(STEPS[name](self))
        return "replace" if existed else "create"

    def _table(self, name: str) -> Table:
        return open_table(self._spark, self._warehouse, name)

    def _progress_folder(self) -> str:
        runs_dir = f"{self._warehouse}/_runs"
        latest_run_id = max(
            map(int, filesystem.list_names(self._spark, runs_dir)), default=0
        )
        markers = filesystem.list_names(self._spark, f"{runs_dir}/{latest_run_id}")
        can_resume = (
            _REQUEST_FILE in markers
            and not set(STEPS) <= set(markers)
            and filesystem.read_text(
                self._spark, f"{runs_dir}/{latest_run_id}/{_REQUEST_FILE}"
            )
            == self._request
        )
        return f"{runs_dir}/{latest_run_id if can_resume else latest_run_id + 1}"


def full_build_with_restart(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run a full refresh, restarting after the identity layer, and return the inventory."""
    warehouse = warehouse or new_scratch_path(spark, "warehouse")
    for layer in ("identity", "mart"):
        build = Build(spark, data_dir, warehouse, full_refresh=True)
        build.run(through_layer=layer)
    return build.inventory().drop("action", "identified_count")


def _get_first_events(build: Build) -> DataFrame:
    return build["identity_events"].where(col("identity_sequence") == 1)


def _merge_windows(build: Build, table: Table) -> None:
    device_summary = build["identity_change_detector"]
    identity.upsert_recent_windows(
        table, _get_first_events(build), device_summary, build.run_date
    )
    # Both streams scan this table several times; compact it so reads don't reapply the upserts.
    table.compact()


def _summarize_table(df: DataFrame, *labels: str) -> DataFrame:
    is_summary = "total_identity_events" in df.columns
    num_identified = (
        or_zero(F.sum("total_identity_events")) if is_summary else count("customer")
    )
    column_names = (
        "model_name",
        "layer",
        "materialized",
        "action",
        "row_count",
        "identified_count",
    )
    return df.agg(*map(lit, labels), count("*"), num_identified).toDF(*column_names)
