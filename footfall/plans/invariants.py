"""Consistency checks within and across the identity layer tables.

Incremental runs and manual repairs can leave these tables out of sync, and a gap or overlap in the
ownership windows silently attributes activity to the wrong customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from footfall.functions.periods import to_timestamp_ntz
from footfall.operators.identity import (
    DEVICE_COLUMN,
    FIRST_WINDOW_START,
    LAST_WINDOW_END,
    DEVICE_CUSTOMER_KEY,
)
from footfall.plans import identity
from footfall.plans.warehouse import open_table
from footfall.quality.comparisons import ReconciliationRule, find_aggregate_mismatches
from footfall.quality.keys import find_duplicate_keys
from footfall.quality.sequences import find_range_violations, find_sequence_violations
from footfall.quality.suite import CheckResult, build_report
from footfall.storage.scratch import materialize_if_large

EVENTS = "identity_events"
SUMMARY = "identity_change_detector"
WINDOWS = "identity_time_windows"


def build_identity_checks(
    events: DataFrame, summary: DataFrame, windows: DataFrame
) -> list[CheckResult]:
    """Build the checks for the identity events, per-device summary and ownership windows."""
    reconciliation_rules = {
        "events": ReconciliationRule(F.sum("total_identity_events"), count("*")),
        "customers": ReconciliationRule(
            F.sum("customer_count"), count_distinct("customer")
        ),
    }
    sequence_violations = find_sequence_violations(
        events, "identity_sequence", group_by=DEVICE_CUSTOMER_KEY
    )
    pairs = materialize_if_large(
        events.groupBy(*DEVICE_CUSTOMER_KEY).agg(
            F.min("identity_sequence").alias("low")
        )
    )
    window_coverage = windows.groupBy(DEVICE_COLUMN).agg(
        F.min("window_start")
        .eqNullSafe(to_timestamp_ntz(FIRST_WINDOW_START))
        .alias("opens_in_time"),
        F.max("window_end")
        .eqNullSafe(to_timestamp_ntz(LAST_WINDOW_END))
        .alias("stays_open"),
    )
    gaps_and_overlaps = find_range_violations(
        windows,
        "window_start",
        "window_end",
        gaps="not_allowed",
        zero_length_allowed=True,
        group_by=[DEVICE_COLUMN],
    )
    return [
        CheckResult(EVENTS, "identity_sequence", "sequential", sequence_violations),
        CheckResult(
            EVENTS, "identity_sequence", "starts_at_one", pairs.where("NOT low <=> 1")
        ),
        CheckResult(
            EVENTS,
            "customer",
            "has_window",
            pairs.join(windows, [*DEVICE_CUSTOMER_KEY], "left_anti"),
        ),
        CheckResult(
            SUMMARY,
            DEVICE_COLUMN,
            "unique",
            find_duplicate_keys(summary, DEVICE_COLUMN),
        ),
        CheckResult(
            SUMMARY,
            DEVICE_COLUMN,
            "matches_events",
            find_aggregate_mismatches(
                summary, events, reconciliation_rules, [DEVICE_COLUMN]
            ),
        ),
        CheckResult(
            WINDOWS,
            "customer",
            "unique_per_device",
            find_duplicate_keys(windows, *DEVICE_CUSTOMER_KEY),
        ),
        CheckResult(WINDOWS, "window_start", "gapless", gaps_and_overlaps),
        CheckResult(
            WINDOWS,
            "window_start",
            "covers_the_past",
            window_coverage.where("NOT opens_in_time"),
        ),
        CheckResult(
            WINDOWS,
            "window_end",
            "covers_the_future",
            window_coverage.where("NOT stays_open"),
        ),
        CheckResult(
            WINDOWS,
            "customer",
            "has_event",
            windows.join(pairs, [*DEVICE_CUSTOMER_KEY], "left_anti"),
        ),
    ]


def identity_layer_tests(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run consistency checks on the stored identity tables, building any that are missing."""
    builders = {
        EVENTS: identity.identity_events,
        SUMMARY: identity.identity_change_detector,
        WINDOWS: identity.identity_time_windows,
    }

    def read_or_build_table(name: str) -> DataFrame:
        table = open_table(spark, warehouse, name)
        return (
            table.read()
            if table.exists()
            else builders[name](spark, data_dir, warehouse)
        )

    return build_report(build_identity_checks(*map(read_or_build_table, builders)))
