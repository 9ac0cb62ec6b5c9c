"""Type 2 slowly changing dimension (SCD2) snapshots for point-in-time reporting."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from footfall.functions.periods import to_timestamp_ntz
from footfall.operators.relations import join_null_safe
from footfall.storage.table import Table


def update_scd2_snapshot(
    history: Table,
    current_df: DataFrame,
    key: Sequence[str],
    tracked_columns: Sequence[str],
    run_time: dt.datetime,
) -> None:
    """Add a version for each key in `current_df` that is new or whose `tracked_columns` changed.

    A version is valid from its run time (`valid_from`) until that of the next version (`valid_to`).
    Only new versions and the versions they close are written. Comparisons are null-safe, and a key
    missing from `current_df` keeps its latest version open. Rerunning with the same input is
    idempotent; rerunning with different input corrects that run's versions.

    Args:
        history: History table keyed by `key` and `valid_from`. Created on the first run.
        current_df: Current state, with one row per key.

    Raises:
        ValueError: If the history already contains a later run.
    """
    if (latest_run := history.note()) and dt.datetime.fromisoformat(
        latest_run
    ) > run_time:
        raise ValueError(f"The history already reaches to {latest_run}")
    run_ts = to_timestamp_ntz(run_time)
    null_ts = lit(None).cast("timestamp_ntz")
    new_version = struct(
        run_ts.alias("valid_from"), null_ts.alias("valid_to"), *tracked_columns
    )
    changes_df = current_df.select(*key, new_version.alias("new"))
    versions = array("new")
    if history.exists():
        latest_df = history.read().where(isnull("valid_to"))
        existing_df = latest_df.select(
            *key, struct("valid_from", "valid_to", *tracked_columns).alias("old")
        )
        before, after = (
            struct(*(f"{side}.{n}" for n in tracked_columns)) for side in ("old", "new")
        )
        changes_df = join_null_safe(changes_df, existing_df, key, "left").where(
            isnull("old") | (before != after)
        )
        closed_version = when(
            col("old.valid_from") < run_ts, col("old").withField("valid_to", run_ts)
        )
        versions = array_compact(array("new", closed_version))
    history.add(changes_df.select(*key, inline(versions)), run_time.isoformat())
