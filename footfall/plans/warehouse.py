"""Warehouse table definitions: each model's location, storage layout and pre-publish validation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from footfall.operators.identity import DEVICE_COLUMN, DEVICE_CUSTOMER_KEY
from footfall.operators.repeats import find_duplicate_candidates
from footfall.operators.reshape import value_counts
from footfall.operators.streams import ID_COLUMNS
from footfall.quality.rules import find_failing_rows
from footfall.quality.suite import assert_no_failures
from footfall.storage.layout import by_date
from footfall.storage.scratch import new_scratch_path
from footfall.storage.table import Table


def _validate_non_null_ids(rows: DataFrame) -> None:
    assert_no_failures(
        find_failing_rows(rows, isnotnull("activity_id")), "activity_id is null"
    )


def _validate_unique_ids(rows: DataFrame) -> None:
    key = ("activity", "activity_id")
    has_id = isnotnull("activity_id")
    candidates_df = find_duplicate_candidates(rows.where(has_id), key, expect_none=True)
    id_counts_df = value_counts(candidates_df.unionByName(rows.where(~has_id)), *key)
    is_valid = has_id & (col("row_count") == 1)
    assert_no_failures(
        find_failing_rows(id_counts_df, is_valid), "activity_id is null or repeated"
    )


_DATE_PARTITIONED_TABLE = partial(
    Table, layout=by_date("ts", folders="month", ids=ID_COLUMNS)
)
_STREAM_TABLE = partial(
    Table,
    layout=by_date("ts", "activity", folders="month", ids=ID_COLUMNS),
    validate=_validate_unique_ids,
)

# Tables by layer. Each layer has its own directory, so access can be granted per layer.
LAYERS = {
    "staging": {"staging_tests": Table},
    "identity": {
        "identity_events": partial(Table, validate=_validate_non_null_ids),
        "identity_change_detector": partial(Table, key=[DEVICE_COLUMN]),
        "identity_time_windows": partial(Table, key=DEVICE_CUSTOMER_KEY),
    },
    "intermediate": {
        "activity_stream_build": _STREAM_TABLE,
        "own_rows_activity_stream": _STREAM_TABLE,
        "person_stream_started_session": _DATE_PARTITIONED_TABLE,
        "person_stream_made_purchase": _DATE_PARTITIONED_TABLE,
        "person_stream_viewed_product": _DATE_PARTITIONED_TABLE,
    },
    "mart": {
        "conversion_analysis": _DATE_PARTITIONED_TABLE,
        "session_conversion_analysis": _DATE_PARTITIONED_TABLE,
        "attribution_analysis": Table,
        "churn_analysis": Table,
        "customer_history": partial(Table, key=["customer", "valid_from"]),
        "date_dimension": Table,
        "dim_customers": Table,
        "fct_daily_activities": partial(
            Table, layout=by_date("activity_date", folders="year")
        ),
    },
}
LAYER_BY_TABLE = {name: layer for layer, tables in LAYERS.items() for name in tables}


def open_table(spark: SparkSession, warehouse: str | None, name: str) -> Table:
    """Open a model's table under `warehouse`, or under a new scratch path if none is given."""
    root = warehouse or new_scratch_path(spark, "warehouse")
    layer = LAYER_BY_TABLE[name]
    return LAYERS[layer][name](spark, f"{root}/{layer}/{name}")
