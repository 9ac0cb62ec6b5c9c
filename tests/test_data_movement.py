"""Tests that large-input paths cut shuffle and I/O with unchanged results. All IDs are synthetic."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from footfall.operators.identity import (
    DEVICE_COLUMN,
    build_activity_stream,
    build_ownership_windows,
)
from footfall.operators.packed_ids import pack_ids, unpack_ids
from footfall.operators.relations import deduplicate, union_all
from footfall.operators.repeats import drop_sparse_duplicates
from footfall.operators.skew import MAX_GROUP_ROWS_SETTING
from footfall.operators.streams import prune_to_first_occurrences
from footfall.plans.conversion import signup_conversion
from footfall.plans.identity import extract_identity_events
from footfall.plans.staging import read_staged
from footfall.plans.streams import product_activities
from footfall.plans.warehouse import open_table
from footfall.quality.keys import find_duplicate_keys
from footfall.quality.suite import DataQualityError
from footfall.storage.scratch import SMALL_INPUT_SETTING, materialize
from tests.support import (
    assert_rows,
    parse_datetime,
    with_row_counter,
    create_df,
    settings,
    write_tables,
)

LARGE_INPUT_SETTINGS = {SMALL_INPUT_SETTING: "0"}


def sum_shuffle_metric(df, metric: str) -> int:
    """Execute the DataFrame and sum a metric across all shuffle exchanges in its plan."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return value + sum(
            sum_subtree(node.children().apply(n)) for n in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    """Return staged page views, logins, model calls and signups.

    Page views span one shared device and several single-user and unidentified devices.
    Ten of them are delivered twice.
    """
    rng = random.Random(0)

    def generate_id():
        return uuid.UUID(int=rng.getrandbits(128))

    def make_event(minute, **fields):
        ts = parse_datetime("2025-01-01") + dt.timedelta(minutes=minute)
        return {"uuid": str(generate_id()), "ts": ts, "received_at": ts, **fields}

    customers = [generate_id().hex for _ in range(10)]
    devices = [str(generate_id())] * 5 + [str(generate_id()) for _ in range(10)]
    views = [
        make_event(n, event="$pageview", distinct_id=rng.choice(devices))
        for n in range(2000)
    ]
    duplicates = [
        {**view, "path": "/again", "received_at": parse_datetime("2025-02-01")}
        for view in views[:10]
    ]
    logins = [
        make_event(
            200 * n, event="$identify", distinct_id=devices[n], hash_email=customer
        )
        for n, customer in enumerate(customers)
    ]
    calls = [make_event(n, email=customers[n % 10]) for n in range(500)]
    signup_times = ["2025-01-01 02:00", "2025-01-01 00:01", *["2024-12-31"] * 8]
    signups = [
        {"unique_id": c, "customer": c, "signedup_at": parse_datetime(t)}
        for c, t in zip(customers, signup_times)
    ]
    tables = {
        "event_data": views + duplicates + logins,
        "model_usage": calls,
        "signed_up_data": signups,
    }
    return read_staged(
        spark, write_tables(tmp_path_factory.mktemp("sources"), **tables)
    )


@pytest.fixture(scope="module")
def windows(staged):
    return materialize(build_ownership_windows(extract_identity_events(staged)))


@pytest.fixture(scope="module")
def stream(staged, windows):
    return materialize(build_activity_stream(product_activities(staged), windows))


def test_deduplication_shuffles_only_duplicate_activities(spark, staged):
    expected = product_activities(staged).collect()
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert_rows(product_activities(staged), expected)
        assert (
            sum_shuffle_metric(product_activities(staged), "shuffleRecordsWritten")
            <= 20
        )


def test_stream_is_unchanged_when_only_sample_is_materialized(
    spark, staged, windows, stream
):
    with settings(spark, {**LARGE_INPUT_SETTINGS, MAX_GROUP_ROWS_SETTING: "128"}):
        result_df = build_activity_stream(
            product_activities(staged), windows, store_input=False
        )
        assert_rows(result_df, stream.collect())


def test_rows_skipping_identity_resolution_are_read_in_one_scan(spark, windows, stream):
    anonymous_df = stream.withColumn("customer", lit(None).cast("string"))
    subset_df = materialize(anonymous_df.where("activity = 'viewed_page'").limit(20))
    edge_cases = [
        (DEVICE_COLUMN, None),
        (DEVICE_COLUMN, ""),
        ("customer", ""),
        ("ts", None),
        ("activity_id", None),
    ]
    edge_case_dfs = [
        subset_df.withColumn(name, lit(value)) for name, value in edge_cases
    ]
    activities_df = materialize(union_all([anonymous_df, subset_df, *edge_case_dfs]))
    order_by = ["ts", "activity_id", DEVICE_COLUMN, "link", "feature_json"]
    expected = build_activity_stream(activities_df, windows, order_by).collect()
    tracked_df, rows_read = with_row_counter(activities_df)
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert_rows(
            build_activity_stream(tracked_df, windows, order_by, store_input=False),
            expected,
        )
    # Three scans: one for sampling, one for rows from known devices and one for the remaining rows.
    assert rows_read.value == 3 * len(expected)


def test_hash_collisions_do_not_drop_rows(spark, monkeypatch):
    monkeypatch.setattr("footfall.operators.repeats._HASH_BITS", 5)
    keys = [None, None, "", "7", *map(str, range(30))]
    df = create_df(spark, "place int, key string", enumerate(keys))
    with settings(spark, LARGE_INPUT_SETTINGS):
        expected = deduplicate(df, ["key"], ["place"]).collect()
        assert_rows(drop_sparse_duplicates(df, ["key"], ["place"]), expected)


def test_pack_ids_round_trips_any_string_and_compacts_uuids(spark):
    sample_id = uuid.UUID(int=0xABCDEF << 64)
    texts = [
        str(sample_id),
        sample_id.hex,
        str(sample_id).upper(),
        f"{sample_id}\n",
        f"{sample_id.hex[1:]}\n",
        "-" * 36,
    ]
    # The last value is deliberately invalid UTF-8.
    values = [
        *(text.encode() for text in [*texts, "", "0", "00", "\x01", "é"]),
        None,
        b"\xff\xfe",
    ]
    df = create_df(spark, "raw binary", zip(values)).withColumn(
        "id", col("raw").cast("string")
    )
    packed_df = materialize(pack_ids(df, ["id"]))
    packed_by_raw = dict(packed_df.collect())
    assert [len(packed_by_raw[value]) for value in values[:2]] == [17, 17]
    assert len(set(packed_by_raw.values())) == len(values)
    unpacked_df = unpack_ids(packed_df, ["id"]).select("raw", col("id").cast("binary"))
    assert_rows(unpacked_df, zip(values, values))


def test_pruning_keeps_repeat_usage_only_for_customers_active_before_signup(
    spark, stream
):
    with settings(spark, LARGE_INPUT_SETTINGS):
        pruned_df = materialize(
            prune_to_first_occurrences(stream, "signed_up", "used_model")
        )
    assert pruned_df.count() == 10 + 2 * 50 + 8
    assert_rows(signup_conversion(pruned_df), signup_conversion(stream).collect())


def test_conversion_report_scans_stream_twice(spark, stream):
    expected = signup_conversion(stream).collect()
    tracked_df, rows_read = with_row_counter(stream)
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert_rows(
            signup_conversion(
                prune_to_first_occurrences(tracked_df, "signed_up", "used_model")
            ),
            expected,
        )
    assert rows_read.value == 2 * stream.count()


def test_pruning_preserves_conversion_report_for_edge_cases_and_empty_input(
    spark, windows
):
    schema = "activity_id string, customer string, activity string, ts timestamp_ntz"
    activities = ["used_model", "signed_up", "used_model", "signed_up", "used_model"]
    rows = [
        (
            None if day == 3 else str(day),
            customer,
            activity,
            parse_datetime(f"2025-01-0{day}"),
        )
        for customer in (None, "", "ann")
        for day, activity in enumerate(activities, start=1)
    ]
    null_cols = {
        name: lit(None).cast("string")
        for name in (DEVICE_COLUMN, "link", "feature_json")
    }
    df = create_df(spark, schema, rows * 2).withColumns(
        {**null_cols, "revenue_impact": lit(0)}
    )
    edge_case_df = materialize(build_activity_stream(df, windows))
    for stream_df, customer_count in (
        (edge_case_df, 3),
        (materialize(edge_case_df.limit(0)), 0),
    ):
        expected = signup_conversion(stream_df).collect()
        assert len(expected) == customer_count
        with settings(spark, LARGE_INPUT_SETTINGS):
            pruned_df = prune_to_first_occurrences(stream_df, "signed_up", "used_model")
            assert_rows(signup_conversion(pruned_df), expected)


def test_large_stream_is_zstd_compressed_and_ids_are_validated(spark, stream, tmp_path):
    table = open_table(spark, str(tmp_path), "activity_stream_build")
    single_row_df = materialize(stream.limit(1))
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert_rows(table.replace(stream), stream.collect())
        for invalid_df in (
            single_row_df,
            single_row_df.withColumn("activity_id", lit(None).cast("string")),
        ):
            with pytest.raises(DataQualityError, match="null or repeated"):
                table.validate(stream.unionByName(invalid_df))
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_valid_stream_is_not_rescanned_for_duplicate_candidates(
    spark, stream, tmp_path, monkeypatch
):
    # Shorten the hashes so this small dataset has collisions, as millions of IDs would.
    monkeypatch.setattr("footfall.operators.repeats._HASH_BITS", 5)
    tracked_df, rows_read = with_row_counter(stream)
    with settings(spark, LARGE_INPUT_SETTINGS):
        open_table(spark, str(tmp_path), "activity_stream_build").validate(tracked_df)
    # Two scans: one to hash the IDs and one to check for nulls.
    assert rows_read.value == 2 * stream.count()


def test_uniqueness_check_shuffles_less_than_half_of_key_bytes(spark, staged):
    with settings(spark, LARGE_INPUT_SETTINGS):
        duplicates_df = find_duplicate_keys(staged["event_data"], "activity_id")
        assert sum_shuffle_metric(duplicates_df, "shuffleBytesWritten") < 2000 * 36 / 2
        assert [row.row_count for row in duplicates_df.collect()] == [2] * 10
