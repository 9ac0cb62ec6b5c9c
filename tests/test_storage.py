"""Tests for published tables and scratch storage."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, explode, lit, sequence

from footfall.plans.warehouse import open_table
from footfall.quality.suite import DataQualityError
from footfall.storage.layout import by_date, by_key
from footfall.storage.scratch import is_file_backed, materialize, temporary_scratch
from footfall.storage.table import Table
from tests.support import assert_rows, parse_datetime, create_df, get_physical_plan

KEY_VALUE_SCHEMA = "key string, value int"


def test_upserts_replace_by_key_and_survive_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["key"], max_writes=2)
    expected = {}
    for batch_id, keys in enumerate(
        [["a", None, "b"], ["a", "c"], [None, "c"], [], ["b", "d"]]
    ):
        table.add(create_df(spark, KEY_VALUE_SCHEMA, [(key, batch_id) for key in keys]))
        expected |= dict.fromkeys(keys, batch_id)
        assert_rows(table.read(), expected.items())
    table.compact()
    assert_rows(table.read(), expected.items())
    assert not any(
        old_path in file
        for old_path in table.superseded()
        for file in table.read().inputFiles()
    )


def test_compacting_recent_writes_does_not_rewrite_base_data(spark, tmp_path):
    table = Table(spark, str(tmp_path), max_writes=4)
    for i in range(14):
        table.add(spark.range(i, i + 1))
    assert_rows(table.read(), [(i,) for i in range(14)])
    assert len(list(tmp_path.glob("v00000000-*"))) == 2
    assert len(list(tmp_path.iterdir())) - len(table.superseded()) <= 5


def test_filtered_read_excludes_superseded_rows(spark, either_route, tmp_path):
    table = Table(spark, str(tmp_path), key=["key"])
    for rows in ([("a", 1), ("b", 1)], [("a", 2), ("c", 1)], [("c", 3)]):
        table.add(create_df(spark, KEY_VALUE_SCHEMA, rows))
    assert_rows(table.read(lambda df: df.where("value = 1")), [("b", 1)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).where(assert_true(col("id") < 99).isNull()))
    assert_rows(table.read(), [(0,), (1,)])
    table.replace(spark.range(1))
    assert_rows(table.read(), [(0,)])


@pytest.mark.parametrize("ids", [["a", "a"], ["a", None]])
def test_stream_with_duplicate_or_null_ids_is_not_published(spark, tmp_path, ids):
    table = open_table(spark, str(tmp_path), "activity_stream_build")
    df = create_df(
        spark, "activity_id string, activity string, ts timestamp_ntz", zip(ids, "xx")
    )
    with pytest.raises(DataQualityError):
        table.replace(df)
    assert not table.exists()


def test_versioned_writes_are_idempotent_and_reads_see_only_earlier_versions(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), schema="id long", max_writes=1)
    assert table.read().isEmpty()
    for version in (0, 1, 1, 2, 2, 3, 3):
        assert table.at_version(version).read().count() == version
        assert_rows(
            table.at_version(version).add(spark.range(version, version + 1)),
            [(version,)],
        )
    assert_rows(table.read(), [(0,), (1,), (2,), (3,)])


def test_clustered_table_supports_full_reads_and_date_pruning(
    spark, either_route, tmp_path
):
    rows = [
        (parse_datetime("2025-01-01 23:59"), 1),
        (parse_datetime("2025-01-02"), 2),
        (None, 3),
    ]
    table = Table(spark, str(tmp_path), layout=by_date("ts"))
    assert_rows(table.replace(create_df(spark, "ts timestamp_ntz, n int", rows)), rows)
    partition_df = table.read(folders={"2025-01-02"})
    assert "cluster" in get_physical_plan(partition_df).partition("PartitionFilters")[2]
    assert_rows(partition_df, rows[1:2])
    assert_rows(table.read(folders={None}), rows[2:])
    assert len(list(tmp_path.glob("*/cluster=*"))) == 3
    assert table.replace(table.read().limit(0)).columns == ["ts", "n"]


def test_clustered_files_are_sorted(spark, either_route, tmp_path):
    rows = [
        (parse_datetime(f"2025-01-0{n % 3 + 1} {n % 23:02}:00"), "ab"[n % 2])
        for n in range(200)
    ]
    table = Table(
        spark, str(tmp_path), layout=by_date("ts", "activity", folders="month")
    )
    table.replace(create_df(spark, "ts timestamp_ntz, activity string", rows))
    rows_per_file = [
        pq.ParquetFile(path).read().to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, rows_per_file)) == len(rows)
    for file_rows in rows_per_file:
        sort_keys = [
            (row["ts"].date(), row["activity"], row["ts"]) for row in file_rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_temporary_scratch_deletes_only_files_created_in_its_scope(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    existing_file = get_first_input_file(materialize(spark.range(1)))
    with temporary_scratch():
        temp_file = get_first_input_file(materialize(spark.range(1)))
        assert temp_file.exists()
    assert existing_file.exists() and not temp_file.exists()


def test_table_sharded_by_key_reads_only_matching_shard(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["key"], layout=by_key("key", shards=8))
    table.add(create_df(spark, KEY_VALUE_SCHEMA, [(str(i), 0) for i in range(80)]))
    upserted_df = table.add(create_df(spark, KEY_VALUE_SCHEMA, [("7", 1)]))
    shard_values = dict(
        table.read(folders=table.layout.folders_of(upserted_df)).collect()
    )
    assert shard_values["7"] == 1 and len(shard_values) < 25


def test_compaction_preserves_latest_note(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert table.note() == ""
    for note in ("first", "second"):
        table.add(spark.range(1), note)
    table.compact()
    assert table.note() == "second"


def test_is_file_backed_accepts_only_direct_file_scans(spark):
    materialized_df = materialize(spark.range(3))
    assert is_file_backed(materialized_df.where("id > 0").select("id"))
    assert not is_file_backed(materialized_df.select(explode(sequence(lit(0), "id"))))
