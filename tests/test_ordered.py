"""Test that skew-safe window measures and lookup joins split hot keys without changing results."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    format_string,
    lit,
    nullif,
    row_number,
    when,
)

from footfall.operators import ordered
from footfall.operators.relations import join_null_safe
from footfall.operators.skew import (
    SLICE_COLUMN,
    slice_hot_groups,
    find_hot_groups,
    lookup_join,
    prefiltered_lookup_join,
)
from footfall.storage.scratch import SMALL_INPUT_SETTING
from footfall.storage.scratch import materialize
from tests.support import assert_rows, create_df, get_physical_plan, settings

MEASURES = {
    "previous": lambda before, after, group: before[-1] if before else None,
    "following": lambda before, after, group: after[0] if after else None,
    "sum_before": lambda before, after, group: sum(before),
    "max_before": lambda before, after, group: max(before, default=None),
    "max_after": lambda before, after, group: max(after, default=None),
    "group_first": lambda before, after, group: group[0] if group else None,
    "group_last": lambda before, after, group: group[-1] if group else None,
    "group_sum": lambda before, after, group: sum(group),
    "group_max": lambda before, after, group: max(group, default=None),
}


@pytest.fixture
def one_hot_key(spark):
    """Yield 300,000 rows, a third sharing one key, with only the small-input fast path disabled."""
    with settings(
        spark, {SMALL_INPUT_SETTING: "0", "spark.footfall.maxGroupRows": "40000"}
    ):
        key = when(col("id") % 3 == 0, None).otherwise(col("id") % 1000)
        yield spark.range(300_000).withColumn("key", key)


def test_window_measures_match_reference_implementation(spark, either_route):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, "", f"cold{row_id % 40}"]),
            rng.choice([None, "", 'quo"te', "é", "🌿", "z"]),
            row_id,
            rng.randint(-5, 5) if rng.random() < 0.15 else None,
        )
        for row_id in range(400)
    ]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is not None, row[1] or "", row[2])):
        groups[row[0]].append(row)

    def get_non_nulls(frame_rows):
        return [row[3] for row in frame_rows if row[3] is not None]

    expected = []
    for group in groups.values():
        for index, row in enumerate(group):
            frames = (
                get_non_nulls(group[:index]),
                get_non_nulls(group[index + 1 :]),
                get_non_nulls(group),
            )
            expected.append(
                (*row, *(measure(*frames) for measure in MEASURES.values()), index + 1)
            )
    measures = {name: getattr(ordered, name)("value") for name in MEASURES}
    df = create_df(spark, "key string, label string, id int, value int", rows)
    result_df = ordered.with_window_measures(
        df, ["key"], ["label", "id"], measures | {"n": ordered.row_number()}
    )
    assert_rows(result_df, expected)


def test_hot_key_is_split_into_small_ordered_slices(one_hot_key):
    hot_groups = find_hot_groups(one_hot_key, ["key"])
    sliced_df = slice_hot_groups(one_hot_key, hot_groups, ["id"]).rows.where(
        "key IS NULL"
    )
    slices = sorted(
        sliced_df.groupBy(SLICE_COLUMN)
        .agg(count("*"), F.min("id"), F.max("id"))
        .collect()
    )
    assert len(hot_groups.hashes) == 1
    assert max(size for _, size, _, _ in slices) < 15_000
    assert all(earlier[3] < later[2] for earlier, later in zip(slices, slices[1:]))


def test_hot_key_with_duplicate_rows_is_split_and_numbered_without_gaps(one_hot_key):
    duplicates_df = one_hot_key.select("key", lit("same").alias("content"))
    sliced_df = slice_hot_groups(
        duplicates_df, find_hot_groups(duplicates_df, ["key"]), ["content"]
    ).rows
    assert (
        sliced_df.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < 15_000
    )
    numbered_df = ordered.with_window_measures(
        duplicates_df, ["key"], ["content"], {"n": ordered.row_number()}
    )
    stats_df = numbered_df.where("key IS NULL").agg(
        count_distinct("n"), F.min("n"), F.max("n")
    )
    assert_rows(stats_df, [(100_000, 1, 100_000)])


def test_long_slice_boundaries_are_truncated_and_preserve_order(
    one_hot_key, monkeypatch
):
    monkeypatch.setattr("footfall.operators.skew._CUT_CHARACTERS", 1000)
    link = concat(format_string("%06d", "id"), lit("/long" * 20)).alias("link")
    df = materialize(one_hot_key.select("key", "id", link))
    numbered_df = ordered.with_window_measures(
        df, ["key"], ["link"], {"n": ordered.row_number()}
    )
    assert (
        "/long" * 20 not in numbered_df._jdf.queryExecution().optimizedPlan().toString()
    )
    expected_row_number = row_number().over(Window.partitionBy("key").orderBy("id"))
    assert (
        numbered_df.withColumn("expected", expected_row_number)
        .where("n != expected")
        .isEmpty()
    )


def test_duplicates_are_numbered_without_gaps_after_task_retry(one_hot_key):
    def fail_once(batches):
        for batch_index, batch in enumerate(batches):
            task = TaskContext.get()
            if (
                batch_index == 1
                and task.partitionId() == 0
                and task.attemptNumber() == 0
            ):
                raise RuntimeError("simulated loss of an executor")
            yield batch

    duplicates_df = one_hot_key.repartition(4).select("key", lit(0).alias("content"))
    flaky_df = duplicates_df.mapInArrow(fail_once, duplicates_df.schema)
    numbered_df = ordered.with_window_measures(
        flaky_df, ["key"], ["content"], {"n": ordered.row_number()}
    )
    stats_df = numbered_df.where("key IS NULL").agg(
        count("n"), count_distinct("n"), F.max("n")
    )
    assert_rows(stats_df, [(100_000, 100_000, 100_000)])


def test_unpartitioned_window_runs_in_parallel_across_long_null_runs(spark):
    sparse_value = when(col("id") % 150_000 == 0, col("id").cast("string"))
    measures = {
        "back": ordered.previous(sparse_value),
        "on": ordered.following(sparse_value),
    }
    result_df = ordered.with_window_measures(spark.range(400_000), [], ["id"], measures)
    assert f"hashpartitioning({SLICE_COLUMN}" in get_physical_plan(result_df)
    assert_rows(
        result_df.groupBy("back", "on").count(),
        [
            (None, "150000", 1),
            ("0", "150000", 149_999),
            ("0", "300000", 1),
            ("150000", "300000", 149_999),
            ("150000", None, 1),
            ("300000", None, 99_999),
        ],
    )


def test_unskewed_keys_use_standard_window(one_hot_key):
    unskewed_df = one_hot_key.where("key IS NOT NULL")
    plan = get_physical_plan(
        ordered.with_window_measures(
            unskewed_df, ["key"], ["id"], {"n": ordered.row_number()}
        )
    )
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("keys", [[], ["id"]])
@pytest.mark.parametrize("size", [0, 1])
def test_empty_and_single_row_inputs(spark, as_if_large, keys, size):
    result_df = ordered.with_window_measures(
        spark.range(size), keys, ["id"], {"n": ordered.row_number()}
    )
    assert_rows(result_df, [(0, 1)] * size)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join(spark, as_if_large, how):
    df = create_df(spark, "key bigint", [(key,) for key in [1, 2, None] * 50 + [3, 4]])
    lookup_df = create_df(
        spark, "key int, name string", [(1, "one"), (3, "three"), (None, "none")]
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert "Union" in get_physical_plan(joined_df)
    assert_rows(joined_df, join_null_safe(df, lookup_df, ["key"], how).collect())


def test_prefiltered_lookup_join_keeps_all_matches(spark, either_route):
    df = spark.range(20_000).select(nullif(col("id") % 5_000, lit(0)).alias("key"))
    lookup_df = (
        df.where("key IS NULL OR key % 7 = 0").distinct().withColumn("extra", lit(1))
    )
    expected = join_null_safe(df, lookup_df, ["key"], "inner").collect()
    assert_rows(prefiltered_lookup_join(df, lookup_df, ["key"]), expected)
