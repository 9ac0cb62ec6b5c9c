"""Tests for column selection, unions, deduplication, pivots and quantiles."""

from __future__ import annotations

import operator
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc

from footfall.operators import relations, reshape
from footfall.operators.quantiles import exact_quantiles, with_group_quantiles
from footfall.sources.tables import find_catalog_tables, find_tables
from tests.support import assert_rows, create_df, get_physical_plan, write_tables


@pytest.fixture
def shirts(spark):
    small_shirts = [("S", "red", 1), ("S", "red", 2), ("S", "it's blue", 2)]
    rows = [*small_shirts, ("M", None, 4), (None, "Red", 8)]
    return create_df(spark, "size string, colour string, sold int", rows)


def test_deduplicate_keeps_rows_with_nulls_and_limits_groups_before_shuffle(shirts):
    deduplicated_df = relations.deduplicate(shirts, ["size"], [desc("sold"), "colour"])
    assert "1, Partial" in get_physical_plan(deduplicated_df)
    assert_rows(
        deduplicated_df, [("S", "it's blue", 2), ("M", None, 4), (None, "Red", 8)]
    )


def test_select_all_and_empty_text_to_null(spark):
    df = create_df(
        spark, "`a.b` string, Secret string, n int", [("", "x", 0), (" ", "y", None)]
    )
    cleaned_df = relations.empty_text_to_null(df)
    selected_df = relations.select_all(
        cleaned_df, exclude=["SECRET"], prefix="p_", suffix="_s"
    )
    assert selected_df.columns == ["p_a.b_s", "p_n_s"]
    assert_rows(selected_df, [(None, 0), (" ", None)])


def test_union_matches_columns_case_insensitively_and_uses_first_type(spark):
    tables = {
        "old": create_df(
            spark, "id string, Name string", [("1", "a"), ("0", "hidden")]
        ),
        "new": create_df(spark, "name string, extra int, ID int", [("b", 5, 2)]),
    }
    union_df = relations.union_tables(
        tables, column_types={"EXTRA": "double"}, condition="id > 0"
    )
    assert union_df.dtypes[1:] == [
        ("id", "string"),
        ("Name", "string"),
        ("extra", "double"),
    ]
    assert_rows(union_df, [("old", "1", "a", None), ("new", "2", "b", 5.0)])
    assert relations.union_tables(
        tables, include=["NAME"], source_column=None
    ).columns == ["Name"]
    with pytest.raises(ValueError, match="not both"):
        relations.union_tables(tables, include=["id"], exclude=["name"])


def test_finds_tables_by_pattern_in_directory_and_catalog(spark, tmp_path):
    input_dir = write_tables(tmp_path)
    assert list(find_tables(spark, input_dir, "%DATA", exclude="s%")) == [
        "event_data",
        "payment_data",
    ]
    for name in ("payment_data", "payment_ledger"):
        spark.catalog.createTable(f"found_{name}", f"{input_dir}/{name}.parquet")
    catalog_tables = find_catalog_tables(spark, "DEF%", "FOUND_%", exclude="%ledge_")
    assert list(catalog_tables) == ["default.found_payment_data"]


def test_joins_with_an_empty_table_are_optimized_away(spark, shirts):
    empty_df = relations.empty_table(spark, "size string")
    for left, right, how in [
        (empty_df, shirts, "inner"),
        (shirts, empty_df, "left_anti"),
    ]:
        assert "Join" not in get_physical_plan(
            relations.join_null_safe(left, right, ["size"], how)
        )


def test_scalar_subquery_falls_back_to_default(shirts):
    max_sold = relations.scalar_subquery(shirts.agg(F.max("sold")))
    fallback = relations.scalar_subquery(
        shirts.where("sold > 99").select("sold"), default=-1
    )
    assert_rows(
        shirts.where(col("sold") == max_sold).select("colour", fallback), [("Red", -1)]
    )


def test_distinct_values_are_sorted_by_frequency_or_custom_order(spark, shirts):
    assert reshape.collect_distinct_values(shirts, "colour") == [
        "red",
        "Red",
        "it's blue",
        None,
    ]
    assert reshape.collect_distinct_values(
        shirts, "sold", order=[desc("sold")], limit=2
    ) == [8, 4]
    assert reshape.collect_distinct_values(
        shirts, "size", condition="sold > 99", default=["L"]
    ) == ["L"]
    assert len(reshape.collect_distinct_values(spark.range(10_001), "id")) == 10_001


def test_pivot_counts_infers_pivot_values(spark):
    rows = [
        ("a", "x.y"),
        ("a", "x.y"),
        ("a", "XY"),
        ("b", None),
        (None, "XY"),
        (None, ""),
    ]
    pivoted_df = reshape.pivot_counts(
        create_df(spark, "key string, kind string", rows), "key", "kind", "n_"
    )
    assert pivoted_df.columns == ["key", "n_xy", "n_xy_2", "n_"]
    assert_rows(pivoted_df, [("a", 1, 2, 0), ("b", 0, 0, 0), (None, 1, 0, 1)])


def test_pivot_fills_empty_cells_with_zero(shirts):
    pivot_exprs = reshape.pivot_columns("colour", ["red", "Red", "it's blue"])
    pivoted_df = shirts.groupBy("size").agg(*pivot_exprs)
    assert pivoted_df.columns == ["size", "red", "red_2", "its_blue"]
    assert_rows(pivoted_df, [("S", 2, 0, 1), ("M", 0, 0, 0), (None, 0, 1, 0)])


def test_pivot_with_custom_comparison_and_aggregate(shirts):
    pivot_exprs = reshape.pivot_columns(
        "sold",
        [1, 4],
        aggregate=count_distinct,
        then=col("size"),
        otherwise=None,
        compare=operator.ge,
        prefix="sizes_from_",
        name_of=str,
    )
    assert shirts.agg(*pivot_exprs).first().asDict() == {
        "sizes_from_1": 2,
        "sizes_from_4": 1,
    }


def test_unpivot_keeps_nulls_and_casts_booleans_to_strings(spark):
    df = create_df(
        spark, "id int, note string, paid boolean, n int", [(1, "x", True, None)]
    )
    unpivoted_df = reshape.unpivot(df, keep=["id"], remove=["NOTE"])
    assert_rows(unpivoted_df, [(1, "paid", "true"), (1, "n", None)])


def test_exact_quantiles_match_numpy(spark, either_route):
    rng = random.Random(5)
    random_values = [rng.uniform(-9, 9) for _ in range(200)]
    groups = {"wide": random_values, None: [1.0, 1.0, 4.0], "one": [2.0]}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_df(spark, "key string, x double", [*rows, ("empty", None)])
    quantiles = {"least": 0, "median": 0.5, "high": 0.95, "greatest": 1}
    assert_rows(
        exact_quantiles(df, "x", quantiles, ["key"]),
        [
            (key, *np.quantile(xs, list(quantiles.values())).tolist())
            for key, xs in groups.items()
        ],
    )


def test_with_group_quantiles_defaults_to_global_quantiles(spark):
    assert_rows(
        with_group_quantiles(spark.range(2), "id", {"median": 0.5}),
        [(0, 0.5), (1, 0.5)],
    )
