"""Tests for exact top-k inner product search."""

from __future__ import annotations

import math
import random

import pytest

from footfall.llm.vector_search import build_index, quantize, top_inner_products
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, create_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(rows, queries, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = (
            (sum(a * b for a, b in zip(query, vector)), id_) for id_, vector in rows
        )
        candidates = [
            (min(max(s, -(2**63)), 2**63 - 1), id_)
            for s, id_ in scores
            if id_ != query_id
        ]
        top_k = sorted(candidates, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query_id, rank, id_, score) for rank, (score, id_) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize(
    ("width", "reach"), [(2, 3), (24, 1000)], ids=["many_ties", "wide"]
)
def test_sharded_search_with_duplicate_vectors_matches_brute_force(spark, width, reach):
    rng = random.Random(0)
    vectors = [[rng.randint(-reach, reach) for _ in range(width)] for _ in range(600)]
    rows = list(zip(rng.sample(range(-999, 999), 900), vectors + vectors[:1] * 300))
    index = build_index(
        create_df(spark, VECTORS_SCHEMA, rows), shard_rows=200, leaf_size=12
    )
    result_df = top_inner_products(
        index, create_df(spark, VECTORS_SCHEMA, rows[::20]), k=10, block_rows=16
    )
    assert_rows(result_df, brute_force_knn(rows, rows[::20], 10))


def test_search_handles_edge_case_vectors_and_k_above_row_count(spark):
    rows = [
        (1, [3, -4]),
        (1, [3, -4]),
        (2, []),
        (3, [5]),
        (4, [0, 0, 7]),
        (5, [-(2**62), 2**40]),
    ]
    rows += [(6, [2**31 + 1, 1]), (7, [2**31 + 1, 0]), (8, [2**63 - 1, -(2**63)])]
    vectors_df = create_df(spark, VECTORS_SCHEMA, [*rows, (None, [1]), (9, None)])
    conflicting_df = with_conflicting_columns(
        vectors_df, ["shard", "score", "rank", "query_id"]
    )
    result_df = top_inner_products(
        build_index(conflicting_df, shard_rows=3), conflicting_df, k=20
    )
    assert_rows(result_df, brute_force_knn(rows, rows[1:], 20))


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.0001, 3e38], [], None, [1.0, None], [math.nan], [-math.inf]]
    quantized_df = create_df(spark, "v array<float>", zip(vectors)).select(
        quantize("v", 1024)
    )
    assert_rows(quantized_df, zip([[512, -1, 2**63 - 1], [], None, None, None, None]))


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    single_row_df = create_df(spark, VECTORS_SCHEMA, [(1, [1])])
    assert top_inner_products(build_index(empty_df), single_row_df, k=3).collect() == []
    assert top_inner_products(build_index(single_row_df), empty_df, k=3).collect() == []
