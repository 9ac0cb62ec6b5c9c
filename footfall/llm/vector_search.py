"""Exact top-k inner-product search over sharded vectors, with one KD-tree per shard.

Each query first searches a single home shard. Its k-th best score there is a lower bound for the
final result, which is used in the other shards to prune subtrees and avoid shuffling most
candidates. Each task pairs one shard with one block of queries, so neither set is ever broadcast.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from footfall.functions.columns import ColumnOrName
from footfall.llm.arrays import unpack_list_array, lengths_to_segment_ids, concat_ranges
from footfall.llm.kd_tree import LOWEST, KDTree
from footfall.llm.tasks import initialize_workers
from footfall.storage.scratch import materialize

_QUERY_KEY = ["query_id", "variant"]


@dataclass(frozen=True)
class ShardedIndex:
    """Materialized KD-trees, one (`shard`, `tree`) row each, and the number of shards."""

    trees: DataFrame
    shards: int


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each component x to floor(scale * x); return null unless all are finite."""
    doubles = transform(vector, lambda x: x.cast("double"))
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def build_index(
    vectors: DataFrame, shard_rows: int = 16_384, leaf_size: int = 256
) -> ShardedIndex:
    """Index each row's integer `vector` by its `vec_id`, dropping rows where either is null.

    Rows are sharded evenly regardless of content, so duplicate vectors do not cause skew.
    """
    valid_rows = _drop_incomplete_rows(vectors)
    num_shards = max(math.ceil(valid_rows.count() / shard_rows), 1)

    def build_shard_tree(group: pa.Table) -> pa.Table:
        tree = KDTree.build(
            group["vec_id"].to_numpy(), _to_matrix(group["vector"]), leaf_size
        )
        buffer = io.BytesIO()
        np.savez(buffer, **vars(tree))
        return pa.table({"shard": group["shard"][:1], "tree": [buffer.getvalue()]})

    initialize_workers(vectors.sparkSession)
    sharded = materialize(
        valid_rows.withColumn(
            "shard", _hash_partition_id(num_shards, monotonically_increasing_id())
        )
    )
    trees = sharded.groupBy("shard").applyInArrow(
        build_shard_tree, "shard long, tree binary"
    )
    return ShardedIndex(materialize(trees), num_shards)


def top_inner_products(
    index: ShardedIndex, queries: DataFrame, k: int, block_rows: int = 16_384
) -> DataFrame:
    """Return the top `k` indexed rows by inner product for each query (`vec_id`, `vector`).

    The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`. Ties go to the
    smaller id. A query never matches its own id, and gets fewer rows if the index is too small.

    Queries with a null id or vector are dropped and the rest are deduplicated. Duplicate indexed
    rows are ranked separately. Shorter vectors are zero-padded. Scores saturate at the limits of
    the 64-bit range. Other columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    distinct_queries = (
        _drop_incomplete_rows(queries).distinct().toDF("query_id", "vector")
    )
    keyed_queries = materialize(
        distinct_queries.withColumn("variant", xxhash64("query_id", "vector"))
    )
    num_blocks = max(math.ceil(keyed_queries.count() / block_rows), 1)
    home_shard = pmod("variant", lit(index.shards))

    home_requests = keyed_queries.withColumns(
        {"shard": home_shard, "floor": lit(LOWEST)}
    )
    home_results = materialize(
        _search(index, home_requests, math.ceil(num_blocks / index.shards), k)
    )
    kth_best = when(count("*") == k, F.min("score")).alias("floor")
    with_bounds = keyed_queries.join(
        home_results.groupBy(*_QUERY_KEY).agg(kth_best), _QUERY_KEY, "left"
    )
    fanout_requests = with_bounds.withColumn(
        "shard", _explode_partition_ids(index.shards)
    ).where(col("shard") != home_shard)

    candidates = home_results.unionByName(
        _search(index, fanout_requests, num_blocks, k)
    )
    rank = row_number().over(
        Window.partitionBy(*_QUERY_KEY).orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _search(
    index: ShardedIndex, requests: DataFrame, num_blocks: int, k: int
) -> DataFrame:
    """Return the top `k` rows in each request's `shard` that score at least its `floor`."""
    output_columns = [*_QUERY_KEY, "vec_id", "score"]

    def search_block(trees: pa.Table, block: pa.Table) -> pa.Table:
        if not len(trees) or not len(block):
            return pa.table(
                [np.zeros(0, np.int64)] * len(output_columns), output_columns
            )
        tree = KDTree(**np.load(io.BytesIO(trees["tree"][0].as_py())))
        vectors = _to_matrix(block["vector"], tree.points.shape[1])
        min_scores = block["floor"].fill_null(LOWEST).to_numpy()
        query_indices, ids, scores = tree.search(
            vectors, block["query_id"].to_numpy(), min_scores, k
        )
        return pa.table(
            [*block.select(_QUERY_KEY).take(query_indices).columns, ids, scores],
            output_columns,
        )

    trees = index.trees.withColumn("block", _explode_partition_ids(num_blocks)).groupBy(
        "shard", "block"
    )
    request_blocks = requests.withColumn(
        "block", _hash_partition_id(num_blocks, col("variant"))
    )
    schema = ", ".join(f"{name} long" for name in output_columns)
    return trees.cogroup(request_blocks.groupBy("shard", "block")).applyInArrow(
        search_block, schema
    )


def _drop_incomplete_rows(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed.dropna()


def _hash_partition_id(num_partitions: int, key: Column) -> Column:
    return pmod(xxhash64(key), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_partitions - 1)))


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `width` (default: the maximum length)."""
    offsets, values = unpack_list_array(vectors.combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)), np.int64)
    matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = (
        values.fill_null(0).to_numpy()
    )
    return matrix[:, :width]
