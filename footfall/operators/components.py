"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
pass every node merges into the member of its neighbourhood with the smallest hash. The graph
shrinks by a constant factor on average, regardless of topology, so long chains need only O(log n)
passes, and a star with millions of leaves needs two. Each pass costs several jobs however few
edges remain, so once the edges fit in one task they are contracted in a single step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from footfall.operators.skew import lookup_join, get_max_group_rows
from footfall.storage.scratch import materialize, materialize_if_large


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated `node` to its `component`, identified by one of its members.

    Args:
        edges: Two non-null columns of one type. Direction, duplicates and self-loops are ignored.
    """
    graph = materialize(_canonicalize_edges(edges.toDF("a", "b")))
    mappings = []
    while graph.count() > get_max_group_rows(graph):
        mappings.append(
            materialize_if_large(_choose_merge_targets(graph, seed=len(mappings)))
        )
        partially_mapped = materialize_if_large(
            _map_nodes_to_components(graph, "a", mappings[-1])
        )
        graph = materialize(
            _canonicalize_edges(
                _map_nodes_to_components(partially_mapped, "b", mappings[-1])
            )
        )

    # Compose the mappings in reverse order so that each join is only as large as its own pass.
    components = materialize(_contract_in_single_task(graph))
    for mapping in reversed(mappings):
        components = materialize_if_large(
            _map_nodes_to_components(mapping, "component", components)
        )
    return components


def _contract_in_single_task(graph: DataFrame) -> DataFrame:
    # Defined locally so that Spark serializes it by value for workers that lack this library.
    def contract(edges: pa.Table) -> pa.Table:
        nodes = pa.concat_arrays(
            [*edges["a"].chunks, *edges["b"].chunks]
        ).dictionary_encode()
        endpoints = nodes.indices.to_numpy().reshape(2, -1)
        roots = np.arange(len(nodes.dictionary))
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.table(
            {"node": nodes.dictionary, "component": nodes.dictionary.take(roots)}
        )

    single_group = graph.repartition(1).groupBy()
    return single_group.applyInArrow(contract, graph.toDF("node", "component").schema)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_merge_targets(graph: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = (
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("name"))
        for endpoint in ("a", "b")
    )
    candidates = graph.select(
        explode(array("a", "b")).alias("node"), least(*ranked_endpoints)
    )
    targets = (
        candidates.toDF("node", "offer").groupBy("node").agg(F.min("offer")["name"])
    )
    return targets.toDF("node", "component")


def _map_nodes_to_components(
    df: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its component, leaving unmapped nodes unchanged."""
    joined = lookup_join(df, components.toDF(node_col, "_merged"), [node_col], "left")
    return joined.withColumn(node_col, coalesce("_merged", node_col)).drop("_merged")
