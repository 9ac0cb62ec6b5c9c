"""A KD-tree for exact maximum inner product search over integer vectors.

Based on Friedman, Bentley and Finkel (1977), with the priority search of Arya and Mount (1993).
Nodes split at the median of their widest dimension and store a tight bounding box. Queries traverse
the tree best-first as a batch, so that leaves are scored by matrix multiplication; each query
prunes the subtrees that cannot reach its k-th best score.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

from footfall.llm.arrays import positions_in_runs

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


@dataclass(frozen=True)
class KDTree:
    """An array-backed balanced tree: node 1 is the root, and node n has children 2n and 2n + 1.

    Attributes:
        ids: The id of each point.
        points: The points, in leaf order.
        spans: The [start, end) index range of each node's points.
        boxes: The minimum and maximum corners of each node's bounding box.
        radii: The maximum L2 norm of each node's points.
    """

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    boxes: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> KDTree:
        """Build a tree from at least one point."""
        n_leaves = 2 ** ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        order = np.argsort(ids, kind="stable")
        norms = np.linalg.norm(points, axis=1)
        spans = np.zeros((2 * n_leaves, 2), np.int64)
        radii = np.zeros(2 * n_leaves)
        boxes = np.zeros((2 * n_leaves, 2, points.shape[1]))
        spans[1] = 0, len(ids)
        for node in range(1, 2 * n_leaves):
            start, end = spans[node]
            indices = order[start:end]
            coords = points[indices]
            boxes[node], radii[node] = (coords.min(axis=0), coords.max(axis=0)), norms[
                indices
            ].max()
            if node < n_leaves:
                split_dim = np.ptp(boxes[node], axis=0).argmax()
                order[start:end] = indices[
                    np.argsort(coords[:, split_dim], kind="stable")
                ]
                middle = (start + end) // 2
                spans[2 * node], spans[2 * node + 1] = (start, middle), (middle, end)
        min_dtype = np.min_scalar_type(
            min(int(points.min()), -int(points.max()) - 1, -1)
        )
        return cls(ids[order], points[order].astype(min_dtype), spans, boxes, radii)

    def search(
        self,
        queries: np.ndarray,
        excluded_ids: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top `k` as (query indices, ids, scores), breaking ties by lowest id.

        Args:
            queries: Query vectors with the same dimension as the points.
            excluded_ids: For each query, an id to exclude from its results.
            thresholds: For each query, a score already reached by k points outside this tree.
        """
        top_k = _TopKBuffer(len(queries), k)
        float_queries = queries.astype(float)
        thresholds = np.maximum(
            thresholds, self._first_floors(queries, excluded_ids, thresholds, k)
        )
        frontier = [(0.0, 1, np.arange(len(queries)), np.full(len(queries), np.inf))]
        while frontier:
            _, node, active, bounds = heapq.heappop(frontier)
            active = active[bounds >= thresholds[active]]
            if not len(active):
                continue
            if node < len(self.spans) // 2:
                for child in (2 * node, 2 * node + 1):
                    bounds = self.upper_bounds(child, float_queries[active])
                    heapq.heappush(frontier, (-bounds.mean(), child, active, bounds))
                continue
            ids, scores = self._score_leaf(node, queries[active])
            rows, cols = np.nonzero(scores >= thresholds[active, None])
            is_eligible = ids[cols] != excluded_ids[active[rows]]
            rows, cols = rows[is_eligible], cols[is_eligible]
            top_k.offer(active[rows], ids[cols], scores[rows, cols])
            thresholds[active] = np.maximum(
                thresholds[active], top_k.scores[active, -1]
            )
        return (
            np.nonzero(top_k.is_filled)[0],
            top_k.ids[top_k.is_filled],
            top_k.scores[top_k.is_filled],
        )

    def upper_bounds(self, node: int, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with the node's points.

        Takes the tighter of two bounds. One is the score at the bounding box's best corner. The
        other uses 2 * dot(q, p) = |q|^2 + |p|^2 - |q - p|^2, where |q - p| is at least the distance
        from q to the box.
        """
        (low, high), radius = self.boxes[node], self.radii[node]
        corner_bound = np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low
        deltas = queries - np.clip(queries, low, high)
        squared_norms = np.einsum("ij,ij->i", queries, queries) + radius**2
        distance_bound = (squared_norms - np.einsum("ij,ij->i", deltas, deltas)) / 2
        return np.maximum(
            np.minimum(corner_bound, distance_bound) + 1e-9 * squared_norms, LOWEST
        )

    def _first_floors(
        self,
        queries: np.ndarray,
        excluded_ids: np.ndarray,
        known_thresholds: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Initialise missing pruning thresholds to the k-th best score in a greedily chosen leaf."""
        thresholds = np.full(len(queries), LOWEST)
        stack = [(1, np.flatnonzero(known_thresholds == LOWEST))]
        while stack:
            node, active = stack.pop()
            if len(active) and node < len(self.spans) // 2:
                float_queries = queries[active].astype(float)
                left, right = (
                    self.upper_bounds(2 * node + side, float_queries) for side in (0, 1)
                )
                stack += [
                    (2 * node, active[left >= right]),
                    (2 * node + 1, active[left < right]),
                ]
            elif len(active) and np.ptp(self.spans[node]) >= k:
                ids, scores = self._score_leaf(node, queries[active])
                scores[ids == excluded_ids[active, None]] = LOWEST
                thresholds[active] = np.partition(scores, -k, axis=1)[:, -k]
        return thresholds

    def _score_leaf(
        self, node: int, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf's ids and exact inner products, clipped to the int64 range."""
        span = slice(*self.spans[node])
        float_queries = queries.astype(float)
        if (
            np.abs(float_queries).max() * float_queries.shape[1] * self.radii[node]
            < 2**52
        ):
            scores = float_queries @ self.points[span].astype(float).T
        else:
            scores = queries.astype(object) @ self.points[span].astype(object).T
            scores = np.clip(scores, LOWEST, HIGHEST)
        return self.ids[span], scores.astype(np.int64)


class _TopKBuffer:
    """The top `k` ids and scores for each query, in descending score order."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.ids = np.full((n_queries, k), HIGHEST)
        self.scores = np.full((n_queries, k), LOWEST)
        self.is_filled = np.zeros((n_queries, k), bool)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge in candidates, which must score at least as high as their query's k-th best."""
        qualifies = (scores > self.scores[query_indices, -1]) | (
            ids <= self.ids[query_indices, -1]
        )
        updated_rows = np.unique(query_indices[qualifies])
        is_filled = self.is_filled[updated_rows]
        query_indices = np.append(
            query_indices[qualifies], np.repeat(updated_rows, is_filled.sum(axis=1))
        )
        ids = np.append(ids[qualifies], self.ids[updated_rows][is_filled])
        scores = np.append(scores[qualifies], self.scores[updated_rows][is_filled])
        order = np.lexsort((ids, ~scores, query_indices))
        ranks = positions_in_runs(query_indices[order])
        order = order[ranks < self.ids.shape[1]]
        ranks = ranks[ranks < self.ids.shape[1]]
        slots = query_indices[order], ranks
        self.ids[slots], self.scores[slots] = ids[order], scores[order]
        self.is_filled[slots] = True
