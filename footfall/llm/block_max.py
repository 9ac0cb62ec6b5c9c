"""Exact nearest-neighbor search over sparse vectors using a block-max inverted index.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (SIGIR 2011), with
blocks defined as row ranges so they align across terms. The per-term maximum weights in a block
give an upper bound on the score of any row in it. Each query scans blocks in descending order of
upper bound and terminates early once no remaining bound reaches its k-th best score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from footfall.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    split_by_size,
    concat_ranges,
    segment_sums,
)

_MAX_BOUND_CELLS = 2**21


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors with positive weights in CSR format: row i spans offsets[i]:offsets[i + 1]."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The number of terms in each row."""
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index."""
        sizes = self.sizes[rows]
        indices = concat_ranges(self.offsets[rows], sizes)
        return SparseRows(
            lengths_to_offsets(sizes), self.terms[indices], self.weights[indices]
        )


class BlockMaxIndex:
    """Posting lists partitioned into blocks. Bounds are tightest when similar rows are adjacent."""

    def __init__(self, rows: SparseRows, n_terms: int, block_rows: int = 128) -> None:
        self._block_rows = block_rows
        self._blocks = -(-len(rows) // block_rows)
        row_ids = lengths_to_segment_ids(rows.sizes)
        cells = rows.terms * self._blocks + row_ids // block_rows
        order = np.argsort(cells, kind="stable")
        self._places = (row_ids[order] % block_rows).astype(np.int32)
        self._weights = rows.weights[order]
        self._cell_offsets = lengths_to_offsets(
            np.bincount(cells, minlength=n_terms * self._blocks)
        )
        self._maxima = np.zeros((n_terms, self._blocks))
        np.maximum.at(self._maxima.reshape(-1), cells, rows.weights)

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` rows and scores, by descending positive inner product.

        Ties are broken by lowest row index. Missing results are padded with row -1 and score 0.
        """
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        non_empty = np.flatnonzero(queries.sizes)
        for batch in split_by_size(
            queries.sizes[non_empty] * self._blocks, _MAX_BOUND_CELLS
        ):
            rows[non_empty[batch]], scores[non_empty[batch]] = self._search(
                queries.take(non_empty[batch]), k
            )
        return rows, scores

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        term_bounds = self._maxima[queries.terms] * queries.weights[:, None]
        upper_bounds = segment_sums(term_bounds, queries.offsets)
        active = np.arange(len(queries))
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            # The tolerance avoids pruning blocks that could tie if the two sums round differently.
            active = active[
                upper_bounds[active, blocks[active]] * (1 + 1e-9) > scores[active, -1]
            ]
            if not len(active):
                break
            block_scores = self._score_blocks(queries.take(active), blocks[active])
            can_improve = block_scores.max(axis=1) >= scores[active, -1]
            to_update = active[can_improve]
            block_scores = block_scores[can_improve]
            candidates = blocks[to_update, None] * self._block_rows + np.arange(
                self._block_rows
            )
            all_rows = np.hstack([rows[to_update], candidates])
            all_scores = np.hstack([scores[to_update], block_scores])
            top_k = np.lexsort((all_rows, -all_scores))[:, :k]
            rows[to_update] = np.take_along_axis(all_rows, top_k, axis=1)
            scores[to_update] = np.take_along_axis(all_scores, top_k, axis=1)
        return rows, scores

    def _score_blocks(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute the inner product of each query with every row in its assigned block."""
        query_ids = lengths_to_segment_ids(queries.sizes)
        cells = queries.terms * self._blocks + blocks[query_ids]
        counts = self._cell_offsets[cells + 1] - self._cell_offsets[cells]
        postings = concat_ranges(self._cell_offsets[cells], counts)
        score_indices = (
            np.repeat(query_ids * self._block_rows, counts) + self._places[postings]
        )
        products = np.repeat(queries.weights, counts) * self._weights[postings]
        scores = np.bincount(score_indices, products, len(queries) * self._block_rows)
        return scores.reshape(len(queries), self._block_rows)
