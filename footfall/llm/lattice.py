"""Subword segmentation lattices with best-path and N-best decoding.

A forward Viterbi pass finds the best score from the start to every position. A backward A* search
then enumerates complete paths in score order, using those scores as an exact heuristic, so it
never expands an unnecessary path (Nagata, "A stochastic Japanese morphological analyzer
using a forward-DP backward-A* N-best search algorithm", COLING 1994).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from itertools import count

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import HashTable, mix, lengths_to_offsets
from footfall.llm.texts import is_utf8_start_byte, text_bytes

# A lattice edge: (start position, exclusive end position, piece id).
Edge = tuple[int, int, int]

_CODE_BITS = 21
_NO_CHARACTER = 2**_CODE_BITS - 1


class PieceTrie:
    """Trie of vocabulary pieces, with its edges stored in a hash table."""

    def __init__(
        self, pieces: Mapping[str, int], scores: np.ndarray, unknown_id: int
    ) -> None:
        """Build the trie. `scores` is indexed by piece id and includes the unknown token."""
        nodes = {"": 0}
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        keys = [
            nodes[prefix[:-1]] << _CODE_BITS | ord(prefix[-1])
            for prefix in nodes
            if prefix
        ]
        self._children = HashTable(2 * len(nodes))
        self._children.put(mix(np.array(keys, np.uint64)), np.arange(1, len(nodes)))
        self._ids = np.array([pieces.get(prefix, -1) for prefix in nodes], np.int32)
        self.scores = np.append(scores, -np.inf)
        self.unknown_id = unknown_id

    def endings(self, codes: np.ndarray) -> np.ndarray:
        """Return piece ids indexed by [end position, length - 1], or -1 where none matches."""
        starts = np.flatnonzero(codes != _NO_CHARACTER)
        nodes = np.zeros(len(starts), np.int32)
        ids_by_length = [np.full(len(codes), -1, np.int32)]
        ids_by_length[0][starts + 1] = self.unknown_id
        for length in count(1):
            keys = nodes.astype(np.uint64) << _CODE_BITS | codes[starts + length - 1]
            nodes = self._children.get(mix(keys))
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            if not len(starts):
                return np.column_stack(ids_by_length)
            if length > 1:
                ids_by_length.append(np.full(len(codes), -1, np.int32))
            ids = self._ids[nodes]
            ids_by_length[-1][starts[ids >= 0] + length] = ids[ids >= 0]


class Lattice:
    """Concatenated lattices of non-empty words. A word of n characters has n + 1 positions.

    Attributes:
        codes: The code point after each position.
        offsets: Each word's start position, followed by the total number of positions.
        forward: The Viterbi score at each position, measured from the start of its word.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        data, byte_offsets = text_bytes(words, " ")
        self.codes = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4").copy()
        self.offsets = lengths_to_offsets(is_utf8_start_byte(data))[byte_offsets]
        self.codes[self.offsets[1:] - 1] = _NO_CHARACTER
        self._scores, self._endings = trie.scores, trie.endings(self.codes)
        self.forward = np.zeros(len(self.codes))
        self._best_lengths = np.zeros(len(self.codes), np.int64)
        self._leads = np.full(len(self.codes), np.inf)

        positions = self.offsets[:-1] + 1
        for step in count(1):
            if not len(positions):
                break
            lengths = np.arange(1, min(step, self._endings.shape[1]) + 1)[:, None]
            path_scores = self.forward[positions - lengths]
            path_scores += self._scores[self._endings[positions, : len(lengths)].T]
            best = path_scores.argmax(axis=0), np.arange(len(positions))
            self.forward[positions], self._best_lengths[positions] = (
                path_scores[best],
                best[0] + 1,
            )
            path_scores[best] = -np.inf
            self._leads[positions] = self.forward[positions] - path_scores.max(axis=0)
            positions = positions[self.codes[positions] != _NO_CHARACTER] + 1

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end positions and piece ids on each word's best path, and each word's margin.

        The margin is the score gap to the second-best path, or infinity if there is only one path.
        """
        is_on_path = np.zeros(len(self.codes), bool)
        positions = self.offsets[1:] - 1
        while len(positions):
            is_on_path[positions] = True
            positions = positions - self._best_lengths[positions]
            positions = positions[self._best_lengths[positions] > 0]
        ends = np.flatnonzero(is_on_path)
        margins = np.minimum.reduceat(
            self._leads[ends], np.searchsorted(ends, self.offsets[:-1])
        )
        return ends, self._endings[ends, self._best_lengths[ends] - 1], margins

    def paths(
        self, first_word: int, end_word: int
    ) -> Iterator[tuple[float, list[Edge]]]:
        """Yield (loss, edges) for each path through a range of words, best first.

        A partial path runs from some position to the end. Its priority is its own score plus the
        forward score at that position, stored as a loss relative to the best total score.
        """
        first, last = self.offsets[[first_word, end_word]].tolist()
        forward = self.forward[first:last].tolist()
        endings = self._endings[first:last]
        incoming_edges = [[] for _ in forward]
        ends, length_idx = np.nonzero(endings >= 0)
        ids = endings[ends, length_idx]
        pieces = zip(
            (ends - length_idx - 1).tolist(), ids.tolist(), self._scores[ids].tolist()
        )
        for end, piece in zip(ends.tolist(), pieces):
            incoming_edges[end].append(piece)

        # Break ties in LIFO order so that paths with equal scores are explored depth-first.
        tie_breaker = count(-1, -1)
        heap = [(0.0, 0, len(forward) - 1, None)]
        while heap:
            loss, _, end, suffix = heapq.heappop(heap)
            if end <= 0:
                yield loss, list(_iter_linked_edges(suffix))
                continue
            # At the start of a word, continue from the end of the previous word.
            end -= not incoming_edges[end]
            for start, piece, score in reversed(incoming_edges[end]):
                new_loss = loss + (forward[end] - (forward[start] + score))
                edge = first + start, first + end, piece
                heapq.heappush(
                    heap, (new_loss, next(tie_breaker), start, (edge, suffix))
                )


def _iter_linked_edges(node: tuple | None) -> Iterator[Edge]:
    while node:
        edge, node = node
        yield edge
