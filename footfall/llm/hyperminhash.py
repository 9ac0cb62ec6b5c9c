"""HyperMinHash sketches of shingle sets, plus exact sets for verifying candidate matches.

Based on Yu and Weber, "HyperMinHash: MinHash in LogLog space" (TKDE 2020). A set's hashes are split
into 256 buckets, and each bucket's minimum hash is stored in 16 bits: its leading-zero count and
the ten bits after its first set bit. Empty buckets copy another bucket's register, probing in a
fixed random order (Shrivastava, "Optimal densification", ICML 2017), so that LSH banding also works
for short texts. Densified registers are flagged and excluded from estimates.

A text's shingles are its windows of `width` words, after ASCII lowercasing. A shorter text has one
shingle of all its words, and a text without words has none.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    factorize,
    mix,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from footfall.llm.texts import Words, hash_slices

REGISTERS = 256
REGISTER_TYPE = np.dtype("<u2")

_FRACTION_BITS = 56
_MANTISSA_BITS = 10
_MAX_ZEROS = 31
_DENSIFIED_FLAG = 1 << 15


def sketch(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact distinct shingle count and a row of sketch registers for each text."""
    words = _split_lowercase_words(texts)
    hashes, text_indices = _hash_word_shingles(words, width)

    repeats, group_ids = words.repeated_windows(width, per_text=True)
    duplicates = np.delete(repeats, np.unique(group_ids, return_index=True)[1])
    sizes = np.bincount(text_indices, minlength=len(texts))
    sizes -= np.bincount(words.owners[duplicates], minlength=len(texts))

    min_hashes = np.full(len(texts) * REGISTERS, np.inf)
    buckets = text_indices * REGISTERS + (hashes >> _FRACTION_BITS).view(np.int64)
    fractions = (hashes & (2**_FRACTION_BITS - 1)).view(np.int64) / 2**_FRACTION_BITS
    np.minimum.at(min_hashes, buckets, fractions)
    return sizes, _densify(_encode_registers(min_hashes).reshape(-1, REGISTERS))


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source text index of every shingle, including duplicates."""
    return _hash_word_shingles(_split_lowercase_words(texts), width)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and non-empty bucket count of each sketch pair."""
    n_filled = np.count_nonzero(np.minimum(left, right) < _DENSIFIED_FLAG, axis=1)
    n_matches = np.count_nonzero((left == right) & (left < _DENSIFIED_FLAG), axis=1)
    return (
        n_matches - expected_collisions(left_sizes, right_sizes)
    ) / n_filled, n_filled


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected register collision count for disjoint, non-empty sets of these sizes.

    A bucket's minimum hash is approximately exponentially distributed. This sums, over leading-zero
    counts, the probability that both minimum hashes have that count and the same mantissa.
    """
    totals, inverse = np.unique(left_sizes + right_sizes, return_inverse=True)
    lower_bounds = 0.5 ** np.arange(1, _MAX_ZEROS + 2)
    p_both_above = np.exp(-np.outer(totals / REGISTERS, lower_bounds))
    cell_width = ((p_both_above - p_both_above**2) * lower_bounds).sum(
        axis=1
    ) / 2**_MANTISSA_BITS
    return cell_width[inverse] * left_sizes * right_sizes / (left_sizes + right_sizes)


class ShingleSets:
    """Exact shingle sets for a batch of texts. Shingles are compared byte for byte."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = _split_lowercase_words(texts)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        text_indices = lengths_to_segment_ids(counts)
        lengths = np.minimum(words.counts, width)[text_indices]
        shingle_ids, distinct = factorize(
            words.strings(concat_ranges(words.offsets[:-1], counts), lengths)
        )
        pairs = np.sort(text_indices << 32 | shingle_ids)
        pairs = pairs[run_offsets(pairs)[:-1]]
        self.sizes = np.bincount(pairs >> 32, minlength=len(texts))
        self._offsets = lengths_to_offsets(self.sizes)
        self._shingles = pairs & 0xFFFFFFFF
        self._marks = np.zeros(len(distinct), bool)

    def overlaps(self, text_index: int, candidates: np.ndarray) -> np.ndarray:
        """Count the shingles that one text shares with each candidate text."""
        text_shingles = self._shingles[
            self._offsets[text_index] : self._offsets[text_index + 1]
        ]
        candidate_shingles = self._shingles[
            concat_ranges(self._offsets[candidates], self.sizes[candidates])
        ]
        self._marks[text_shingles] = True
        n_shared = segment_sums(
            self._marks[candidate_shingles], lengths_to_offsets(self.sizes[candidates])
        )
        self._marks[text_shingles] = False
        return n_shared


def _split_lowercase_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts)).single_spaced()


def _hash_word_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    windows = words.windows(width)
    short_texts = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_bounds = (
        words.starts[words.offsets[short_texts]],
        words.ends[words.offsets[short_texts + 1] - 1],
    )
    hashes = np.append(
        words.window_hashes(width)[windows], hash_slices(words.data, *short_bounds)
    )
    return hashes, np.append(words.owners[windows], short_texts)


def _encode_registers(min_hashes: np.ndarray) -> np.ndarray:
    """Encode each bucket's minimum hash (in [0, 1], or infinity if empty) as a register."""
    filled = np.flatnonzero(min_hashes <= 1)
    mantissas, exponents = np.frexp(
        np.clip(min_hashes[filled], 0.5 ** (_MAX_ZEROS + 1), 1 - 1e-9)
    )
    leading_bits = (mantissas * 2 ** (_MANTISSA_BITS + 1)).astype(
        np.int32
    ) - 2**_MANTISSA_BITS
    registers = np.full(len(min_hashes), _DENSIFIED_FLAG, REGISTER_TYPE)
    registers[filled] = -exponents << _MANTISSA_BITS | leading_bits
    return registers


def _densify(registers: np.ndarray) -> np.ndarray:
    is_empty = registers == _DENSIFIED_FLAG
    rows, buckets = np.nonzero(is_empty & ~is_empty.all(axis=1, keepdims=True))
    for probe_buckets in _densification_probe_order():
        if not len(rows):
            break
        candidates = registers[rows, probe_buckets[buckets]]
        is_filled = candidates < _DENSIFIED_FLAG
        registers[rows[is_filled], buckets[is_filled]] = (
            candidates[is_filled] | _DENSIFIED_FLAG
        )
        rows = rows[~is_filled]
        buckets = buckets[~is_filled]
    return registers


@cache
def _densification_probe_order() -> np.ndarray:
    """Return a matrix whose column i is the probe sequence over all buckets for empty bucket i."""
    sort_keys = mix(np.arange(REGISTERS**2, dtype=np.uint64)).reshape(
        REGISTERS, REGISTERS
    )
    return np.argsort(sort_keys, axis=0)
