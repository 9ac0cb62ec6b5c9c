"""NumPy utilities for ragged arrays: many short segments stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Multipliers from the SplitMix64 finalizer.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer. Distinct inputs never collide."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    dtype = np.int64 if values.dtype.kind in "bi" else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of equal values."""
    return concat_ranges(0, np.diff(run_offsets(values)))


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning the codes and the distinct values in first-seen order."""
    array = pa.array(values) if isinstance(values, np.ndarray) else values
    encoded = array.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous batches that exceed `target_size` by at most one item."""
    offsets = run_offsets(lengths_to_offsets(sizes)[:-1] // target_size)
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and flat values of an Arrow list array, treating null lists as empty."""
    return (
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


class HashTable:
    """A vectorized open-addressing hash table mapping 64-bit hashes to non-negative integers."""

    def __init__(self, capacity: int) -> None:
        """Allocate space for `capacity` entries, at 24 to 48 bytes each."""
        n_slots = 2 << max(capacity - 1, 1).bit_length()
        self._keys = np.zeros(n_slots, np.uint64)
        self._values = np.full(n_slots, -1, np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up the value for each key, returning -1 for missing keys."""
        slots = self._wrapped(keys.view(np.int64))
        values = self._values[slots]
        pending = np.flatnonzero((self._keys[slots] != keys) & (values >= 0))
        slots = slots[pending]
        while len(pending):
            slots = self._wrapped(slots + 1)
            values[pending] = self._values[slots]
            is_collision = (self._keys[slots] != keys[pending]) & (values[pending] >= 0)
            pending = pending[is_collision]
            slots = slots[is_collision]
        return values

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        slots = self._wrapped(keys.view(np.int64))
        while len(keys):
            is_free = self._values[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            stored = is_free & (self._keys[slots] == keys)
            self._values[slots[stored]] = values[stored]
            keys = keys[~stored]
            values = values[~stored]
            slots = self._wrapped(slots[~stored] + 1)

    def _wrapped(self, slots: np.ndarray) -> np.ndarray:
        return slots & (len(self._keys) - 1)
