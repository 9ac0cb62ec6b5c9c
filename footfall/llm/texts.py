"""Vectorized extraction of words, n-grams and letters from texts, without per-item Python objects.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Null texts are treated as empty.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    factorize,
    mix,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)

SPACE = ord(" ")

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Unicode has no letters beyond its first four planes.
_LETTER_TABLE_SIZE = 0x40000


def text_bytes(texts: pa.Array, suffix: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of the texts, each followed by `suffix`."""
    dtype = pa.large_binary()
    terminator = pa.scalar(suffix.encode(), dtype)
    separator = pa.scalar(b"", dtype)
    joined = pc.binary_join_element_wise(
        texts.cast(dtype), terminator, separator, null_handling="replace"
    )
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def byte_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy byte ranges into an Arrow binary array. Ranges may overlap and be in any order."""
    # Odd elements of this view are the requested slices; the gaps between them are never read.
    offsets = np.empty(2 * len(starts) + 2, np.int64)
    offsets[0], offsets[1:-1:2], offsets[2:-1:2], offsets[-1] = (
        0,
        starts,
        ends,
        len(data),
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    view = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return view.take(np.arange(1, len(view), 2))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * _ODD_MULTIPLIER

    long_slices = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_slices] - 1) >> 3
    slice_ids = np.repeat(long_slices, num_extra_blocks)
    block_offsets = 8 * concat_ranges(1, num_extra_blocks)
    blocks = uint64_view[starts[slice_ids] + block_offsets]
    blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[slice_ids] - block_offsets, 8)]
    hashes[long_slices] += segment_sums(
        mix(blocks + mix(block_offsets.view(np.uint64))),
        lengths_to_offsets(num_extra_blocks),
    )
    return mix(hashes)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that delimit words."""
    return (data == SPACE) | (data - np.uint8(ord("\t")) <= ord("\r") - ord("\t"))


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return data & 0xC0 != 0x80


@dataclass(frozen=True)
class Words:
    """Words indexed across a batch of texts. A window (n-gram) has the index of its first word.

    Attributes:
        data: Concatenated bytes of the texts; each text ends in whitespace.
        starts: Start byte offset of each word.
        ends: Exclusive end byte offset of each word.
        offsets: Index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words."""
        return cls.from_bytes(*text_bytes(texts, " "))

    @classmethod
    def from_bytes(cls, data: np.ndarray, text_offsets: np.ndarray) -> Words:
        """Split concatenated text bytes into words. Each text must end in whitespace."""
        boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return lengths_to_segment_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.ends)

    def single_spaced(self) -> Words:
        """Normalize whitespace to one space after each word, so equal windows have equal bytes."""
        keep_mask = ~is_space(self.data)
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        bounds = lengths_to_offsets(self.ends - self.starts + 1)
        data[bounds[1:] - 1] = SPACE
        return Words(data, bounds[:-1], bounds[1:] - 1, self.offsets)

    def strings(self, first_word: np.ndarray, length: np.ndarray | int) -> pa.Array:
        """Return the bytes of the `length` words starting at each index in `first_word`."""
        return byte_slices(
            self.data, self.starts[first_word], self.ends[first_word + length - 1]
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of each window of `width` words that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash every sliding window of `width` words, including those crossing text boundaries."""
        num_windows = max(len(self) - width + 1, 0)
        hashes = self.hashes[:num_windows].copy()
        for shift in range(1, width):
            hashes *= _ODD_MULTIPLIER
            hashes += self.hashes[shift : shift + num_windows]
        return mix(hashes)

    def repeated_windows(
        self, width: int, per_text: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices of duplicate windows, and group ids shared by equal windows.

        Sorting by hash eliminates most windows. The remaining candidates are compared byte by
        byte, so the result is exact. The words must be single-spaced.

        Args:
            per_text: Only detect duplicates within the same text.
        """
        windows = self.windows(width)
        keys = self.window_hashes(width)[windows]
        if per_text:
            keys += self.owners[windows].view(np.uint64) * _ODD_MULTIPLIER
        candidates = windows[_has_prefix_collision(keys)]
        group_ids, _ = factorize(self.strings(candidates, width))
        if per_text:
            group_ids, _ = factorize(
                group_ids * len(self.counts) + self.owners[candidates]
            )
        is_duplicate = np.bincount(group_ids)[group_ids] > 1
        return candidates[is_duplicate], group_ids[is_duplicate]


def extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Extract runs of letters as lowercase code points, with one space after each run.

    Combining marks are treated as letters. Returns the code points and the per-text offsets.
    """
    data, _ = text_bytes(texts, " ")
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    code_points = _letter_table().take(code_points, mode="clip")
    is_separator = code_points == SPACE
    is_redundant = is_separator & np.concatenate([[True], is_separator[:-1]])
    offsets = lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy() + 1)
    return code_points[~is_redundant], offsets - np.searchsorted(
        np.flatnonzero(is_redundant), offsets
    )


def _has_prefix_collision(keys: np.ndarray) -> np.ndarray:
    """Flag keys whose high bits match another key's. The low bits are used to store the index."""
    index_bits = len(keys).bit_length()
    packed = (keys >> index_bits << index_bits) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    pairs = np.flatnonzero((packed[1:] ^ packed[:-1]) >> index_bits == 0)
    has_collision = np.zeros(len(keys), bool)
    has_collision[
        packed[np.concatenate([pairs, pairs + 1])] & (2**index_bits - 1)
    ] = True
    return has_collision


@cache
def _letter_table() -> np.ndarray:
    characters = map(chr, range(_LETTER_TABLE_SIZE))
    normalized = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
