"""Tokenization and token counting, with a per-worker cache of encoded pre-tokens.

A pre-token is a word plus its leading whitespace. Supported tokenizers never merge across word
boundaries, so a text's encoding is the concatenation of its pre-tokens' encodings.
Pre-tokens are looked up by 64-bit hash in the task that reads the text and are never shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from footfall.llm.arrays import (
    HashTable,
    lengths_to_offsets,
    split_by_size,
    concat_ranges,
    segment_sums,
)
from footfall.llm.tasks import (
    MEGABYTE,
    Batches,
    Columns,
    worker_cache,
    map_partitions,
    with_computed_columns,
)
from footfall.llm.texts import byte_slices, hash_slices, is_space, text_bytes

_CACHE_ENTRIES = 2**20
_IDS_PER_ENTRY = 6
# Normalization can expand a text by up to 3x.
_MAX_IDS_PER_BYTE = 4
_SAMPLE_BYTES = 32 * MEGABYTE
# UTF-8 encodings of non-ASCII whitespace characters, as big-endian integers.
_MULTIBYTE_SPACES = [
    int.from_bytes(chr(c).encode()) for c in range(0x80, 0x3001) if chr(c).isspace()
]
# Test input for checking that a tokenizer encodes each word independently.
_PROBE_STRINGS = [
    "It's",
    " a",
    "  Test,",
    "\n\nof",
    " 1234",
    " \tnaïve",
    " words.",
    "\n",
]

# Token id sequences, as (sequence lengths, flattened ids).
Encoded = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PreTokens:
    """A batch of texts split into pre-tokens.

    Attributes:
        data: Concatenated bytes of the texts.
        bounds: Start byte offset of each pre-token, followed by the total byte count.
        offsets: Index of each text's first pre-token, followed by the total pre-token count.
        hashes: Hash of each pre-token.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> PreTokens:
        """Split texts before each whitespace run that starts with an ASCII character."""
        data, text_offsets = text_bytes(texts)
        is_whitespace = is_space(data)
        splits = np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1
        after_multibyte = np.flatnonzero(data[splits - 1] >= 0x80)
        prev_bytes = data.take(
            splits[after_multibyte, None] - [3, 2, 1], mode="clip"
        ) @ [2**16, 2**8, 1]
        follows_space = np.isin(prev_bytes, _MULTIBYTE_SPACES) | np.isin(
            prev_bytes & 0xFFFF, _MULTIBYTE_SPACES
        )
        return cls.cut(
            data, text_offsets, np.delete(splits, after_multibyte[follows_space])
        )

    @classmethod
    def cut(
        cls, data: np.ndarray, text_offsets: np.ndarray, splits: np.ndarray
    ) -> PreTokens:
        """Split texts at the byte offsets in `splits`."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[splits] = is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        hashes = hash_slices(data, bounds[:-1], bounds[1:])
        return cls(data, bounds, np.searchsorted(bounds, text_offsets), hashes)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the pre-tokens at `indices` as strings."""
        slices = byte_slices(self.data, self.bounds[indices], self.bounds[indices + 1])
        return slices.cast(pa.large_string())


class EncodingCache:
    """Cache of token ids by pre-token. Uses about 60 MB and is cleared when full.

    Attributes:
        offsets: Start offset of each entry in `ids`.
        ids: Flattened token ids of all entries.
        measures: Any additional metrics returned by `encode`, with one row per entry.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], tuple],
        measures: int = 0,
        entries: int = _CACHE_ENTRIES,
    ) -> None:
        self._encode = encode
        self._measures = measures
        self._usual_entries = entries
        self._clear(0, 0)

    def entries(self, pre_tokens: PreTokens, indices: np.ndarray) -> np.ndarray:
        """Look up the pre-tokens' entry indices, encoding misses. Valid until the next call."""
        hashes = pre_tokens.hashes[indices]
        entries = self._table.get(hashes)
        misses = np.flatnonzero(entries < 0)
        if not len(misses):
            return entries
        keys, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        words = pre_tokens.strings(indices[misses[first_indices]])
        max_ids = _MAX_IDS_PER_BYTE * words.nbytes
        if self._size + len(keys) >= len(self.offsets) or self._end + max_ids > len(
            self.ids
        ):
            self._clear(len(indices), max_ids)
            return self.entries(pre_tokens, indices)
        entries[misses] = self._size + inverse
        self._add(keys, *self._encode(words))
        return entries

    def lengths(self, entries: np.ndarray) -> np.ndarray:
        """Return the token count of each entry."""
        return self.offsets[entries + 1] - self.offsets[entries]

    @property
    def _end(self) -> int:
        return self.offsets[self._size]

    def _add(
        self,
        keys: np.ndarray,
        lengths: np.ndarray,
        ids: np.ndarray,
        *measures: np.ndarray,
    ) -> None:
        entries = self._size + np.arange(len(keys))
        self._table.put(keys, entries)
        for column, values in enumerate(measures):
            self.measures[entries, column] = values
        self.ids[self._end : self._end + len(ids)] = ids
        self.offsets[self._size : self._size + len(keys) + 1] = (
            self._end + lengths_to_offsets(lengths)
        )
        self._size += len(keys)

    def _clear(self, min_entries: int, min_ids: int) -> None:
        capacity = max(self._usual_entries, min_entries)
        self._table, self._size = HashTable(capacity), 0
        self.offsets = np.zeros(capacity + 1, np.int64)
        self.ids = np.empty(_IDS_PER_ENTRY * capacity + min_ids, np.int32)
        self.measures = np.empty((capacity, self._measures))


@dataclass(frozen=True)
class BroadcastFile:
    """A broadcast vocabulary file, so executors do not need it on local disk."""

    content: Broadcast
    version: tuple[str, float]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> BroadcastFile:
        """Read a local file on the driver and broadcast its contents."""
        content = spark.sparkContext.broadcast(Path(path).read_bytes())
        return cls(content, (path, os.path.getmtime(path)))

    def opened(self, loader: Callable[[bytes], Any]) -> Any:
        """Load the file with `loader`. Each worker caches the result while its tasks use it."""
        return worker_cache.get(
            (self.version, loader), lambda: loader(self.content.value)
        )


class CachedTokenizer:
    """Caching `tokenizers` wrapper with no added special tokens, padding or truncation."""

    def __init__(self, tokenizer_json: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        expected_ids = self._tokenizer.encode(
            "".join(_PROBE_STRINGS), add_special_tokens=False
        ).ids
        if expected_ids != self.encode_each(pa.array(_PROBE_STRINGS))[1].tolist():
            raise ValueError(
                "The tokenizer merges across word ends, so words cannot be cached."
            )
        self._cache = EncodingCache(self.encode_each)

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode full texts as token ids."""
        pre_tokens = PreTokens.of(texts)
        entries = self._cache.entries(pre_tokens, np.arange(len(pre_tokens.hashes)))
        lengths = self._cache.lengths(entries)
        ids = self._cache.ids[concat_ranges(self._cache.offsets[entries], lengths)]
        return segment_sums(lengths, pre_tokens.offsets), ids

    def count(self, texts: pa.Array, lookup_table: HashTable) -> np.ndarray:
        """Count the tokens in each text using `lookup_table`, falling back to the cache."""
        pre_tokens = PreTokens.of(texts)
        lengths = lookup_table.get(pre_tokens.hashes)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = self._cache.lengths(self._cache.entries(pre_tokens, misses))
        return segment_sums(lengths, pre_tokens.offsets)

    def encode_each(self, words: pa.Array) -> Encoded:
        """Encode pre-tokens with the underlying tokenizer, bypassing the cache."""
        lengths, ids = np.zeros(len(words), np.int64), []
        for span in split_by_size(np.ones(len(words), np.int64), 512):
            batch = words[span].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths[span] = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            )
            ids += encoding.ids
        return lengths, np.array(ids, np.int32)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = 2**18,
    sample_rows: int = 5000,
) -> DataFrame:
    """Add or replace the `n_tokens` column with the token count of each `text`.

    Counts match the `tokenizers` library with `add_special_tokens=False`; a special token that
    appears in a text counts as one token. Null and empty texts have 0 tokens. Texts are never
    truncated, duplicate rows are each counted, and empty input produces empty output.

    Lookups have two tiers: a broadcast table of token counts for frequent pre-tokens, then a
    per-worker cache. The table's contents affect only performance, never the counts.

    Args:
        tokenizer_path: Path to a `tokenizers` JSON file.
        table_entries: Maximum number of pre-tokens in the broadcast table, at 24 bytes each.
        sample_rows: Approximate number of texts to sample when finding frequent pre-tokens.
    """
    spark = docs.sparkSession
    tokenizer_file = BroadcastFile.read(spark, tokenizer_path)
    lookup_table = _build_token_count_table(
        docs, tokenizer_file, table_entries, sample_rows
    )
    broadcast_table = spark.sparkContext.broadcast(lookup_table)

    def count_chunk_tokens(chunk: pa.RecordBatch) -> Columns:
        return [
            tokenizer_file.opened(CachedTokenizer).count(
                chunk["text"], broadcast_table.value
            )
        ]

    return with_computed_columns(docs, count_chunk_tokens, "n_tokens long")


def _build_token_count_table(
    docs: DataFrame, tokenizer_file: BroadcastFile, entries: int, sample_rows: int
) -> HashTable:
    """Build a token count lookup table for the most frequent pre-tokens in a bounded sample."""

    def encode_top_pre_tokens(chunks: Batches) -> Iterator[Columns]:
        partial_counts, sampled_bytes = [], 0
        for chunk in chunks:
            if sampled_bytes < _SAMPLE_BYTES:
                pre_tokens = PreTokens.of(chunk["text"])
                keys, indices, counts = np.unique(
                    pre_tokens.hashes, return_index=True, return_counts=True
                )
                partial_counts.append(
                    pa.table(
                        {
                            "key": keys,
                            "word": pre_tokens.strings(indices),
                            "uses": counts,
                        }
                    )
                )
                sampled_bytes += len(pre_tokens.data)
        if partial_counts:
            by_word = pa.concat_tables(partial_counts).group_by(
                ["key", "word"], use_threads=False
            )
            totals = by_word.aggregate([("uses", "sum")])
            top_words = totals.sort_by([("uses_sum", "descending")])[:entries]
            lengths, _ = tokenizer_file.opened(CachedTokenizer).encode_each(
                top_words["word"]
            )
            yield top_words["key"].to_numpy().view(np.int64), lengths

    fraction = min(sample_rows / max(docs.count(), 1), 1.0)
    sample = (
        docs.select("text")
        .sample(fraction, seed=0)
        .where(col("text") != "")
        .repartition(1)
    )
    token_counts = map_partitions(
        sample, encode_top_pre_tokens, "key long, length int"
    ).toArrow()
    table = HashTable(len(token_counts))
    table.put(
        token_counts["key"].to_numpy().view(np.uint64),
        token_counts["length"].to_numpy(),
    )
    return table
