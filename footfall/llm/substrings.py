"""Remove passages that occur in an earlier document, using super-k-mer partitioning.

This adapts the method of disk-based k-mer counters (Li et al., "Memory efficient minimum substring
partitioning", VLDB 2013) from characters to words. A window's minimiser is the smallest hash of the
short n-grams inside it, so identical windows have the same minimiser and adjacent windows usually
do. Each run of windows sharing a minimiser (a super-k-mer) is shuffled to that minimiser's bucket
as one string, so each word is shuffled about three times regardless of window size. Each bucket
sorts its windows and compares their bytes, so a hash collision cannot remove a word.

Super-k-mers are shuffled in compressed blocks. To keep blocks large, a task writes to at most about
two thousand bucket ranges, which the receiving tasks split further. One shuffle therefore handles
about 100 GB of text, and two consecutive shuffles about 200 TB.

Three measures limit bucket skew from frequent text. Frequent n-grams are never used as minimisers.
Identical super-k-mers are deduplicated within each task, and only the earliest is forwarded. A
bucket that still grows large is compacted incrementally by dropping duplicates already reported.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, octet_length, struct

from footfall.llm.arrays import (
    HashTable,
    span_coverage_mask,
    factorize,
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_offsets,
    segment_sums,
)
from footfall.llm.tasks import (
    MEGABYTE,
    Batches,
    Columns,
    materialize_if_derived,
    map_chunks,
    map_partitions,
    get_num_shuffle_partitions,
    materialize_with_cleanup,
    with_computed_columns,
)
from footfall.llm.texts import Words, byte_slices, text_bytes
from footfall.storage.scratch import materialize, temporary_scratch

_PHRASE_WORDS = 3
_NO_MINIMISER = np.iinfo(np.uint64).max
_SHUFFLE_BUFFER_BYTES = 16 * MEGABYTE
_BUCKETS_PER_TASK = 24

# Frequent n-grams and corpus size are estimated from a sample. They only affect partitioning.
_SAMPLE_FRACTION = 0.01
_FREQUENT_PHRASE_THRESHOLD = 8
_MAX_FREQUENT_PHRASES = 2**20

# Columns of a super-k-mer location array: a word span in a document, and its target bucket.
_PLACE_COLUMNS = _DOC, _VERSION, _START, _LENGTH, _BUCKET = range(5)
_SuperKmers = tuple[np.ndarray, pa.Array]
_SHUFFLE_BLOCK_SCHEMA = "address long, places binary, strings binary"
_SPAN_SCHEMA = "doc_id long, version int, start int, length int"
_RESULT_SCHEMA = (
    "kept_text string, n_words long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>"
)


class _ShuffleBlock(NamedTuple):
    """Compressed locations and strings. `strings` is None for spans known to be duplicates."""

    address: int
    places: bytes
    strings: bytes | None


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    bucket_bytes: int = 6 * MEGABYTE,
    fan_out: int = 2048,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller `doc_id`.

    Windows are matched against the original input, before any removal. Every row is returned with
    the following columns, which replace existing columns of the same name:

    - `kept_text`: `text` without the removed words and their trailing whitespace. A text with no
      removals is unchanged, and null stays null.
    - `n_words` and `n_removed`, both 0 for a null or empty text.
    - `removed_spans`: the removed spans as half-open ranges of zero-based word indices.

    Texts are never truncated. Repeats within one text or between rows with the same id are kept,
    so duplicate rows get the same result. A row with a null id is left intact and causes no
    removals from other rows. Empty input returns no rows.

    Args:
        window: Number of consecutive words that must match.
        bucket_bytes: Approximate bytes of text a task sorts at once. Memory use is about 20x this.
        fan_out: Maximum number of bucket ranges a task writes shuffle blocks to.
    """
    if window < 1 or fan_out < 2:
        raise ValueError(
            "A window needs at least one word, and the fan-out must be at least 2."
        )
    docs = materialize_if_derived(docs)
    keyed_df = docs.select(
        col("doc_id").cast("long"), _text_version().alias("version"), "text"
    )

    def find_spans() -> DataFrame:
        spans = _find_repeated_spans(keyed_df.dropna(), window, bucket_bytes, fan_out)
        span_set = collect_set(struct("start", "length")).alias("removed_spans")
        return spans.groupBy(struct("doc_id", "version").alias("kept_text")).agg(
            span_set
        )

    # Materialize the spans so the super-k-mer shuffle files can be deleted before joining the texts.
    spans_by_doc = materialize_with_cleanup(docs.sparkSession, find_spans)
    # Reuse two output column names for the join to avoid collisions with pass-through columns.
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), _text_version().alias("version")
    )
    docs_with_key = docs.drop("removed_spans").withColumn("kept_text", join_key)
    return with_computed_columns(
        docs_with_key.join(spans_by_doc, "kept_text", "left"),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _text_version() -> Column:
    """Hash `text` to distinguish different texts that share a `doc_id`."""
    return F.hash("text")


def _find_repeated_spans(
    docs: DataFrame, window: int, bucket_bytes: int, fan_out: int
) -> DataFrame:
    """Return word spans, possibly overlapping, whose windows also occur in earlier documents."""
    ngram_size = min(_PHRASE_WORDS, window)
    corpus_bytes, frequent_ngrams = _profile_corpus(docs, ngram_size)
    frequent_bc = docs.sparkSession.sparkContext.broadcast(frequent_ngrams)
    min_tasks = min(4 * get_num_shuffle_partitions(docs), fan_out)
    num_buckets = max(math.ceil(3 * corpus_bytes / bucket_bytes), min_tasks)
    # Number of buckets per address in each shuffle stage, from first to last.
    range_sizes = [min(math.ceil(num_buckets / min_tasks), _BUCKETS_PER_TASK)]
    while num_buckets // range_sizes[0] > fan_out:
        range_sizes.insert(
            0,
            range_sizes[0]
            * min(math.isqrt(num_buckets // range_sizes[0]) + 1, fan_out),
        )

    def build_blocks(chunks: Batches) -> Iterator[Columns]:
        super_kmers = (
            _extract_super_kmers(c, window, ngram_size, frequent_bc.value, num_buckets)
            for c in chunks
        )
        return _blocks_to_columns(
            _pack_blocks(
                super_kmers, range_sizes[0], lanes=range_sizes[0] // range_sizes[-1]
            )
        )

    def split_blocks(reach: int, chunks: Batches) -> Iterator[Columns]:
        for blocks in _group_by_address(chunks):
            yield from _blocks_to_columns(
                _repack_blocks(blocks, reach, lanes=reach // range_sizes[-1])
            )

    def find_duplicates(chunks: Batches) -> Iterator[Columns]:
        for blocks in _group_by_address(chunks):
            for spans in _find_repeats_in_range(blocks, window, 2 * bucket_bytes):
                yield list(spans.T[:_BUCKET])

    blocks = _repartition_by_address(
        map_partitions(docs, build_blocks, _SHUFFLE_BLOCK_SCHEMA)
    )
    for reach in range_sizes[1:]:
        blocks = _repartition_by_address(
            map_partitions(blocks, partial(split_blocks, reach), _SHUFFLE_BLOCK_SCHEMA)
        )
    return map_partitions(blocks, find_duplicates, _SPAN_SCHEMA)


def _repartition_by_address(blocks: DataFrame) -> DataFrame:
    # Sort by every field so that a retried intermediate task emits exactly the same blocks.
    return blocks.repartition("address").sortWithinPartitions(*_ShuffleBlock._fields)


def _group_by_address(chunks: Batches) -> Iterator[Iterator[_ShuffleBlock]]:
    blocks = (_ShuffleBlock(**row) for chunk in chunks for row in chunk.to_pylist())
    return (group for _, group in groupby(blocks, attrgetter("address")))


def _blocks_to_columns(blocks: Iterator[_ShuffleBlock]) -> Iterator[Columns]:
    while batch := list(islice(blocks, 64)):
        yield list(map(list, zip(*batch)))


def _profile_corpus(docs: DataFrame, ngram_size: int) -> tuple[float, HashTable]:
    """Estimate the corpus size in bytes and its most frequent n-grams from a sample."""

    def count_ngrams(chunk: pa.RecordBatch) -> Columns:
        words = Words.of(chunk["text"])
        hashes = words.window_hashes(ngram_size)[words.windows(ngram_size)]
        return np.unique(hashes.view(np.int64), return_counts=True)

    with temporary_scratch():
        sample = materialize(docs.select("text").sample(_SAMPLE_FRACTION, seed=0))
        sample_bytes = sample.agg(F.sum(octet_length("text"))).first()[0] or 0
        counts = map_chunks(sample, count_ngrams, "phrase long, uses long")
        totals = counts.groupBy("phrase").agg(F.sum("uses").alias("uses"))
        frequent_df = totals.where(col("uses") >= _FREQUENT_PHRASE_THRESHOLD).orderBy(
            desc("uses")
        )
        hashes = frequent_df.limit(_MAX_FREQUENT_PHRASES).toArrow()["phrase"].to_numpy()
    table = HashTable(min(8 * len(hashes), _MAX_FREQUENT_PHRASES))
    table.put(hashes.view(np.uint64), np.zeros(len(hashes), np.int32))
    return sample_bytes / _SAMPLE_FRACTION, table


def _extract_super_kmers(
    chunk: pa.RecordBatch,
    window: int,
    ngram_size: int,
    frequent_ngrams: HashTable,
    num_buckets: int,
) -> _SuperKmers:
    """Return the location and text of each run of windows that share a minimiser."""
    words = Words.of(chunk["text"]).single_spaced()
    windows = words.windows(window)
    ngram_hashes = words.window_hashes(ngram_size)
    ngram_hashes[frequent_ngrams.get(ngram_hashes) >= 0] = _NO_MINIMISER
    minimisers = _sliding_minimum(ngram_hashes, window - ngram_size + 1)[windows]
    # A window with only frequent n-grams uses its own hash, which still co-locates its duplicates.
    if (all_frequent := minimisers == _NO_MINIMISER).any():
        minimisers[all_frequent] = words.window_hashes(window)[windows[all_frequent]]

    window_rows = words.owners[windows]
    runs = np.union1d(run_offsets(minimisers), run_offsets(window_rows))
    run_starts = runs[:-1]
    lengths = np.diff(runs) + window - 1
    first_words = windows[run_starts]
    rows = window_rows[run_starts]
    starts = first_words - words.offsets[rows]
    keys = (chunk[name].to_numpy()[rows] for name in ("doc_id", "version"))
    buckets = (minimisers[run_starts] % num_buckets).view(np.int64)
    return np.column_stack([*keys, starts, lengths, buckets]), words.strings(
        first_words, lengths
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _pack_blocks(
    items: Iterable[_SuperKmers | _ShuffleBlock], reach: int, lanes: int
) -> Iterator[_ShuffleBlock]:
    """Yield shuffle blocks for ranges of `reach` buckets, each salted across `lanes` addresses.

    Inputs that are already shuffle blocks pass through unchanged.
    """
    buffer, buffered_bytes = [], 0
    for item in items:
        if isinstance(item, _ShuffleBlock):
            yield item
            continue
        buffer.append(item)
        buffered_bytes += item[1].nbytes
        if buffered_bytes >= _SHUFFLE_BUFFER_BYTES:
            yield from _serialize_blocks(buffer, reach, lanes)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _serialize_blocks(buffer, reach, lanes)


def _repack_blocks(
    blocks: Iterable[_ShuffleBlock], reach: int, lanes: int
) -> Iterator[_ShuffleBlock]:
    decompress = zstandard.ZstdDecompressor().decompress

    def deserialize(block: _ShuffleBlock) -> _SuperKmers:
        data, bounds = _index_lines(decompress(block.strings))
        locations = _from_byte_planes(decompress(block.places))
        return locations, byte_slices(data, bounds[:-1], bounds[1:] - 1)

    return _pack_blocks(
        (deserialize(block) if block.strings else block for block in blocks),
        reach,
        lanes,
    )


def _serialize_blocks(
    buffer: list[_SuperKmers], reach: int, lanes: int
) -> Iterator[_ShuffleBlock]:
    locations = np.concatenate([locations for locations, _ in buffer])
    codes, uniques = factorize(pa.concat_arrays([strings for _, strings in buffer]))
    is_duplicate = _occurs_in_earlier_doc(locations[:, _DOC], codes)
    compress = zstandard.ZstdCompressor(level=1).compress
    salt = int(locations.sum())
    if is_duplicate.any():
        yield _ShuffleBlock(
            salt, compress(_to_byte_planes(_merged(locations[is_duplicate]))), None
        )

    # Keep one representative of the rows that have the same id and text.
    representatives = np.zeros(len(uniques), np.int64)
    output_rows = np.flatnonzero(~is_duplicate)
    representatives[codes[output_rows]] = output_rows
    other_rows = output_rows[representatives[codes[output_rows]] != output_rows]
    other_rows = other_rows[
        (locations[other_rows] != locations[representatives[codes[other_rows]]]).any(
            axis=1
        )
    ]
    output_rows = np.append(representatives, other_rows)
    output_rows = output_rows[
        np.argsort(locations[output_rows, _BUCKET] // reach, kind="stable")
    ]
    data, bounds = text_bytes(uniques.take(codes[output_rows]), "\n")
    locations = locations[output_rows]
    addresses = locations[:, _BUCKET] // reach * reach + salt % lanes
    for start, end in pairwise(run_offsets(addresses)):
        payload = (
            _to_byte_planes(locations[start:end]),
            data[bounds[start] : bounds[end]],
        )
        yield _ShuffleBlock(int(addresses[start]), *map(compress, payload))


def _merged(locations: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent super-k-mer spans within each document."""
    locations = locations[np.lexsort(locations[:, [_START, _VERSION, _DOC]].T)]
    doc_keys = locations[:, [_DOC, _VERSION]]
    ends = locations[:, _START] + locations[:, _LENGTH]
    is_boundary = (doc_keys[1:] != doc_keys[:-1]).any(axis=1) | (
        locations[1:, _START] > ends[:-1]
    )
    spans = locations[np.append(True, is_boundary)]
    spans[:, _LENGTH] = ends[np.append(is_boundary, True)] - spans[:, _START]
    return spans


def _to_byte_planes(locations: np.ndarray) -> bytes:
    """Serialize locations with bytes grouped by significance to improve compression."""
    return locations.view(np.uint8).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    byte_matrix = np.frombuffer(planes, np.uint8).reshape(8 * len(_PLACE_COLUMNS), -1)
    return byte_matrix.T.copy().view(np.int64)


def _index_lines(strings: bytes | bytearray) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(strings, np.uint8)
    return data, np.append(0, np.flatnonzero(data == ord("\n")) + 1)


def _occurs_in_earlier_doc(doc_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return a mask of items whose code also occurs in a document with a smaller id."""
    min_doc_ids = np.full(codes.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _find_repeats_in_range(
    blocks: Iterable[_ShuffleBlock], window: int, max_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the locations of windows in a bucket range that also occur in an earlier document."""
    blocks_by_bucket = defaultdict(list)
    for block in _repack_blocks(blocks, reach=1, lanes=1):
        if block.strings:
            blocks_by_bucket[block.address].append(block)
        else:
            yield _from_byte_planes(zstandard.decompress(block.places))
    for bucket_blocks in blocks_by_bucket.values():
        yield from _find_repeats_in_bucket(bucket_blocks, window, max_bytes)


def _find_repeats_in_bucket(
    blocks: list[_ShuffleBlock], window: int, max_bytes: int
) -> Iterator[np.ndarray]:
    locations, strings = [], bytearray()
    for block in blocks:
        locations.append(_from_byte_planes(zstandard.decompress(block.places)))
        strings += zstandard.decompress(block.strings)
        if len(strings) > max_bytes:
            spans, originals, strings = _deduplicate_windows(
                np.concatenate(locations), strings, window
            )
            locations = [originals]
            max_bytes = max(max_bytes, 2 * len(strings))
            yield spans
    if locations:
        yield _deduplicate_windows(np.concatenate(locations), strings, window)[0]


def _deduplicate_windows(
    locations: np.ndarray, strings: bytearray, window: int
) -> tuple[np.ndarray, np.ndarray, bytearray]:
    """Return duplicate spans, plus locations and text of super-k-mers with a non-duplicate window."""
    data, bounds = _index_lines(strings)
    words = Words.from_bytes(data, bounds)
    windows, codes = words.repeated_windows(window, per_text=False)
    rows = np.searchsorted(words.offsets, windows, "right") - 1
    is_duplicate = _occurs_in_earlier_doc(locations[rows, _DOC], codes)
    windows = windows[is_duplicate]
    rows = rows[is_duplicate]

    runs = run_offsets(windows + rows - np.arange(len(windows)))
    run_starts = runs[:-1]
    spans = locations[rows[run_starts]]
    spans[:, _START] += windows[run_starts] - words.offsets[rows[run_starts]]
    spans[:, _LENGTH] = np.diff(runs) + window - 1

    is_original = np.bincount(rows, minlength=len(locations)) <= words.counts - window
    return (
        spans,
        locations[is_original],
        bytearray(data[np.repeat(is_original, np.diff(bounds))]),
    )


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    """Delete each row's `removed_spans` from its text and return the result columns."""
    data, bounds = text_bytes(chunk["text"], " ")
    words = Words.from_bytes(data, bounds)
    span_offsets, spans = unpack_list_array(chunk["removed_spans"])
    base_offsets = words.offsets[lengths_to_segment_ids(np.diff(span_offsets))]
    starts = base_offsets + spans.field("start").to_numpy()
    is_removed = span_coverage_mask(
        len(words), starts, starts + spans.field("length").to_numpy()
    )

    run_bounds = np.union1d(run_offsets(is_removed), words.offsets)
    is_gap = is_removed[run_bounds[:-1]]
    start_words = run_bounds[:-1][is_gap]
    end_words = run_bounds[1:][is_gap]
    rows = np.searchsorted(words.offsets, start_words, "right") - 1
    gap_starts = words.starts[start_words]
    gap_ends = np.minimum(
        np.append(words.starts, len(data))[end_words], bounds[rows + 1] - 1
    )
    gap_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(chunk)))

    kept_slices = byte_slices(
        data, np.append(0, gap_ends), np.append(gap_starts, len(data))
    )
    kept_data, _ = text_bytes(kept_slices)
    kept_bounds = bounds - lengths_to_offsets(gap_ends - gap_starts)[gap_offsets]
    kept_texts = byte_slices(kept_data, kept_bounds[:-1], kept_bounds[1:] - 1)
    is_null = chunk["text"].is_null().to_numpy(zero_copy_only=False)
    removed_spans = [start_words - words.offsets[rows], end_words - words.offsets[rows]]
    return (
        kept_texts.take(pa.array(np.arange(len(chunk)), mask=is_null)),
        words.counts,
        segment_sums(is_removed, words.offsets),
        to_list_array(
            gap_offsets, pa.StructArray.from_arrays(removed_spans, ["start", "end"])
        ),
    )
