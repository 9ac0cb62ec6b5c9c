"""Document quality filtering with count-based heuristics and line-level boilerplate detection.

A conditional random field labels lines from their surface features and neighbours. It uses no
lexical features, so one model works for all languages with space-delimited words.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, xxhash64

from footfall.llm.arrays import (
    span_coverage_mask,
    factorize,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
)
from footfall.llm.crf import LinearChainCRF, fit_crf
from footfall.llm.tables import sample_labelled_docs
from footfall.llm.tasks import Columns, map_chunks, with_computed_columns
from footfall.llm.texts import Words, byte_slices, text_bytes

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

# Byte categories counted per line. Later entries take precedence where they overlap.
_BYTE_KINDS = {
    "other_punctuation": punctuation.encode(),
    "pause": b".,;:",
    "exclamation": b"!?",
    "symbol": SYMBOLS.encode(),
    "digit": digits.encode(),
    "capital": ascii_uppercase.encode(),
    "continuation": bytes(range(0x80, 0xC0)),
}
_SENTENCE_ENDS = list(b'.!?"')
_N_FEATURES = 14
_SPLICED_LINES = 2
_TRAINING_SEQUENCE_LINES = 32
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
)


@dataclass(frozen=True)
class _LineStats:
    """Statistics for the non-blank lines in a batch of texts; all but `offsets` are per line.

    Attributes:
        offsets: Index of each text's first line, followed by the total number of lines.
        numbers: Zero-based line number within the text, counting blank lines.
        is_copy: Whether the line duplicates an earlier line in the same text.
        repeat_words: Number of words covered by a window that is repeated within the text.
    """

    offsets: np.ndarray
    numbers: np.ndarray
    words: np.ndarray
    characters: np.ndarray
    symbols: np.ndarray
    is_copy: np.ndarray
    repeat_words: np.ndarray
    features: np.ndarray


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_lines: int = 64_000,
) -> LinearChainCRF:
    """Fit a line classifier on the documents with a `quality` label (0 or 1) in `labels`.

    Lines of low-quality documents and duplicate lines within a document are labelled boilerplate;
    the rest are content. Training sequences combine short segments from different documents so the
    model does not learn that all lines in a document share one label. Null labels are ignored.
    Without training data, the model labels every line as content.

    Args:
        max_documents: Maximum number of labelled documents to read, sampled by hash.
        max_lines: Maximum number of lines collected to the driver for training.
    """

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        lines = _compute_line_stats(chunk["text"])
        row_ids = lengths_to_segment_ids(np.diff(lines.offsets))
        is_content = np.asarray(chunk["label"])[row_ids] & ~lines.is_copy
        features = to_list_array(
            np.arange(len(row_ids) + 1) * _N_FEATURES, lines.features.ravel()
        )
        return chunk["doc_id"].take(row_ids), lines.numbers, is_content, features

    schema = "doc_id long, line long, is_content boolean, features array<double>"
    lines = map_chunks(
        sample_labelled_docs(docs, labels, "quality", max_documents),
        extract_features,
        schema,
    )
    segment_hash = xxhash64("doc_id", floor(col("line") / _SPLICED_LINES))
    sample = lines.orderBy(segment_hash, "line").limit(max_lines).toArrow()
    if not len(sample):
        return LinearChainCRF(np.zeros(_N_FEATURES), np.zeros((2, 2)))
    seq_len = min(_TRAINING_SEQUENCE_LINES, len(sample))
    sample = sample[: len(sample) // seq_len * seq_len]
    features = sample["features"].combine_chunks().flatten().to_numpy()
    sequences = features.reshape(-1, seq_len, _N_FEATURES).swapaxes(0, 1).copy()
    return fit_crf(
        sequences, sample["is_content"].to_numpy().reshape(-1, seq_len).T.astype(int)
    )


def evaluate_quality(
    docs: DataFrame, model: LinearChainCRF, min_content_share: float = 0.5
) -> DataFrame:
    """Compute quality metrics for each full `text`, adding or overwriting the columns below.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in SYMBOLS).
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in repeated 8-word windows, including the first occurrence.
    - `base_failed`: fewer than 20 words, or more than 30 percent of words in repeated windows.
    - `content_share`: the fraction of word characters in lines labelled as content.
    - `boilerplate_lines`: zero-based line numbers of the remaining non-blank lines.
    - `kept`: not `base_failed`, and `content_share` is at least `min_content_share`.

    Null or empty texts get zero for every metric and are not kept. Duplicate rows get the same
    result, and empty input returns no rows.
    """

    def evaluate_chunk(chunk: pa.RecordBatch) -> Columns:
        lines = _compute_line_stats(chunk["text"])
        is_content = model.decode(lines.features, lines.offsets)

        def sum_by_doc(values: np.ndarray) -> np.ndarray:
            return segment_sums(values, lines.offsets)

        n_words, n_chars, n_repeats = map(
            sum_by_doc, (lines.words, lines.characters, lines.repeat_words)
        )
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeats > MAX_REPEAT_PERCENT * n_words
        )
        share = sum_by_doc(lines.characters * is_content) / np.maximum(n_chars, 1)
        boilerplate = to_list_array(
            lengths_to_offsets(sum_by_doc(~is_content)), lines.numbers[~is_content]
        )
        counts = (
            n_words,
            n_chars,
            sum_by_doc(lines.symbols),
            sum_by_doc(lines.is_copy),
            n_repeats,
        )
        return (
            *counts,
            failed,
            ~failed & (share >= min_content_share),
            share,
            boilerplate,
        )

    return with_computed_columns(docs, evaluate_chunk, _RESULT_SCHEMA)


def _compute_line_stats(texts: pa.Array) -> _LineStats:
    data, text_bounds = text_bytes(texts, "\n")
    words = Words.from_bytes(data, text_bounds)
    line_bounds = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    first_words = np.searchsorted(words.starts, line_bounds)
    lines = np.flatnonzero(np.diff(first_words))
    starts = line_bounds[lines]
    word_offsets = np.append(first_words[lines], len(words))
    offsets = np.searchsorted(starts, text_bounds)
    row_ids = lengths_to_segment_ids(np.diff(offsets))

    line_codes, _ = factorize(byte_slices(data, starts, line_bounds[lines + 1]))
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(line_codes * len(texts) + row_ids, return_index=True)[1]] = (
        False
    )

    normalized = words.single_spaced()
    repeats, _ = normalized.repeated_windows(REPEAT_WINDOW, per_text=True)
    n_repeat_words = segment_sums(
        span_coverage_mask(len(words), repeats, repeats + REPEAT_WINDOW), word_offsets
    )
    equals_previous = normalized.hashes == np.roll(normalized.hashes, 1)
    equals_previous[word_offsets[:-1]] = False

    counts = _count_byte_kinds(data, starts)
    n_words = np.diff(word_offsets)
    lengths = words.ends - words.starts
    n_chars = segment_sums(lengths, word_offsets) - counts.pop("continuation")
    n_adjacent_dups, n_short_words = (
        segment_sums(mask, word_offsets) for mask in (equals_previous, lengths <= 3)
    )
    # Smooth the denominators to avoid extreme ratios on lines of only one or two words.
    features = [
        np.ones(len(lines)),
        np.log1p(n_words),
        np.log(n_chars / n_words),
        np.isin(data[words.ends[word_offsets[1:] - 1] - 1], _SENTENCE_ENDS),
        is_duplicate,
        *(
            count / (n_words + 2)
            for count in (n_repeat_words, n_adjacent_dups, n_short_words)
        ),
        *(count / (n_chars + 10) for count in counts.values()),
    ]
    line_numbers = lines - np.searchsorted(line_bounds, text_bounds)[row_ids]
    metrics = n_words, n_chars, counts["symbol"], is_duplicate, n_repeat_words
    return _LineStats(offsets, line_numbers, *metrics, np.column_stack(features))


def _count_byte_kinds(
    data: np.ndarray, line_starts: np.ndarray
) -> dict[str, np.ndarray]:
    lookup_table = bytearray(256)
    for kind_id, byte_values in enumerate(_BYTE_KINDS.values(), 1):
        for byte in byte_values:
            lookup_table[byte] = kind_id
    kind_ids = np.frombuffer(data.tobytes().translate(lookup_table), np.uint8)
    line_bounds = np.append(line_starts, len(data))
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(kind_ids == kind_id), line_bounds))
        for kind_id, name in enumerate(_BYTE_KINDS, 1)
    }
