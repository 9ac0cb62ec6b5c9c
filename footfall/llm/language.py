"""Language identification with interpolated Kneser-Ney character models.

Smoothing follows Chen and Goodman, "An empirical study of smoothing techniques for language
modeling" (1998). Text is lowercased, and each run of non-letters is collapsed to a single space.
Spark counts the 4-grams of all training texts and derives the lower orders, discounts and
weights. The predicted language is the one with the lowest cross-entropy in bits per character.

N-grams are packed into 64-bit integers, 16 bits per character, last character in the lowest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    desc,
    lit,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from footfall.llm.arrays import factorize, mix, segment_sums
from footfall.llm.tasks import (
    MEGABYTE,
    Batches,
    Columns,
    map_partitions,
    with_computed_columns,
)
from footfall.llm.texts import SPACE, extract_letters
from footfall.storage.scratch import materialize, temporary_scratch

UNDETERMINED = "und"
NGRAM_ORDER = 4

_BITS_PER_CHAR = 16
_ALPHABET_SIZE = 2**_BITS_PER_CHAR
_SURROGATES = range(0xD800, 0xE000)
_PADDING_NGRAM = sum(
    SPACE << (_BITS_PER_CHAR * position) for position in range(NGRAM_ORDER)
)
_CHUNK_BYTES = 2 * MEGABYTE
_CALIBRATION_FOLDS = 8
# Text length at which the variance of the cross-entropy is twice that of a long text.
_SHORT_TEXT_CHARS = 200
_RESULT_SCHEMA = "lang_pred string, score double, cross_entropy double, n_scored long, rejected boolean"


@dataclass(frozen=True)
class NgramTable:
    """Lookup table of n-gram values, using binary search over sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> NgramTable:
        """Build a table from distinct n-grams and their values."""
        hashes = mix(ngrams)
        sort_order = np.argsort(hashes)
        return cls(hashes[sort_order], values[sort_order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash, or `default` if it is missing."""
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language n-gram models and their rejection thresholds.

    Attributes:
        languages: Sorted language names.
        weights: Discounted conditional probability of each n-gram, by order and language.
        backoffs: Backoff weight of each context, by order and language.
        usual_bits: Median cross-entropy on held-out texts, by language.
        max_excess: Maximum bits per character above that median before a long text is rejected.
    """

    languages: list[str]
    weights: list[list[NgramTable]]
    backoffs: list[list[NgramTable]]
    usual_bits: np.ndarray
    max_excess: float = np.inf

    def total_bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's negative log2-likelihood per language, and its character count."""
        ngrams, offsets = _extract_ngrams(texts)
        ngram_ids, unique_ngrams = factorize(ngrams)
        ngram_bits = -np.log2(self.probabilities(unique_ngrams.to_numpy()))
        totals = [
            segment_sums(language_bits[ngram_ids], offsets)
            for language_bits in ngram_bits
        ]
        return np.column_stack(totals), np.diff(offsets)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last character | preceding three) for each language and 4-gram."""
        probs = np.full((len(self.languages), len(ngrams)), 1 / _ALPHABET_SIZE)
        for order, tables in enumerate(zip(self.weights, self.backoffs), 1):
            suffixes = ngrams & _suffix_mask(order)
            keys, key_ids = np.unique(mix(suffixes), return_inverse=True)
            contexts, context_ids = np.unique(
                mix(suffixes >> _BITS_PER_CHAR), return_inverse=True
            )
            for language_probs, weights, backoffs in zip(probs, *tables):
                language_probs *= backoffs.get(contexts, 1.0)[context_ids]
                language_probs += weights.get(keys, 0.0)[key_ids]
        return probs


def fit_language_models(
    docs: DataFrame,
    false_rejection_rate: float = 0.001,
    min_excess: float = 0.5,
    max_grams: int = 2_000_000,
) -> LanguageModels:
    """Fit models on the full `text` of every row with a non-null `lang`, including duplicates.

    The rejection threshold is calibrated on a holdout of one eighth of the texts, then the models
    are refit on all of them. A language without calibration texts rejects nothing.

    Args:
        false_rejection_rate: Fraction of in-distribution texts that may be rejected.
        min_excess: Texts within this many bits per character of the median are never rejected. This
            protects small corpora, where a small holdout underestimates the variance.
        max_grams: Caps the size of the broadcast models, at up to 24 bytes per n-gram. Above the
            cap, the rarest n-grams are pruned and their weight goes to the next lower order.
    """
    labelled = docs.select(col("lang").cast("string"), "text").dropna()
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    with temporary_scratch():
        counts = materialize(
            _count_ngrams(labelled.withColumn("calibrates", is_holdout))
        )
        initial_models = _estimate_models(counts.where(~col("calibrates")), max_grams)
        scored = identify_languages(labelled.where(is_holdout), initial_models).drop(
            "text"
        )
        medians, threshold = _calibrate_rejection(
            materialize(scored), false_rejection_rate
        )
        models = _estimate_models(counts, max_grams)
    median_bits = np.array(
        [medians.get(language, np.inf) for language in models.languages]
    )
    return replace(
        models, usual_bits=median_bits, max_excess=max(threshold, min_excess)
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict the language of each full `text`, adding or overwriting the columns below.

    - `lang_pred`: the language with the lowest cross-entropy, with ties broken by name.
    - `score`: its posterior probability under a uniform prior over the trained languages.
    - `cross_entropy`: its bits per character, over `n_scored` characters.
    - `rejected`: whether the cross-entropy exceeds that language's rejection threshold.

    Null texts, texts without letters, and all texts if no language was trained get 'und', a score
    of 0 and a null cross-entropy, and are rejected. Duplicate rows get the same result, and empty
    input returns no rows.
    """
    bc_models = docs.sparkSession.sparkContext.broadcast(models)
    return with_computed_columns(
        docs,
        lambda chunk: _identify_batch(chunk["text"], bc_models.value),
        _RESULT_SCHEMA,
        _CHUNK_BYTES,
    )


def _identify_batch(texts: pa.Array, models: LanguageModels) -> Columns:
    if not models.languages:
        return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None, 0, True)]
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    is_undetermined = ~has_letter.to_numpy(zero_copy_only=False)
    bits, lengths = models.total_bits(texts)
    best_language = bits.argmin(axis=1)
    min_bits = bits.min(axis=1)
    n_chars = np.maximum(lengths, 1)
    excess = (
        min_bits / n_chars - models.usual_bits[best_language]
    ) * _length_shrinkage(n_chars)
    return (
        np.where(
            is_undetermined,
            UNDETERMINED,
            np.array(models.languages, object)[best_language],
        ),
        np.where(
            is_undetermined, 0.0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        ),
        pa.array(min_bits / n_chars, mask=is_undetermined),
        lengths,
        is_undetermined | (excess > models.max_excess),
    )


def _length_shrinkage(n_chars: np.ndarray | Column) -> np.ndarray | Column:
    """Return a factor that roughly equalizes excess cross-entropy variance across text lengths."""
    return (n_chars / (n_chars + _SHORT_TEXT_CHARS)) ** 0.5


def _suffix_mask(n_chars: int) -> int:
    return 2 ** (_BITS_PER_CHAR * n_chars) - 1


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-gram ending at each character, left-padded with spaces, and the text offsets."""
    codes, offsets = extract_letters(texts)
    # Map code points above 16 bits into the surrogate range, which never occurs in valid text.
    non_bmp = np.flatnonzero(codes >= _ALPHABET_SIZE)
    codes[non_bmp] = _SURROGATES.start + codes[non_bmp] % len(_SURROGATES)
    padded = np.concatenate([np.zeros(NGRAM_ORDER - 1, np.uint32), codes]).astype(">u2")
    ngrams = np.ndarray(len(codes), ">u8", padded, strides=(2,)).astype(np.uint64)
    for length in range(1, NGRAM_ORDER):
        idx = offsets[:-1][np.diff(offsets) >= length] + length - 1
        ngrams[idx] = ngrams[idx] & _suffix_mask(
            length
        ) | _PADDING_NGRAM & ~_suffix_mask(length)
    return ngrams, offsets


def _count_ngrams(docs: DataFrame) -> DataFrame:
    """Count the occurrences (`uses`) of each 4-gram, grouped by `lang` and `calibrates`."""
    keys = ["lang", "calibrates"]

    def count_partition(chunks: Batches) -> Iterator[Columns]:
        for chunk in chunks:
            groups = (
                pa.table(chunk)
                .group_by(keys, use_threads=False)
                .aggregate([("text", "list")])
            )
            for *labels, texts in zip(*groups.select([*keys, "text_list"]).columns):
                ngrams, counts = np.unique(
                    _extract_ngrams(texts.values)[0], return_counts=True
                )
                yield *(pa.repeat(label, len(counts)) for label in labels), ngrams.view(
                    np.int64
                ), counts

    schema = "lang string, calibrates boolean, gram long, uses long"
    partial_counts = map_partitions(docs, count_partition, schema, 2 * _CHUNK_BYTES)
    return partial_counts.groupBy(*keys, "gram").agg(F.sum("uses").alias("uses"))


def _estimate_models(counts: DataFrame, max_grams: int) -> LanguageModels:
    """Estimate models from 4-gram counts, with rejection disabled."""
    entries = (
        _weights(counts)
        .orderBy(desc("share"), "lang", "order", "gram")
        .limit(max_grams)
    )
    table = entries.drop("share").toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    weights = [[] for _ in range(NGRAM_ORDER)]
    backoffs = [[] for _ in range(NGRAM_ORDER)]
    for language in languages:
        language_rows = table.filter(pc.field("lang") == language)
        for level in range(NGRAM_ORDER):
            rows = language_rows.filter(pc.field("order") == level + 1)
            ngrams = rows["gram"].to_numpy().view(np.uint64)
            probs = rows["weight"].to_numpy()
            contexts, context_ids = np.unique(
                ngrams >> _BITS_PER_CHAR, return_inverse=True
            )
            weights[level].append(NgramTable.of(ngrams, probs))
            backoffs[level].append(
                NgramTable.of(contexts, 1 - np.bincount(context_ids, probs))
            )
    return LanguageModels(languages, weights, backoffs, np.full(len(languages), np.inf))


def _weights(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted `weight` in its context and `share` per language and order.

    Lower orders use continuation counts: the number of distinct preceding characters.
    """
    order_counts = counts.groupBy("lang", "gram").agg(F.sum("uses").alias("count"))
    ngrams = order_counts.withColumn("order", lit(NGRAM_ORDER))
    for order in range(NGRAM_ORDER - 1, 0, -1):
        suffix = col("gram").bitwiseAND(_suffix_mask(order)).alias("gram")
        order_counts = order_counts.groupBy("lang", suffix).count()
        ngrams = ngrams.unionByName(order_counts.withColumn("order", lit(order)))
    ngrams = materialize(ngrams)
    count = col("count")

    n1 = count_if(count == 1) + 1
    n2 = count_if(count == 2) + 1
    order_stats = ngrams.groupBy("lang", "order").agg(
        (n1 / (n1 + 2 * n2)).alias("discount"), F.sum(count).alias("total")
    )
    by_context = Window.partitionBy(
        "lang", "order", shiftrightunsigned("gram", _BITS_PER_CHAR)
    )
    return ngrams.join(materialize(order_stats), ["lang", "order"]).select(
        "lang",
        "order",
        "gram",
        ((count - col("discount")) / F.sum(count).over(by_context)).alias("weight"),
        (count / col("total")).alias("share"),
    )


def _calibrate_rejection(
    scored: DataFrame, false_rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return each language's median cross-entropy and the excess threshold for the target rate."""
    correct = scored.where(col("lang") == col("lang_pred")).dropna()
    medians_df = correct.groupBy("lang").agg(percentile_approx("cross_entropy", 0.5))
    medians = dict(medians_df.collect())
    if not medians:
        return medians, np.inf
    median_bits = create_map(
        *(lit(value) for entry in medians.items() for value in entry)
    )
    excess = (col("cross_entropy") - median_bits[col("lang")]) * _length_shrinkage(
        col("n_scored")
    )
    threshold = percentile_approx(excess, 1 - false_rejection_rate, 100_000)
    return medians, correct.agg(threshold).first()[0]
