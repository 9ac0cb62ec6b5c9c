"""Toxicity scoring with exact k-nearest neighbours over TF-IDF cosine similarity.

Terms are lowercase words and their prefixes, which approximate stemming. Abusive words make up
only a few percent of a text, so similarity over all terms would mostly reflect topic. The
vocabulary is therefore limited to terms associated with toxic labels (Yang and Pedersen, "A
comparative study on feature selection in text categorization", ICML 1997), plus one
out-of-vocabulary (OOV) term. Document frequencies are computed over the full corpus.

Neighbour votes are weighted by inverse distance. Logistic calibration converts the vote to a
probability; it is fitted on examples held out from the vocabulary and index used to score them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    lit,
    log,
    pmod,
    size,
    struct,
    xxhash64,
)

from footfall.llm.arrays import (
    factorize,
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
)
from footfall.llm.block_max import BlockMaxIndex, SparseRows
from footfall.llm.tables import sample_labelled_docs
from footfall.llm.tasks import Columns, map_chunks, with_computed_columns
from footfall.llm.texts import SPACE, Words, extract_letters
from footfall.storage.scratch import materialize, temporary_scratch

_PREFIX_LENGTHS = range(3, 8)
_OOV_TERM = ""
_CALIBRATION_FOLDS = 5
_SIGNATURE_WORDS = 5
# A text contributes one hit to a term per distinct matching word, up to this limit.
_MAX_HITS = 3
# About one term in 10,000 reaches this threshold by chance.
_MIN_G_STATISTIC = 15.0
_MIN_ODDS_RATIO = 10.0
# Number of candidate terms considered per vocabulary slot.
_CANDIDATES = 16
_MIN_DISTANCE = 0.01
_RESULT_SCHEMA = (
    "score double, vote double, terms array<string>, "
    "neighbours array<struct<doc_id: long, similarity: double, toxic_share: double>>"
)


@dataclass(frozen=True)
class ModelLimits:
    """Size limits that keep the model small enough to broadcast.

    Attributes:
        examples: Maximum number of labelled training documents, sampled by hash.
        terms: Maximum vocabulary size.
        postings: Maximum number of term weights in the index, at 12 bytes each.
    """

    examples: int = 50_000
    terms: int = 4096
    postings: int = 4_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Terms and their inverse document frequencies. Term 0 represents out-of-vocabulary words."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalized TF-IDF vectors, weighting each term by (1 + log(tf)) * idf."""
        counts = _count_terms(texts, self.terms)
        weights = (1 + np.log(counts.weights)) * self.idf[counts.terms]
        norms = np.sqrt(segment_sums(weights**2, counts.offsets))
        return replace(counts, weights=weights / np.repeat(norms, counts.sizes))


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model of labelled examples. Examples with identical vectors share an index row.

    Attributes:
        vocabulary: Vocabulary used to vectorize texts.
        index: Nearest-neighbour search index.
        doc_ids: Minimum document id among each row's examples.
        copies: Number of examples in each row.
        toxic_shares: Fraction of each row's examples that are toxic.
        k: Number of nearest examples that vote.
        calibration: Slope and intercept that map a vote to log odds.
    """

    vocabulary: Vocabulary
    index: BlockMaxIndex
    doc_ids: np.ndarray
    copies: np.ndarray
    toxic_shares: np.ndarray
    k: int
    calibration: tuple[float, float] = (8.0, -4.0)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, k: int = 9, limits: ModelLimits = ModelLimits()
) -> ToxicityModel:
    """Fit a model on the `docs` whose `doc_id` has a `toxic` label (0 or 1) in `labels`.

    Null labels are ignored, and multiple labels for an id are resolved by majority vote. Exact and
    near duplicates with the same label count once, so a heavily duplicated text cannot make its
    benign words look toxic. With no labelled texts, the model gives every text the same low score.
    """
    with temporary_scratch():
        examples = materialize(
            _deduplicate_examples(
                sample_labelled_docs(docs, labels, "toxic", limits.examples)
            )
        )
        hits = materialize(_count_term_hits(examples))
        is_train = ~col("calibrates")
        term_lists = [
            _select_terms(df, limits.terms) for df in (hits.where(is_train), hits)
        ]
        train_vocabulary, vocabulary = _build_vocabularies(docs, term_lists)

        initial_model = _index_examples(
            examples.where(is_train), train_vocabulary, k, limits
        )
        holdout = score_toxicity(examples.where("calibrates"), initial_model).select(
            "vote", "label"
        )
        votes, targets = (
            column.to_numpy() for column in holdout.limit(limits.examples).toArrow()
        )
        calibration = _fit_logistic(votes, targets, initial_model.calibration)
        return replace(
            _index_examples(examples, vocabulary, k, limits), calibration=calibration
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each full `text` for toxicity, adding or replacing the following columns.

    - `score`: probability that the text is toxic; increases with the neighbours' `vote`.
    - `terms`: vocabulary terms found in the text; a trailing * marks a prefix.
    - `neighbours`: examples that voted, nearest first. Ties are broken by index position.

    Texts that are null or contain no letters get no neighbours, a vote of 0 and the lowest score.
    Duplicate rows get the same result, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        lambda chunk: _score_batch(chunk["text"], broadcast_model.value),
        _RESULT_SCHEMA,
    )


def _score_batch(texts: pa.Array, model: ToxicityModel) -> Columns:
    vectors = model.vocabulary.vectors(texts)
    in_vocab = vectors.terms > 0
    num_terms = segment_sums(in_vocab, vectors.offsets)
    # Most texts contain only OOV words. Their vectors are identical, so search only once for them.
    is_oov_only = (num_terms == 0) & (vectors.sizes > 0)
    representatives = np.where(is_oov_only, is_oov_only.argmax(), np.arange(len(texts)))
    query_indices, inverse = np.unique(representatives, return_inverse=True)
    results = model.index.nearest(vectors.take(query_indices), model.k)
    rows, similarities = (values[inverse] for values in results)

    voters = np.minimum(np.append(model.copies, 0)[rows].cumsum(axis=1), model.k)
    voters = np.diff(voters, axis=1, prepend=0)
    offsets = lengths_to_offsets(np.count_nonzero(voters, axis=1))
    rows, similarities, voters = (
        values[voters > 0] for values in (rows, similarities, voters)
    )
    weights = voters / (1 - similarities + _MIN_DISTANCE)
    votes = segment_sums(weights * model.toxic_shares[rows], offsets)
    votes /= np.maximum(segment_sums(weights, offsets), 1e-9)

    slope, intercept = model.calibration
    fields = [model.doc_ids[rows], similarities, model.toxic_shares[rows]]
    neighbours = pa.StructArray.from_arrays(
        fields, ["doc_id", "similarity", "toxic_share"]
    )
    return (
        1 / (1 + np.exp(-slope * votes - intercept)),
        votes,
        to_list_array(
            lengths_to_offsets(num_terms),
            model.vocabulary.terms.take(vectors.terms[in_vocab]),
        ),
        to_list_array(offsets, neighbours),
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into runs of letters and return (text indices, word ids, unique words)."""
    code_points, offsets = extract_letters(texts)
    joined = pa.array([str(code_points, "utf-32-le")], pa.large_string())
    word_ids, unique_words = factorize(pc.split_pattern(joined, " ").flatten()[:-1])
    counts = np.diff(np.searchsorted(np.flatnonzero(code_points == SPACE), offsets))
    return lengths_to_segment_ids(counts), word_ids, unique_words


def _extract_terms(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each word's term indices (-1 if absent) and the terms: all words and prefixes."""
    lengths = pc.utf8_length(words).to_numpy()
    has_term = np.array([lengths >= min_length for min_length in (0, *_PREFIX_LENGTHS)])
    prefixes = (
        pc.utf8_replace_slice(words.filter(has_prefix), length, 2**31, "*")
        for length, has_prefix in zip(_PREFIX_LENGTHS, has_term[1:])
    )
    term_indices = np.where(
        has_term, np.cumsum(has_term).reshape(has_term.shape) - 1, -1
    )
    return term_indices.T, pa.concat_arrays([words, *prefixes])


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Return a sparse term frequency vector for each text."""
    text_ids, word_ids, unique_words = _words(texts)
    term_indices, terms = _extract_terms(unique_words)
    term_ids = np.append(pc.index_in(terms, vocabulary).fill_null(0).to_numpy(), 0)[
        term_indices
    ]
    in_vocab = term_ids.any(axis=1)[word_ids]
    matched_ids = term_ids[word_ids[in_vocab]]
    keys = (text_ids[in_vocab, None] * len(vocabulary) + matched_ids)[matched_ids > 0]
    oov_keys = text_ids[~in_vocab] * len(vocabulary)
    keys, counts = np.unique(np.append(keys, oov_keys), return_counts=True)
    sizes = np.bincount(keys // len(vocabulary), minlength=len(texts))
    return SparseRows(lengths_to_offsets(sizes), keys % len(vocabulary), counts)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash signature, which near duplicates usually share."""

    def compute_signatures(chunk: pa.RecordBatch) -> Columns:
        words = Words.of(chunk["text"])
        windows = words.windows(_SIGNATURE_WORDS)
        signatures = segment_sums(words.hashes, words.offsets)
        signatures[words.counts >= _SIGNATURE_WORDS] = np.iinfo(np.uint64).max
        np.minimum.at(
            signatures,
            words.owners[windows],
            words.window_hashes(_SIGNATURE_WORDS)[windows],
        )
        return [signatures.view(np.int64)]

    groups = with_computed_columns(
        examples, compute_signatures, "signature long"
    ).groupBy("signature", "label")
    deduplicated = groups.agg(F.min(struct("text", "doc_id")).alias("example"))
    is_holdout = pmod("signature", lit(_CALIBRATION_FOLDS)) == 0
    return deduplicated.select("example.*", "label", is_holdout.alias("calibrates"))


def _count_term_hits(examples: DataFrame) -> DataFrame:
    """Count hits in `toxic` and `clean` examples, grouped by `term` and `calibrates`."""

    def count_hits(chunk: pa.RecordBatch) -> Columns:
        text_ids, word_ids, unique_words = _words(chunk["text"])
        term_indices, terms = _extract_terms(unique_words)
        term_ids, terms = factorize(terms)
        word_text_keys = np.unique(
            word_ids * len(chunk) + text_ids, return_counts=True
        )[0]
        matched_ids = np.append(term_ids, -1)[term_indices][
            word_text_keys // len(chunk)
        ]
        term_text_keys = (
            matched_ids * len(chunk) + word_text_keys[:, None] % len(chunk)
        )[matched_ids >= 0]
        term_text_keys, word_counts = np.unique(term_text_keys, return_counts=True)
        is_holdout, label = (
            np.asarray(chunk[name], int) for name in ("calibrates", "label")
        )
        bins = (
            4 * (term_text_keys // len(chunk))
            + (2 * is_holdout + label)[term_text_keys % len(chunk)]
        )
        hits = np.bincount(
            bins, np.minimum(word_counts, _MAX_HITS), 4 * len(terms)
        ).reshape(-1, 2)
        rows = np.flatnonzero(hits.any(axis=1))
        return terms.take(rows // 2), rows % 2 == 1, *hits[rows].astype(np.int64).T

    schema = "term string, calibrates boolean, clean long, toxic long"
    partial_counts = map_chunks(examples, count_hits, schema)
    return partial_counts.groupBy("term", "calibrates").agg(*_hit_sums())


def _hit_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("toxic", "clean")]


def _select_terms(hits: DataFrame, max_terms: int) -> list[str]:
    """Select terms strongly associated with toxic labels, using a G-test and an odds ratio.

    Only the highest-scoring term per stem is kept; otherwise neighbours would be matched on
    shared word endings.
    """
    total_toxic, total_clean = hits.agg(*_hit_sums()).first()
    if not total_toxic or not total_clean:
        return [_OOV_TERM]
    toxic = col("toxic")
    clean = col("clean")
    base_rate = total_toxic / (total_toxic + total_clean)

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return observed * log(
            greatest(observed, lit(1)) / ((toxic + clean) * expected_rate)
        )

    g_statistic = 2 * (
        g_test_term(toxic, base_rate) + g_test_term(clean, 1 - base_rate)
    )
    meets_odds_ratio = toxic * (1 - base_rate) >= _MIN_ODDS_RATIO * clean * base_rate
    totals = hits.groupBy("term").agg(*_hit_sums())
    candidates = totals.where(meets_odds_ratio & (g_statistic >= _MIN_G_STATISTIC))
    ranked = candidates.orderBy(g_statistic.desc(), F.length("term").desc(), "term")
    selected, covered_prefixes = {}, set()
    for (term,) in ranked.select("term").take(_CANDIDATES * max_terms):
        prefixes = {
            f"{term[:n]}*" for n in _PREFIX_LENGTHS if n <= len(term.rstrip("*"))
        }
        if term not in covered_prefixes and not prefixes & selected.keys():
            selected[term] = prefixes
            covered_prefixes |= prefixes
    return [_OOV_TERM, *list(selected)[:max_terms]]


def _build_vocabularies(
    docs: DataFrame, term_lists: list[list[str]]
) -> list[Vocabulary]:
    """Build a vocabulary for each term list, computing IDF in a single pass over the documents."""
    all_terms = pa.array(sorted(set().union(*term_lists)), pa.large_string())

    def count_doc_freqs(chunk: pa.RecordBatch) -> Columns:
        term_ids, doc_counts = np.unique(
            _count_terms(chunk["text"], all_terms).terms, return_counts=True
        )
        return np.append(term_ids, len(all_terms)), np.append(doc_counts, len(chunk))

    partial_counts = map_chunks(
        docs.select("text"), count_doc_freqs, "term long, holders long"
    )
    term_ids, doc_counts = partial_counts.groupBy("term").sum("holders").toArrow()
    doc_freqs = np.bincount(
        term_ids.to_numpy(), doc_counts.to_numpy(), len(all_terms) + 1
    )
    idf = 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs))
    term_arrays = (pa.array(terms, pa.large_string()) for terms in term_lists)
    return [
        Vocabulary(terms, idf[pc.index_in(terms, all_terms).to_numpy()])
        for terms in term_arrays
    ]


def _index_examples(
    examples: DataFrame, vocabulary: Vocabulary, k: int, limits: ModelLimits
) -> ToxicityModel:
    def vectorize(chunk: pa.RecordBatch) -> Columns:
        vectors = vocabulary.vectors(chunk["text"])
        list_arrays = (
            to_list_array(vectors.offsets, values)
            for values in (vectors.terms, vectors.weights)
        )
        return chunk["doc_id"], chunk["label"], *list_arrays

    schema = "doc_id long, label double, terms array<long>, weights array<double>"
    vectors = map_chunks(examples, vectorize, schema).where(size("terms") > 0)
    unique_vectors = vectors.groupBy("terms", "weights").agg(
        F.min("doc_id"), count("*"), avg("label")
    )
    priority_window = Window.orderBy(desc("count(1)"), xxhash64("terms", "weights"))
    unique_vectors = unique_vectors.withColumn(
        "postings", F.sum(size("terms")).over(priority_window)
    )
    # Sort by terms so that similar rows share an index block.
    selected = unique_vectors.where(col("postings") <= limits.postings).orderBy(
        "terms", "weights"
    )
    table = selected.drop("postings").toArrow()
    terms, weights, *metadata = (column.combine_chunks() for column in table.columns)
    offsets, terms = unpack_list_array(terms)
    index = BlockMaxIndex(
        SparseRows(offsets, terms.to_numpy(), weights.flatten().to_numpy()),
        len(vocabulary.idf),
    )
    return ToxicityModel(
        vocabulary, index, *(column.to_numpy() for column in metadata), k
    )


def _fit_logistic(
    votes: np.ndarray, labels: np.ndarray, prior: tuple[float, float]
) -> tuple[float, float]:
    """Fit a logistic slope and intercept, L2-regularized towards `prior` for small samples."""
    features = np.column_stack([votes, np.ones(len(votes))])
    reg_param = 0.5
    # Use an upper bound on the Hessian so that no step overshoots.
    inv_hessian = np.linalg.inv(features.T @ features / 4 + reg_param * np.eye(2))
    coefficients = np.array(prior)
    for _ in range(2000):
        residuals = labels - 1 / (1 + np.exp(-features @ coefficients))
        coefficients += inv_hessian @ (
            features.T @ residuals - reg_param * (coefficients - prior)
        )
    return max(coefficients[0], 0.0), coefficients[1]
