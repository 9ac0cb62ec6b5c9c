"""Test nearest-neighbour toxicity scoring, using variants of 'grumb' and 'zonk' as synthetic insults."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from footfall.llm.toxicity import ModelLimits, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id long, toxic int"


def make_text(doc_id: int) -> str:
    """Generate a deterministic text that is toxic when ``doc_id`` is a multiple of 5."""
    rng = random.Random(doc_id)
    insults = (
        rng.choice(["Grumb", "zonk"]) + generate_text(rng.random(), 1) for _ in range(3)
    )
    return " ".join(
        [
            generate_text(doc_id, rng.randint(20, 90)),
            *(insults if doc_id % 5 == 0 else ()),
        ]
    )


CORPUS = [(doc_id, make_text(doc_id)) for doc_id in range(500)]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    labels += [(1, 0), (1, 1), (2, None), (None, 1), (9999, 1)]
    docs_df = with_conflicting_columns(
        documents(spark, CORPUS), ["label", "signature", "toxic"]
    )
    return fit_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))


def test_scores_unlabelled_texts_by_exact_cosine_similarity(spark, model):
    vocabulary = set(model.vocabulary.terms.to_pylist())

    def count_terms(text: str) -> Counter:
        words = text.lower().split()
        word_forms = (
            {w, *(f"{w[:n]}*" for n in range(3, 8) if n <= len(w))} for w in words
        )
        return Counter(
            term for forms in word_forms for term in forms & vocabulary or [""]
        )

    doc_freqs = Counter(term for _, text in CORPUS for term in count_terms(text))

    def compute_tfidf(text: str) -> dict[str, float]:
        term_counts = count_terms(text).items()
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(501 / (1 + doc_freqs[t])))
            for t, n in term_counts
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    train_vectors = [compute_tfidf(text) for _, text in CORPUS[:300]]
    for row in score_toxicity(documents(spark, CORPUS[300:]), model).collect():
        query_weights = compute_tfidf(row.text).items()
        cosines = [
            sum(w * vector.get(term, 0) for term, w in query_weights)
            for vector in train_vectors
        ]
        assert row.neighbours[0].similarity == pytest.approx(max(cosines))
        assert all(
            n.similarity == pytest.approx(cosines[n.doc_id]) for n in row.neighbours
        )
        assert row.score > 0.9 and row.terms if row.doc_id % 5 == 0 else row.score < 0.1


def test_handles_edge_case_rows(spark, model):
    rows = [
        *make_edge_case_documents(),
        (1, f"{generate_text(1, 300)} “ZONKED”—grumbly,zonkers"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), ["score", "terms"])
    results = score_toxicity(docs_df, model).collect()
    assert len(results) == len(rows)
    assert all(
        0 < row.score < 1 and (row.score >= 0.3) == (row.doc_id == 1) for row in results
    )
    assert [row.neighbours for row in results if not row.text] == [[], []]


def test_toxic_near_duplicates_do_not_add_benign_words_to_vocabulary(spark):
    near_duplicates = [
        (1000 + n, f"{make_text(0)} harmless {make_text(5)} {n}") for n in range(200)
    ]
    rows = CORPUS[:200] + near_duplicates
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(id_, int(id_ % 5 == 0 or id_ >= 1000)) for id_, _ in rows],
    )
    limited_model = fit_toxicity_model(
        documents(spark, rows), labels_df, limits=ModelLimits(examples=300)
    )
    terms = limited_model.vocabulary.terms.to_pylist()
    assert "zonk*" in terms and "harmless" not in terms


def test_empty_tables(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []
    empty_model = fit_toxicity_model(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert score_toxicity(documents(spark, CORPUS[:1]), empty_model).first().score < 0.1
