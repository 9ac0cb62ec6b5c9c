"""Test language identification on two synthetic languages."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from footfall.llm.language import fit_language_models, identify_languages
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df

SYLLABLES = {
    "soft": "ka lo mi ne su ra ti po ve du",
    "hard": "str äck zig bru orf ßen ka",
}
TRAINING = [
    (name, generate_text(n, 60, parts))
    for name, parts in SYLLABLES.items()
    for n in range(60)
]
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def models(spark):
    rows = [*TRAINING, (None, "no label"), ("soft", None), ("mute", "123")]
    return fit_language_models(
        with_conflicting_columns(
            create_df(spark, LABELLED_SCHEMA, rows), ["calibrates", "gram"]
        )
    )


def four_grams(text: str) -> list[str]:
    padded = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def kneser_ney_cross_entropy(train_texts: list[str], text: str) -> float:
    """Compute the reference cross-entropy using the standard interpolated Kneser-Ney recursion."""
    counts_by_order = [
        Counter(gram for train_text in train_texts for gram in four_grams(train_text))
    ]
    while len(counts_by_order) < 4:
        counts_by_order.insert(0, Counter(gram[1:] for gram in counts_by_order[0]))

    def probability(gram: str) -> float:
        if not gram:
            return 2**-16
        counts = counts_by_order[len(gram) - 1]
        context_counts = [
            count for other, count in counts.items() if other[:-1] == gram[:-1]
        ]
        n1, n2 = (1 + list(counts.values()).count(freq) for freq in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        backoff = probability(gram[1:])
        discounted = max(counts[gram] - discount, 0)
        return (
            (discounted + discount * len(context_counts) * backoff)
            / sum(context_counts)
            if context_counts
            else backoff
        )

    return -sum(math.log2(probability(gram)) for gram in four_grams(text)) / len(
        four_grams(text)
    )


def test_cross_entropy_matches_interpolated_kneser_ney(spark, models):
    texts = {"soft": "Kalo, minesu? 12 RATI xq k", "hard": "Sträck zigbru"}
    for row in identify_languages(
        create_df(spark, LABELLED_SCHEMA, texts.items()), models
    ).collect():
        train_texts = [text for lang, text in TRAINING if lang == row.lang]
        assert row.lang_pred == row.lang
        assert row.cross_entropy == pytest.approx(
            kneser_ney_cross_entropy(train_texts, row.text), rel=1e-5
        )


def test_accepts_unseen_texts_and_rejects_unknown_languages(spark, models):
    known = [
        (lang, generate_text(100 + n, 3 + n, SYLLABLES[lang]))
        for lang in SYLLABLES
        for n in range(40)
    ]
    unknown = [
        (None, generate_text(1, 30, syllables))
        for syllables in ("да не что он", "wh the ough ly")
    ]
    for row in identify_languages(
        create_df(spark, LABELLED_SCHEMA, known + unknown), models
    ).collect():
        assert row.rejected == (row.lang is None)
        assert row.rejected or (row.lang_pred == row.lang and row.score > 0.9)


def test_handles_edge_case_rows(spark, models):
    rows = [*make_edge_case_documents(), (1, "12 + 3 = 15 ́")]
    results = identify_languages(
        with_conflicting_columns(documents(spark, rows), ["score"]), models
    ).collect()
    assert len(results) == len(rows) and len(set(results)) == len(set(rows))
    for row in results:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.cross_entropy) == ("und", 0, None)
            assert row.rejected


def test_treats_invalid_utf8_as_word_separator(spark, models):
    corrupted_df = create_df(
        spark, "text binary", [(b"kalo\xffmine",), (b"kalo mine",)]
    )
    results = identify_languages(
        corrupted_df.selectExpr("string(text) AS text"), models
    ).collect()
    assert results[0].text == "kalo\ufffdmine" and results[0][1:] == results[1][1:]


def test_breaks_ties_alphabetically(spark):
    tied_df = create_df(
        spark,
        LABELLED_SCHEMA,
        [("b", generate_text(1, 50)), ("a", generate_text(1, 50))],
    )
    result_df = identify_languages(tied_df, fit_language_models(tied_df))
    assert_rows(
        result_df.select("lang_pred", "score", "rejected"), [("a", 0.5, False)] * 2
    )


def test_heavily_pruned_models_distinguish_languages(spark):
    train_df = create_df(spark, LABELLED_SCHEMA, TRAINING)
    result_df = identify_languages(
        train_df, fit_language_models(train_df, max_grams=60)
    )
    assert result_df.where("lang != lang_pred").isEmpty()


def test_empty_tables(spark, models):
    assert identify_languages(documents(spark, []), models).collect() == []
    empty_models = fit_language_models(create_df(spark, LABELLED_SCHEMA, []))
    assert (
        identify_languages(documents(spark, [(1, "text")]), empty_models)
        .first()
        .lang_pred
        == "und"
    )
