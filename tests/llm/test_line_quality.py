"""Test quality counts and content/boilerplate line classification on synthetic pages."""

from __future__ import annotations

import random

import pytest

from footfall.llm.line_quality import fit_line_model, evaluate_quality
from tests.llm import plain
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df

LABELS_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def page(seed: int, line_types: str) -> str:
    """Build a page with one line per type code: "s" for a sentence, "m" for a menu, " " for a blank."""
    lines = (generate_text(100 * seed + i, 12) for i in range(len(line_types)))
    formatters = {
        "s": "{}.".format,
        "m": lambda line: line.replace(" ", " | "),
        " ": lambda line: "",
    }
    return "\n".join(
        formatters[line_type](line) for line_type, line in zip(line_types, lines)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, page(n, ("s" if n % 4 else "m") * (1 + n % 7))) for n in range(200)]
    labels = [(n, int(n % 4 > 0)) for n in range(201)] + [(1, None), (None, 0)]
    return fit_line_model(
        documents(spark, [*rows, (200, None)]), create_df(spark, LABELS_SCHEMA, labels)
    )


def test_keeps_documents_based_on_content_ratio(spark, model):
    rows = list(
        enumerate(
            page(900, line_types) for line_types in ("ssss", "m ssss m", "mmsmm", "s")
        )
    )
    result_df = evaluate_quality(documents(spark, rows), model)
    assert_rows(
        result_df.select("doc_id", "base_failed", "kept", "boilerplate_lines"),
        [
            (0, False, True, []),
            (1, False, True, [0, 7]),
            (2, False, False, [0, 1, 3, 4]),
            (3, True, False, []),
        ],
    )


def test_counts_match_reference_for_edge_case_and_repetitive_rows(spark, model):
    rng, parts = random.Random(0), ["a ", "a ", "é#\t", "a\n", "\n", " ", "\r\n"]
    rows = make_edge_case_documents() + [
        (n, "".join(rng.choices(parts, k=n))) for n in range(150)
    ]
    result_df = evaluate_quality(
        with_conflicting_columns(documents(spark, rows), ["kept", "N_WORDS"]), model
    )
    expected = [(doc_id, *plain.quality_counts(text)) for doc_id, text in rows]
    assert_rows(result_df.select("doc_id", *COUNT_COLUMNS), expected)
    assert result_df.where("base_failed AND kept").isEmpty()


def test_empty_tables(spark, model):
    assert evaluate_quality(documents(spark, []), model).collect() == []
    empty_model = fit_line_model(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        evaluate_quality(documents(spark, [(1, page(1, "mm"))]), empty_model)
        .first()
        .kept
    )
