"""Test removal of repeated passages."""

from __future__ import annotations

import random

import pytest

from footfall.llm.substrings import remove_repeated_passages
from tests.llm import plain
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def assert_matches_reference(spark, rows, window, **options):
    results = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    expected = dict(zip(rows, plain.remove_duplicate_windows(rows, window)))
    assert len(results) == len(rows) and any(row.n_removed for row in results)
    for row in results:
        expected_words = expected[row.doc_id, row.text]
        assert plain.split_words(row.kept_text) == expected_words
        assert (
            row.n_words
            == len(plain.split_words(row.text))
            == len(expected_words) + row.n_removed
        )
        assert row.n_removed == sum(end - start for start, end in row.removed_spans)
        assert row.n_removed or row.kept_text == row.text


def test_keeps_passage_in_first_document_and_preserves_whitespace(spark):
    rows = [(2, "Title\n\nb  c\td\nend a b c "), (1, "a b c d a b c"), (3, "B c d")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), ["N_Words", "kept_text", "version", "start"]
    )
    cleaned_df = (
        remove_repeated_passages(docs_df, window=3).orderBy("doc_id").drop("text")
    )
    assert [tuple(row) for row in cleaned_df.collect()] == [
        (1, "extra", "extra", "a b c d a b c", 7, 0, []),
        (2, "extra", "extra", "Title\n\nend ", 8, 6, [(1, 4), (5, 8)]),
        (3, "extra", "extra", "B c d", 3, 0, []),
    ]


def test_handles_edge_case_rows_and_duplicates(spark):
    rows = make_edge_case_documents()
    duplicates = [(2000 + i, text) for i, (_, text) in enumerate(rows)]
    same_id_rows = [
        (3000, generate_text(1, 40)),
        (3000, generate_text(1, 40) + " " + generate_text(99, 20)),
    ]
    assert_matches_reference(spark, rows + duplicates + same_id_rows, 13)


@pytest.mark.parametrize("window", [1, 4, 13])
def test_handles_highly_repetitive_texts(spark, window):
    rng = random.Random(window)
    texts = (" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(900))
    assert_matches_reference(
        spark, list(zip(rng.sample(range(-500, 500), 900), texts)), window
    )


def test_removes_frequent_passage_when_buckets_overflow(spark):
    passage = generate_text(0, 55)
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {passage * (n % 3 == 0)} {generate_text(-n - 500, 20)}",
        )
        for n in range(90)
    ]
    assert_matches_reference(spark, rows, 13, bucket_bytes=100)


def test_multi_stage_shuffle_matches_reference(spark):
    rows = [
        (n, f"{generate_text(n % 300, 20)} {generate_text(1000 + n % 7, 16)} {n}")
        for n in range(900)
    ]
    assert_matches_reference(spark, rows, 13, bucket_bytes=1000, fan_out=4)


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
