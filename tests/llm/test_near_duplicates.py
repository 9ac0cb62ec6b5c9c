"""Test near-duplicate grouping and deduplication."""

from __future__ import annotations

import random

from footfall.llm import near_duplicates
from footfall.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm import plain
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def assert_matches_reference(spark, rows, config):
    width = config.shingle_words
    groups_df = near_duplicate_groups(documents(spark, rows), config)
    assert_rows(
        groups_df.drop("digest"),
        [
            (
                doc_id,
                len(plain.get_shingles(text, width)),
                component_id,
                doc_id == component_id,
            )
            for (doc_id, text), component_id in zip(
                rows, plain.component_ids(rows, width)
            )
        ],
    )


def test_groups_edge_cases_transitive_chains_and_threshold_pairs(spark):
    rows = make_edge_case_documents()
    words = generate_text(1, 400).split()
    reformatted = [
        (2000 + n, text and f" {text.upper()}\n") for n, (_, text) in enumerate(rows)
    ]
    # Each document in the chain is a near duplicate of only its immediate neighbours.
    chain = [(300 - n, " ".join(words[7 * n : 7 * n + 80])) for n in range(40)]
    boundary_rows = [
        (1, "a b c d e"),
        (2, "a b c d e f"),
        (3, "p q r s"),
        (4, "p q r s t"),
    ]
    assert_matches_reference(
        spark,
        rows + reformatted + chain + boundary_rows,
        SimilarityConfig(shingle_words=2),
    )


def test_resolves_large_groups_with_outliers_across_many_panels(spark):
    base_texts = [
        generate_text(1, 120),
        apply_random_edits(generate_text(1, 120), 9, seed=-1),
        generate_text(2, 120),
    ]
    rows = [
        (n, apply_random_edits(base_texts[n % 3], n % 11, seed=n)) for n in range(400)
    ]
    # These outlier pairs match each other, but are too far from any hub to be linked through it.
    rows += [
        (1000 + n, apply_random_edits(text, 1, seed=-n)) for n, text in rows[10::11]
    ]
    assert_matches_reference(
        spark, rows, SimilarityConfig(shingle_words=2, block_bytes=10_000)
    )


def make_doc_with_unique_suffix(doc_id: int, n_suffix_words: int) -> tuple[int, str]:
    """Build a document with a shared 80-shingle prefix followed by words unique to it."""
    return doc_id, " ".join(
        [generate_text(7, 84), *(f"own{doc_id}.{n}" for n in range(n_suffix_words))]
    )


def test_skewed_buckets_avoid_all_pairs_comparison(spark, monkeypatch):
    panel_row_counts = []
    bucket_panels = near_duplicates._bucket_panels

    def spy_bucket_panels(members_df, layout):
        panels_df = bucket_panels(members_df, layout)
        panel_row_counts.append(panels_df.count())
        return panels_df

    monkeypatch.setattr(near_duplicates, "_bucket_panels", spy_bucket_panels)
    rows = [make_doc_with_unique_suffix(n, 11 + n % 15) for n in range(300)]
    assert_matches_reference(spark, rows, SimilarityConfig(block_bytes=10_000))
    # Small buckets still emit panel rows. Comparing all blocks would take about 60 rows per text.
    assert sum(panel_row_counts) < 10 * len(rows)


def test_finds_threshold_pairs_in_skewed_buckets(spark):
    # Suffix lengths of (10, 10) and (9, 11) words both give a Jaccard similarity of exactly 0.8.
    rows = [make_doc_with_unique_suffix(n, 9 + n % 14) for n in range(280)]
    rows += [(1000 + n, f"{text} more") for n, text in rows[13::45]]
    assert_matches_reference(spark, rows, SimilarityConfig(block_bytes=5000))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (7, apply_random_edits(text, 1, 0)),
        (None, text),
        (8, apply_random_edits(text, 9, 1)),
    ]
    rows += [(8, text), (1, None), (2, None), (2, None), (None, "alone")]
    extra_columns = ["digest", "kept", "row", "node", "count"]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), extra_columns)
    )
    expected = [rows[0], rows[4], (1, None), (2, None), (None, "alone")]
    assert deduplicated_df.columns == ["doc_id", "text", *extra_columns]
    assert_rows(deduplicated_df, [(*row, *["extra"] * 5) for row in expected])


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
