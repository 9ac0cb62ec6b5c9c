"""Test n-best SentencePiece segmentation and decoding."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, array_union, col, explode, transform
from sentencepiece import SentencePieceProcessor

from footfall.llm.lattice import Lattice
from footfall.llm.segmentation import PieceModel, apply_edits, decode, segment
from footfall.llm.tables import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def piece_scores(library) -> dict[str, float]:
    special_checks = library.is_byte, library.is_control, library.is_unknown
    ids = (
        id_
        for id_ in range(len(library))
        if not any(check(id_) for check in special_checks)
    )
    return {library.id_to_piece(id_): library.get_score(id_) for id_ in ids}


def unspaced_text(length: int) -> str:
    """Generate a random mix of Japanese characters, digits and Latin letters with no spaces."""
    return "".join(
        random.Random(0).choices("日本語のテキスト、。thereanI+/09", k=length)
    )


def n_best_scores(
    text: str, scores: dict[str, float], unknown_score: float, n: int
) -> list[float]:
    """Return the top n segmentation scores using dynamic programming over prefixes of the text."""
    best = [[0.0]]
    for end in range(1, len(text) + 1):
        edge_scores = {
            start: scores.get(text[start:end])
            for start in range(max(end - 16, 0), end - 1)
        }
        edge_scores[end - 1] = scores.get(text[end - 1], unknown_score)
        totals = (
            t + s
            for start, s in edge_scores.items()
            if s is not None
            for t in best[start]
        )
        best.append(sorted(totals, reverse=True)[:n])
    return best[-1]


@pytest.mark.parametrize("n_best", [1, 2, 9])
def test_n_best_paths_match_full_lattice_search(path, library, piece_scores, n_best):
    rng = random.Random(0)
    parts = ["the", " ", " ", "in", "g", "é", "\n", "𝔘", "aa", "tion"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60),
        "the the the the",
        unspaced_text(2000),
    ]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(300)]
    unknown_score = min(piece_scores.values()) - 10
    ids, scores, alternatives = PieceModel(Path(path).read_bytes()).segment(
        pa.array(texts), n_best
    )

    for text, best_ids, score, text_alternatives in zip(
        texts, ids.to_pylist(), scores, alternatives
    ):
        path_scores = {tuple(best_ids): score}
        for total, edits in text_alternatives:
            edited_ids = list(best_ids)
            for start, length, replacement in reversed(edits):
                edited_ids[start : start + length] = replacement
            path_scores[tuple(edited_ids)] = total
        normalised = library.normalize(text or "")
        assert list(path_scores.values()) == n_best_scores(
            normalised, piece_scores, unknown_score, n_best
        )
        for path_ids, total in path_scores.items():
            pieces = [
                p for p in library.id_to_piece(list(path_ids)) if p in piece_scores
            ]
            n_unknown = len(normalised) - len("".join(pieces))
            assert (
                sum(map(piece_scores.get, pieces)) + unknown_score * n_unknown == total
            )
            assert library.decode([list(path_ids)]) == [text or ""]


def test_long_text_without_spaces_uses_small_lattices(path, monkeypatch):
    max_lengths = []

    def spy_lattice(words, trie):
        max_lengths.append(max(map(len, words.to_pylist())))
        return Lattice(words, trie)

    monkeypatch.setattr("footfall.llm.segmentation.Lattice", spy_lattice)
    model = PieceModel(Path(path).read_bytes())
    texts = pa.array([unspaced_text(500_000)])
    ids, _, alternatives = model.segment(texts, 4)
    assert model.decode(ids) == texts and len(alternatives[0]) == 3
    assert max(max_lengths) < 100


def test_all_segmentations_of_edge_case_rows_round_trip(
    spark, path, library, piece_scores
):
    rows = make_edge_case_documents()
    segmented_df = segment(
        with_conflicting_columns(documents(spark, rows), ["ids", "score", "decoded"]),
        path,
        3,
    )
    alternative_ids = transform(
        "alternatives", lambda alt: apply_edits(col("ids"), alt["edits"])
    )
    exploded_df = segmented_df.withColumn(
        "ids", explode(array_union(array("ids"), alternative_ids))
    )
    decoded_df = decode(exploded_df.drop("alternatives"), path).select(
        "doc_id", "decoded"
    )
    expected = [
        (doc_id, text or "")
        for doc_id, text in rows
        for _ in n_best_scores(library.normalize(text or "")[:100], piece_scores, 0, 3)
    ]
    assert_rows(decoded_df, expected)


def test_decode_matches_sentencepiece_and_handles_invalid_ids(spark, path, library):
    lead_byte_id = library.piece_to_id("<0xE2>")
    valid_ids = [
        library.encode(text or "", add_bos=True, add_eos=True)
        for text in EDGE_CASE_TEXTS
    ]
    valid_ids += [[0], [lead_byte_id, *library.encode("a")], [*library.encode("a"), 0]]
    cases = [*zip(valid_ids, library.decode(valid_ids)), (None, "")]
    cases.append(([None, 10**6], library.decode([0, 0])))
    cases_df = create_df(spark, "ids array<int>, expected string", cases)
    assert all(row.decoded == row.expected for row in decode(cases_df, path).collect())


def test_empty_table(spark, path):
    assert decode(segment(documents(spark, []), path), path).collect() == []
