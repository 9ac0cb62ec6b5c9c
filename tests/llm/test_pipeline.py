"""Test the corpus pipeline on sample data plus synthetic edge-case, foreign and duplicate documents."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from footfall.storage.scratch import materialize
from tests.llm import plain
from tests.llm.support import sample_table, with_conflicting_columns
from tests.llm.test_tokens import BYTE_LEVEL, reference_token_ids
from tests.support import assert_rows, data_dir, create_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_LABELS = {"quality": 1, "toxic": 0}
CONFLICTING_COLUMNS = [
    "score",
    "rejected",
    "others",
    "kept_text",
    "n_words",
    "digest",
    "row",
    "ids",
    "a.b",
]
FOREIGN, TOXIC, ORIGINAL, NEAR_COPY, QUOTING, ALL_QUOTED, LONG = range(1000, 1007)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Return test texts by doc ID, sampling clean words from high-quality, non-toxic English documents."""
    labels = {row["doc_id"]: row for row in sample_table("labels")}
    clean_texts = (
        doc["text"]
        for doc in sample_table("documents")
        if doc["lang"] == "en"
        and labels.get(doc["doc_id"], {}).items() >= CLEAN_LABELS.items()
    )
    vocabulary = " ".join(clean_texts).split()
    rng = random.Random(0)
    words = rng.choices(vocabulary, k=400)
    return {
        FOREIGN: "Это совсем другой язык, которого в корпусе нет. " * 5,
        TOXIC: " ".join(
            [*rng.choices(vocabulary, k=150), "idiot", "moron", "loser", "scum"]
        ),
        ORIGINAL: " ".join(words),
        NEAR_COPY: " ".join([*words[:200], "the", *words[200:]]),
        QUOTING: " ".join(["Thethe ofand.\n", *words[100:160], "andthe"]),
        ALL_QUOTED: " ".join(words[:60]),
        LONG: " ".join(rng.choices(vocabulary, k=100_000)),
    }


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, texts):
    rows = [
        *texts.items(),
        (ORIGINAL, texts[ORIGINAL]),
        (1, None),
        (2, ""),
        (None, "the of and"),
    ]
    input_df = create_df(
        spark, SCHEMA, [(id_, text, None, None, len(text or "")) for id_, text in rows]
    )
    docs_df, remaining_ids = with_conflicting_columns(input_df, CONFLICTING_COLUMNS), [
        doc_id for doc_id, _ in rows
    ]
    dropped_by_stage = [[FOREIGN, 1, 2], [TOXIC], [NEAR_COPY, ORIGINAL], [ALL_QUOTED]]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        result_df = materialize(stage(spark, docs_df, data_dir("sf0.01")))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert result_df.dtypes == docs_df.dtypes
        expected = [(doc_id, "extra", "extra") for doc_id in remaining_ids]
        assert_rows(result_df.select("doc_id", "score", "others"), expected)
        docs_df = result_df

    results_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert (results_by_id[QUOTING].text, results_by_id[QUOTING].n_chars) == (
        "Thethe ofand.\n andthe",
        21,
    )
    assert (results_by_id[ORIGINAL].text, results_by_id[LONG].text) == (
        texts[ORIGINAL],
        texts[LONG],
    )
    pieces = corpus_pipeline.pack_sequences(
        spark, docs_df, data_dir("sf0.01")
    ).collect()
    token_ids = reference_token_ids(
        BYTE_LEVEL, (row.text for row in results_by_id.values())
    )
    assert sum(plain.sequence_lengths(pieces)) == sum(len(ids) + 1 for ids in token_ids)


def test_later_stages_keep_null_and_empty_texts(spark):
    rows = [(1, None, None, None, None), (2, "", "en", "web", 0)]
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert_rows(
            stage(spark, create_df(spark, SCHEMA, rows), data_dir("sf0.001")), rows
        )


def test_cli_writes_densely_packed_sequences(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", data_dir("sf0.001"), f"{tmp_path}/out"]
    )
    corpus_pipeline.main()
    lengths = [
        len(ids) // 4 for ids in pq.read_table(tmp_path / "out")["ids"].to_pylist()
    ]
    assert max(lengths) == 1024 and sum(lengths) > 0.97 * 1024 * len(lengths)


def test_runs_end_to_end_on_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
