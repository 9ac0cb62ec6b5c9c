"""Test the corpus jobs on sample tables: exact jobs against SQL, models on held-out documents."""

from __future__ import annotations

import html
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.llm import jobs, statements
from tests.llm import plain
from tests.llm.support import sample_table
from tests.llm.test_tokens import BYTE_LEVEL, WORD_LEVEL, reference_token_ids
from tests.support import assert_matches_sql, assert_rows, data_dir


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def index_by_id(rows) -> dict:
    return {row["doc_id"]: row for row in rows}


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.repeated_passage_removal, statements.REPEATED_PASSAGE_REMOVAL_SQL),
        (jobs.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
        (jobs.near_duplicate_components, statements.NEAR_DUPLICATE_COMPONENTS_SQL),
    ],
    ids=["passages", "embeddings", "near_duplicates"],
)
def test_exact_job_matches_reference_sql(spark, job, statement):
    assert_matches_sql(job(spark, data_dir("sf0.01")), data_dir("sf0.01"), statement)


def test_extracts_article_text_from_sample_pages(spark):
    expected = []
    for page in sample_table("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = (
            re.sub("<[^>]*>", "", part) for part in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(jobs.page_main_texts(spark, data_dir("sf0.01")), expected)


def test_token_counting_packing_and_round_trip(spark):
    input_dir = data_dir("sf0.001")
    docs = sample_table("documents", "sf0.001")
    texts = {doc["doc_id"]: doc["text"] for doc in docs}
    counts = zip(
        texts.items(), map(len, reference_token_ids(WORD_LEVEL, texts.values()))
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 2048) for (doc_id, text), n in counts
    ]
    assert_rows(jobs.token_counts(spark, input_dir), expected)

    ids_by_doc = {
        doc_id: [*ids, 2]
        for doc_id, ids in zip(texts, reference_token_ids(BYTE_LEVEL, texts.values()))
    }
    pieces = jobs.packed_documents(spark, input_dir).collect()
    for piece in pieces:
        piece_ids = ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(id_.to_bytes(4, "little") for id_ in piece_ids)
        )
    lengths = plain.sequence_lengths(pieces)
    assert sum(lengths) == sum(map(len, ids_by_doc.values())) and max(lengths) == 1024
    assert len(lengths) < 1.03 * sum(lengths) / 1024

    segmented_df = jobs.best_segmentations(spark, input_dir).select(
        "doc_id", "round_trip"
    )
    assert_rows(segmented_df, [(doc_id, True) for doc_id in texts])


def test_toxicity_f1_and_calibration_on_held_out_docs(spark):
    scored_by_id = index_by_id(jobs.toxicity_scores(spark, data_dir("sf0.1")).collect())
    assert all(
        row.held_out == is_held_out(doc_id) for doc_id, row in scored_by_id.items()
    )
    labels = (
        row for row in sample_table("labels", "sf0.1") if is_held_out(row["doc_id"])
    )
    pairs = [(scored_by_id[row["doc_id"]], row["toxic"]) for row in labels]
    true_positives = sum(row.predicted * toxic for row, toxic in pairs)
    assert (
        2 * true_positives / sum(row.predicted + toxic for row, toxic in pairs) > 0.93
    )
    assert abs(sum(row.score - toxic for row, toxic in pairs)) < 0.02 * len(pairs)


def test_quality_recall_per_class_on_held_out_docs(spark):
    results_by_id = index_by_id(
        jobs.quality_verdicts(spark, data_dir("sf0.1")).collect()
    )
    labels = (
        row for row in sample_table("labels", "sf0.1") if is_held_out(row["doc_id"])
    )
    base_passed = [
        row for row in labels if not results_by_id[row["doc_id"]].base_failed
    ]
    for quality, min_recall in [(1, 0.99), (0, 0.9)]:
        predictions = [
            results_by_id[row["doc_id"]].kept
            for row in base_passed
            if row["quality"] == quality
        ]
        assert predictions.count(quality) > min_recall * len(predictions)


def test_predicts_held_out_languages_without_label_leakage(spark, tmp_path):
    docs = sample_table("documents")
    masked_docs = [
        {**doc, "lang": "hidden"} if is_held_out(doc["doc_id"]) else doc for doc in docs
    ]
    pq.write_table(pa.Table.from_pylist(masked_docs), tmp_path / "documents.parquet")
    results_by_id = index_by_id(jobs.document_languages(spark, str(tmp_path)).collect())
    pairs = [
        (results_by_id[doc["doc_id"]], doc["lang"])
        for doc in docs
        if is_held_out(doc["doc_id"])
    ]
    assert all(row.held_out and row.lang_pred != "hidden" for row, _ in pairs)
    n_correct = sum(row.lang_pred == lang and not row.rejected for row, lang in pairs)
    assert n_correct > 0.98 * len(pairs)
