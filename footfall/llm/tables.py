"""Corpus table readers, the train/holdout split, and sampling of labelled documents."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

_FOLDS = 4
_HELD_OUT_FOLD = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages` or `embeddings` from `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Give the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, filename)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout fold used for evaluation; false if null."""
    return (crc32(col("doc_id").cast("string")) % _FOLDS).eqNullSafe(_HELD_OUT_FOLD)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout fold."""
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Sample up to `max_docs` labelled ids by hash and return `doc_id`, `text` and boolean `label`.

    The sampled labels are broadcast to avoid shuffling the text. Null labels are ignored. Multiple
    labels for one id are resolved by majority vote, with ties counted as positive.
    """
    non_null_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    majority_labels = non_null_labels.groupBy("doc_id").agg(
        (avg("label") >= 0.5).alias("label")
    )
    sampled_labels = majority_labels.orderBy(xxhash64("doc_id")).limit(max_docs)
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
