"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the corpus table directory.
Every stage but the last returns a subset of its input rows with the same columns. The language and
toxicity models are fitted on the training split of the documents and labels in `sf_dir`, so their
prediction for a document does not depend on the other input rows.

Every stage processes full texts of any length, returns no rows for empty input, and passes extra
columns through unchanged, regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from footfall.functions.columns import quoted
from footfall.llm import jobs, language, near_duplicates, packing, substrings, toxicity
from footfall.llm.tables import is_held_out, read_corpus_table, read_training_labels
from footfall.llm.tasks import materialize_with_cleanup
from footfall.session import get_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no corpus language."""
    corpus = read_corpus_table(spark, sf_dir, "documents")
    models = language.fit_language_models(corpus.where(~is_held_out()))
    predictions = language.identify_languages(_nest_other_columns(docs), models)
    return _unnest_other_columns(predictions.where(~col("rejected")), docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more. Null and empty texts are kept."""
    corpus = read_corpus_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity_model(corpus, read_training_labels(spark, sf_dir))
    scored = toxicity.score_toxicity(_nest_other_columns(docs), model)
    return _unnest_other_columns(scored.where(col("score") < jobs.TOXIC_SCORE), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Near-duplicates share at least 80% of their 5-word shingles. Duplicate rows collapse to one.
    Texts that are null or have no words are not clustered.
    """
    config = near_duplicates.SimilarityConfig(shingle_words=5, threshold=0.8)
    return near_duplicates.drop_near_duplicates(docs, config)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word windows that also occur in a document with a smaller id.

    Documents that lose every word are dropped, and `n_chars` is recomputed for modified texts.
    Rows with nothing removed, including null and empty texts, are unchanged.
    """
    cleaned = substrings.remove_repeated_passages(_nest_other_columns(docs), window=13)
    is_modified = col("n_removed") > 0
    retained = cleaned.where(~is_modified | (col("n_removed") < col("n_words")))
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length("kept_text")).otherwise(
            col("others.n_chars")
        )
        retained = retained.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unnest_other_columns(retained.withColumn("text", col("kept_text")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece, with its token `ids`, to a position in a 1,024-token sequence.

    A null or empty text becomes a single end-of-document token. Use `packing.assemble_sequences`
    to convert the result to one row per sequence.
    """
    pieces = jobs.build_training_pieces(docs).withColumn("ids_crc32", crc32("ids"))
    packed = packing.pack_pieces(pieces, jobs.SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents table.

    Each stage's output is written to the shared checkpoint directory as Parquet, read back by the
    next stage, and deleted once that stage's own output has been materialized.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main() -> None:
    """Run the pipeline on a corpus directory and write one Parquet row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    packing.assemble_sequences(run(get_session(), arguments.corpus)).write.parquet(
        arguments.output
    )


def _nest_other_columns(docs: DataFrame) -> DataFrame:
    """Nest every column except `text` in a struct so operator outputs cannot overwrite them."""
    other_columns = (quoted(name) for name in docs.columns if name != "text")
    return docs.select("doc_id", "text", struct(*other_columns).alias("others"))


def _unnest_other_columns(nested_df: DataFrame, original_df: DataFrame) -> DataFrame:
    return nested_df.select("others.*", "text").select(
        *map(quoted, original_df.columns)
    )


if __name__ == "__main__":
    main()
