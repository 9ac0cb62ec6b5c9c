"""Jobs that run each corpus operator with production settings on a full table in a data directory.

Models are trained only on the 75% of documents not selected by `tables.is_held_out`, so the
held-out 25% gives an unbiased evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    struct,
    to_json,
    trim,
    xxhash64,
)

from footfall.llm import (
    language,
    line_quality,
    near_duplicates,
    packing,
    segmentation,
    substrings,
    tokens,
    toxicity,
    vector_search,
    wrappers,
)
from footfall.llm.tables import (
    is_held_out,
    read_corpus_table,
    resolve_tokenizer_path,
    read_training_labels,
)

TOXIC_SCORE = 0.3
CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, one block per line."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = wrappers.extract_main_text(pages, wrappers.induce_wrappers(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents; return word counts and a kept-text hash."""
    deduplicated = substrings.remove_repeated_passages(
        _read_document_texts(spark, data_dir), window=13
    )
    single_spaced = trim(
        regexp_replace("kept_text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    digest = sha2(coalesce(single_spaced, lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product neighbours of every 100th embedding, quantized to 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.quantize("embedding", 1024).alias("vector")
    )
    queries = vectors.where(col("vec_id") % 100 == 0)
    return vector_search.top_inner_products(
        vector_search.build_index(vectors), queries, k=10
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity probability, with supporting terms and labelled neighbours."""
    docs = _read_document_texts(spark, data_dir)
    model = toxicity.fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        to_json(struct("terms", "neighbours")).alias("evidence"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed a 2,048-token context."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return tokens.count_tokens(
        _read_document_texts(spark, data_dir), tokenizer_path
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def best_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's 4-best SentencePiece segmentations and whether the best round-trips."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    segmented = segmentation.segment(
        _read_document_texts(spark, data_dir), model_path, n_best=4
    )
    hashed = segmented.withColumn("text", xxhash64(coalesce("text", lit(""))))
    return segmentation.decode(hashed, model_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_pieces"),
        "ids",
        "score",
        "alternatives",
        (xxhash64("decoded") == col("text")).alias("round_trip"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, symbols and repeats per document, and check whether enough of it is content."""
    docs = _read_document_texts(spark, data_dir)
    model = line_quality.fit_line_model(docs, read_training_labels(spark, data_dir))
    evaluated = line_quality.evaluate_quality(docs, model)
    n_boilerplate = size("boilerplate_lines").cast("long")
    return evaluated.withColumn("n_boilerplate_lines", n_boilerplate).drop(
        "text", "boilerplate_lines"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, marking it as rejected if the best match fits poorly."""
    docs = read_corpus_table(spark, data_dir, "documents")
    models = language.fit_language_models(docs.where(~is_held_out()))
    return language.identify_languages(docs.select("doc_id", "text"), models).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its connected component's minimum id, at 0.8 bigram similarity."""
    config = near_duplicates.SimilarityConfig(shingle_words=2, threshold=0.8)
    return near_duplicates.near_duplicate_groups(
        _read_document_texts(spark, data_dir), config
    ).drop("digest")


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 1,024-token sequences; return each one's position and checksum."""
    pieces = build_training_pieces(_read_document_texts(spark, data_dir), tokenizer_dir)
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces of token ids using the training tokenizer and sequence length."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return packing.split_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
