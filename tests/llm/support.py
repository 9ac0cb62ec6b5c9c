"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.plain import Document
from tests.support import data_dir, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Edge cases for splitting, counting and encoding text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  It's   spaced\n\nout,\r\nisn't it? \n",
    "no break   and　 wide \n spaces \x1c \x85 x",
    "ÀÉÎ İstanbul ΟΔΟΣ é ́alone ẞ ǅ",
    "日本語のテキスト、空白なし。😀👍🏽 𝔘𝔫𝔦",
    "a <|endoftext|> b<|startoftext|>c  <|ENDOFTEXT|> </s>",
    "\x00nul\x00 12345 3.14 #*$%&|<> ''s 'S",
    "x" * 3000,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ra ti po ve du"
) -> str:
    """Generate text from random words of two to four syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_edge_case_documents(long_doc_words: int = 200_000) -> list[Document]:
    """Return the edge-case texts plus a long text, a duplicate row, a reused ID and a null ID."""
    texts = [*EDGE_CASE_TEXTS, generate_text(99, long_doc_words)]
    return [
        *enumerate(texts, 1000),
        (1003, "one"),
        (1003, "another"),
        (None, generate_text(98, 30)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of document IDs and texts with `num_partitions` partitions."""
    return create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add string columns whose names collide with an operator's internal or output columns."""
    return df.select("*", *(lit("extra").alias(name) for name in names))


def sample_table(name: str, scale_factor: str = "sf0.01") -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir(scale_factor)}/{name}.parquet").to_pylist()
