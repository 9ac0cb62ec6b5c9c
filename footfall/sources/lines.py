"""Read text files as rows with their source file path and line number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from footfall.operators.relations import columns_except
from footfall.sources.tables import stream_options
from footfall.storage import filesystem
from footfall.storage.scratch import materialize, materialize_if_large


def read_lines(spark: SparkSession, root: str, file_pattern: str = "*") -> DataFrame:
    """Read each `line` of the matching files, with its `file_path` relative to `root`."""
    return _with_file_metadata(
        spark.read.options(**_reader_options(file_pattern)).text(root), root
    )


def stream_lines(spark: SparkSession, root: str, file_pattern: str = "*") -> DataFrame:
    """Stream the same rows as `read_lines`, from existing files first and then from new ones."""
    reader = spark.readStream.options(
        **_reader_options(file_pattern), **stream_options(spark)
    )
    return _with_file_metadata(reader.text(root), root)


def with_line_numbers(
    lines_df: DataFrame, *, blocks_are_fixed: bool = False
) -> DataFrame:
    """Add a 1-based, per-file `line_number` to the unfiltered output of `read_lines`.

    Large files are split into blocks across tasks. Each task numbers its own lines, and offsets
    come from per-block line counts, which avoids sorting lines or shuffling a file to one task.

    Args:
        blocks_are_fixed: True for a micro-batch. Other reads may split the files differently each
            time as executors are added or removed, so their lines are materialized first.
    """
    block_keys = ["file_path", "block_start"]
    indexed_df = lines_df.withColumn("_serial", monotonically_increasing_id())
    if not blocks_are_fixed:
        indexed_df = materialize(indexed_df)
    cumulative_window = Window.partitionBy("file_path").orderBy("block_start")
    offsets_df = (
        indexed_df.groupBy(*block_keys)
        .agg(count("*").alias("lines"), F.max("_serial").alias("last_serial"))
        .withColumn(
            "_offset", F.sum("lines").over(cumulative_window) - col("last_serial")
        )
        .select(*block_keys, "_offset")
    )
    line_number = (col("_serial") + col("_offset")).alias("line_number")
    joined_df = indexed_df.join(materialize_if_large(offsets_df), block_keys)
    return joined_df.select(
        "file_path", line_number, *columns_except(lines_df, block_keys)
    )


def relative_file_path(
    spark: SparkSession, root: str, uri_column: str = "_metadata.file_path"
) -> Column:
    """Convert a column of file URIs to paths relative to `root`."""
    encoded_path = regexp_replace(uri_column, r"\A[^:/]+:(//[^/]*)?", "")
    # Escape plus signs before decoding: they are literal in a path, unlike in a query string.
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    prefix = filesystem.absolute_path(spark, root).rstrip("/") + "/"
    return substr(path, lit(len(prefix) + 1))


def _reader_options(file_pattern: str) -> dict[str, str]:
    return {"recursiveFileLookup": "true", "pathGlobFilter": file_pattern}


def _with_file_metadata(text_df: DataFrame, root: str) -> DataFrame:
    return text_df.select(
        relative_file_path(text_df.sparkSession, root).alias("file_path"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line"),
    )
