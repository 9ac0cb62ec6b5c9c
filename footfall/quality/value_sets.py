"""Checks on the set of values in a column.

Each returns the offending `value` with its `row_count`. Nulls are ignored throughout.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, desc, isnotnull, lit
from pyspark.sql.types import ArrayType

from footfall.operators.reshape import value_counts


def find_unexpected_values(
    df: DataFrame, column: str, allowed: Sequence[Any]
) -> DataFrame:
    """Return the column's values that are not in `allowed`."""
    return _count_non_null_values(df, column).where(~_is_in_values(allowed))


def find_forbidden_values(
    df: DataFrame, column: str, forbidden: Sequence[Any]
) -> DataFrame:
    """Return the forbidden values that appear in the column."""
    return _count_non_null_values(df, column).where(_is_in_values(forbidden))


def find_missing_values(
    df: DataFrame, column: str, required: Sequence[Any]
) -> DataFrame:
    """Return the required values that are missing from the column."""
    return find_set_differences(df.where(col(column).isin(*required)), column, required)


def find_set_differences(
    df: DataFrame, column: str, expected: Sequence[Any]
) -> DataFrame:
    """Return the symmetric difference between the column's values and `expected`."""
    expected_array = array_compact(
        lit(list(expected)).cast(ArrayType(df.schema[column].dataType))
    )
    expected_df = (
        df.sparkSession.tvf.explode(expected_array)
        .toDF("value")
        .withColumn("row_count", lit(0))
    )
    combined_df = _count_non_null_values(df, column).unionByName(expected_df)
    counts_df = combined_df.groupBy("value").agg(F.sum("row_count").alias("row_count"))
    return counts_df.where((col("row_count") == 0) | ~_is_in_values(expected))


def find_unexpected_top_values(
    df: DataFrame, column: str, allowed: Sequence[Any], top_n: int = 1
) -> DataFrame:
    """Return any of the `top_n` most frequent values, including ties, that are not in `allowed`."""
    counts_df = _count_non_null_values(df, column)
    cutoff = (
        counts_df.orderBy(desc("row_count"))
        .limit(top_n)
        .agg(F.min("row_count"))
        .scalar()
    )
    return counts_df.where((col("row_count") >= cutoff) & ~_is_in_values(allowed))


def _count_non_null_values(df: DataFrame, column: str) -> DataFrame:
    return value_counts(df, col(column).alias("value"), condition=isnotnull(column))


def _is_in_values(values: Sequence[Any]) -> Column:
    return col("value").isin([value for value in values if value is not None])
