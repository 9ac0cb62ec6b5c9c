"""Key checks: uniqueness, referential integrity and consistent casing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    collect_list,
    count,
    isnotnull,
    lower,
    sort_array,
)

from footfall.operators.relations import where
from footfall.operators.repeats import find_duplicate_candidates
from footfall.operators.reshape import value_counts
from footfall.operators.skew import lookup_join
from footfall.quality.rules import is_missing
from footfall.storage.scratch import is_file_backed


def find_duplicate_keys(
    df: DataFrame, *key: str, skip_if_missing: str | None = "all"
) -> DataFrame:
    """Return the keys that occur in more than one row, with their `row_count`.

    Args:
        skip_if_missing: Skip rows in which 'any' or 'all' of the key columns are null; None keeps
            every row. Nulls in the remaining rows compare as equal.
    """
    condition = None if skip_if_missing is None else ~is_missing(key, skip_if_missing)
    filtered_df = where(df, condition)
    candidates_df = (
        find_duplicate_candidates(filtered_df, key)
        if is_file_backed(df)
        else filtered_df
    )
    return value_counts(candidates_df, *key).where(col("row_count") > 1)


def find_orphan_rows(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return the rows whose non-null foreign key `column` has no match in `parent_df`."""
    parent_keys_df = parent_df.select(col(parent_column).alias(column)).distinct()
    return lookup_join(
        df.where(isnotnull(column)), parent_keys_df, [column], "left_anti"
    )


def find_inconsistent_casing(df: DataFrame, *columns: str) -> DataFrame:
    """Return the values in each given string column that have variants differing only in case."""
    values_df = df.select(*columns).unpivot([], None, "column_name", "value")
    variants_df = value_counts(
        values_df, "column_name", "value", condition=isnotnull("value")
    )
    # Without a collation, `lower` depends on the JVM locale, which may not map "I" to "i".
    lower_value = lower(collate("value", "UNICODE")).cast("binary").cast("string")
    return (
        variants_df.groupBy("column_name", lower_value.alias("lower_value"))
        .agg(
            count("*").alias("spelling_count"),
            sort_array(collect_list("value")).alias("spellings"),
            F.sum("row_count").alias("row_count"),
        )
        .where(col("spelling_count") > 1)
    )
