"""Schema drift checks for input files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnotnull, isnull, lit, when

from footfall.functions.parsing import is_json_object
from footfall.operators.relations import union_all
from footfall.sources.json_files import infer_columns

# Maps each column name to its allowed inferred types.
AllowedTypes = Mapping[str, Sequence[str]]


def detect_schema_drift(
    lines_df: DataFrame, required: AllowedTypes, optional: AllowedTypes
) -> DataFrame:
    """Return the 'missing', 'unexpected' and 'wrong_type' columns of each JSON Lines file.

    Each file is validated independently, using all of its records. A file with no records is
    missing every required column. An all-null column counts as present and is not type-checked.

    Args:
        lines_df: One row per input line, with `file_path` and `line` columns.
    """
    column_name = col("column_name")
    inferred_df = infer_columns(lines_df.where(is_json_object("line")), ["file_path"])
    required_names = explode(lit(list(required)).cast("array<string>")).alias(
        "column_name"
    )
    required_df = (
        lines_df.select("file_path").distinct().select("file_path", required_names)
    )
    grouped = union_all([inferred_df, required_df]).groupBy("file_path", "column_name")
    observed_df = grouped.agg(
        F.max("inferred_type").alias("observed_type"),
        coalesce(F.max("value_count"), lit(0)).alias("value_count"),
    )
    drift_type = when(isnull("observed_type"), "missing")
    for expected_name, allowed_types in {**optional, **required}.items():
        has_wrong_type = (col("value_count") > 0) & ~col("observed_type").isin(
            list(allowed_types)
        )
        drift_type = drift_type.when(
            column_name == expected_name, when(has_wrong_type, "wrong_type")
        )
    result_df = observed_df.withColumn("check_name", drift_type.otherwise("unexpected"))
    failures_df = result_df.where(isnotnull("check_name"))
    return failures_df.select(
        "file_path", column_name, "check_name", "observed_type", "value_count"
    )
