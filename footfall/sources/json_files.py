"""Read JSON Lines files that may have schema drift and malformed lines.

A record is a line that contains exactly one valid JSON object. Blank lines are ignored, and all
other lines are malformed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count_if,
    from_json,
    inline,
    isnotnull,
    lit,
    map_keys,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    trim,
    when,
)

from footfall.functions.columns import deduplicate_column_names, quoted
from footfall.functions.parsing import STRICT_JSON, is_json_object
from footfall.operators.reshape import value_counts
from footfall.operators.skew import lookup_join
from footfall.sources.lines import read_lines, with_line_numbers
from footfall.storage.scratch import materialize
from footfall.storage.table import Table

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
# Nested values use variant so that schema drift within them does not change the table schema.
_NESTED_TYPES = {"struct": "map<string, variant>", "array": "array<variant>"}


def read_records(
    spark: SparkSession, landing: str, file_pattern: str = "*.json"
) -> DataFrame:
    """Return the `file_path` and `line` of every valid JSON record."""
    return read_lines(spark, landing, file_pattern).where(is_json_object("line"))


def infer_columns(records_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return each top-level JSON key with its `inferred_type` and non-null `value_count`.

    Integers mixed with other numbers widen to 'double'. Any other mix of types, or only nulls,
    falls back to 'string'. Strings are never inferred as numbers or timestamps.

    Args:
        group_by: Infer columns separately for each group of records, such as each file.
    """
    # Values are parsed as plain text, so prefix every string, including keys, with 's' to tell
    # strings apart from other types.
    tagged_json = regexp_replace("line", _JSON_STRING, '"s$1"')
    parsed_df = records_df.withColumn(
        "all", from_json(tagged_json, "map<string, string>", STRICT_JSON)
    )
    distinct_entries = transform(
        array_distinct(map_keys("all")),
        lambda key: struct(substr(key, lit(2)), col("all")[key]),
    )
    values_df = parsed_df.select(
        *group_by, inline(distinct_entries).alias("column_name", "value")
    )
    value = col("value")
    value_type = (
        when(value.startswith("s"), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.try_cast("bigint").isNotNull(), "bigint")
        .when(value.isNotNull(), "double")
    )
    type_counts_df = value_counts(
        values_df, *group_by, "column_name", value_type.alias("kind")
    )
    types = sort_array(collect_set("kind"))
    common_type = when(size(types) == 1, types[0]).when(
        types == lit(["bigint", "double"]), "double"
    )
    return type_counts_df.groupBy(*group_by, "column_name").agg(
        common_type.otherwise("string").alias("inferred_type"),
        F.sum(when(isnotnull("kind"), col("row_count")).otherwise(0)).alias(
            "value_count"
        ),
    )


def collect_column_types(columns_df: DataFrame) -> dict[str, str]:
    """Collect the output of `infer_columns` as a mapping of key to Spark type, sorted by key."""
    rows = (
        columns_df.select("column_name", "inferred_type")
        .orderBy("column_name")
        .collect()
    )
    return {key: _NESTED_TYPES.get(dtype, dtype) for key, dtype in rows}


def parse_record(line_column: str, types: Mapping[str, str]) -> Column:
    """Parse the given keys of a JSON record into a struct."""
    fields = ", ".join(f"{quoted(key)}: {dtype}" for key, dtype in types.items())
    return from_json(line_column, f"struct<{fields}>", STRICT_JSON)


def apply_inferred_columns(records_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Parse records into the columns found by `infer_columns`, with no limit on their number.

    If the result would be too wide, filter `columns_df` to the required keys first.
    Keys that differ only in case get numbered column names.
    """
    types = collect_column_types(columns_df)
    parsed_df = records_df.select(parse_record("line", types).alias("record"))
    return parsed_df.select("record.*").toDF(*deduplicate_column_names(types))


def register_inferred_view(
    spark: SparkSession, landing: str, view_name: str
) -> DataFrame:
    """Register the records as a temporary view and return its inferred columns."""
    records_df = read_records(spark, landing)
    columns_df = materialize(infer_columns(records_df))
    apply_inferred_columns(records_df, columns_df).createOrReplaceTempView(view_name)
    return columns_df


def load_with_policies(spark: SparkSession, landing: str, warehouse: str) -> DataFrame:
    """Load the files under both error-handling policies and return a per-file report.

    Overwrites four tables in `warehouse`: `records_continue` (all valid records), `records_strict`
    (records from files with no malformed lines), `quarantine` (malformed lines) and `load_report`.
    """
    status = when(is_json_object("line"), "good").when(trim("line") != "", "bad")
    lines_df = with_line_numbers(
        read_lines(spark, landing, "*.json").withColumn("status", status)
    )
    is_valid = col("status") == "good"
    is_malformed = col("status") == "bad"
    is_valid_file = count_if(is_malformed) == 0
    report_df = Table(spark, f"{warehouse}/load_report").replace(
        lines_df.groupBy("file_path").agg(
            count_if(is_valid).alias("good_lines"),
            count_if(is_malformed).alias("bad_lines"),
            F.min(when(is_malformed, col("line_number"))).alias("first_bad_line"),
            when(is_valid_file, "loaded").otherwise("rejected").alias("strict_status"),
            when(is_valid_file, count_if(is_valid)).otherwise(0).alias("strict_rows"),
        )
    )
    records_df = lines_df.where(is_valid).drop("status")
    rejected_files_df = report_df.where(col("bad_lines") > 0).select("file_path")
    outputs = {
        "records_continue": records_df,
        "records_strict": lookup_join(
            records_df, rejected_files_df, ["file_path"], "left_anti"
        ),
        "quarantine": lines_df.where(is_malformed).drop("status"),
    }
    for name, df in outputs.items():
        Table(spark, f"{warehouse}/{name}").replace(df)
    return report_df
