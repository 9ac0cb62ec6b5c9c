"""Load reseller CSV exports into typed tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_csv, isnotnull, lit, nullif, when

from footfall.functions.parsing import is_delimited_record, parse_int, parse_timestamp
from footfall.operators.relations import empty_table, union_with_labels
from footfall.sources.lines import read_lines, with_line_numbers
from footfall.storage import filesystem
from footfall.storage.table import Table

_QUOTE_ESCAPE_OPTIONS = {"escape": '"'}


@dataclass(frozen=True)
class CsvExport:
    """A directory of CSV files, each with a header followed by one record per line.

    Attributes:
        name: The subdirectory of the landing directory, also used as the table name.
        columns: The header's column names, in order.
        parsers: The parser for each non-string column. Parsers return null for invalid input.
    """

    name: str
    columns: tuple[str, ...]
    parsers: Mapping[str, Callable[[Column], Column]]


PAYMENTS = CsvExport(
    "payments",
    (
        "ANONYMOUS_CUSTOMER_ID",
        "UNIQUE_ID",
        "WEBHOOK_TYPE",
        "CREATED_AT",
        "PAYMENT_STATUS",
        "TOTAL_AMOUNT",
        "EMAIL",
    ),
    {
        "CREATED_AT": partial(parse_timestamp, layout="yyyy-MM-dd HH:mm:ss.S Z"),
        "TOTAL_AMOUNT": parse_int,
    },
)
SIGNUPS = CsvExport(
    "signups",
    ("UNIQUE_ID", "ANONYMOUS_CUSTOMER_ID", "CUSTOMER", "SIGNEDUP_AT", "HASH_EMAIL"),
    {"SIGNEDUP_AT": partial(parse_timestamp, layout="yyyy-MM-ddTHH:mm:ss.S")},
)


def load_export(
    spark: SparkSession, landing_dir: str, warehouse: str, export: CsvExport
) -> DataFrame:
    """Overwrite an export's table with its valid records, and return them.

    A line is rejected if it has malformed quoting, the wrong number of fields, or an unparseable
    value. Rejected lines are written to the NAME_rejects table with their file path and line
    number. Empty lines are skipped, empty fields become null, and whitespace is not trimmed.
    """
    lines_df = with_line_numbers(
        _parse_lines(_read_folder(spark, landing_dir, export.name), export)
    )
    records_df = lines_df.where((col("line_number") > 1) & ~col("line").eqNullSafe(""))
    rejected_df = records_df.where(~col("is_good")).select(
        "file_path", "line_number", "line"
    )
    Table(spark, f"{warehouse}/{export.name}_rejects").replace(rejected_df)
    valid_df = records_df.where("is_good").select(*export.columns)
    return Table(spark, f"{warehouse}/{export.name}").replace(valid_df)


def load_reseller_exports(
    spark: SparkSession, landing_dir: str, warehouse: str
) -> DataFrame:
    """Load the payment and sign-up exports, and return their union with common column names."""
    payments_df = load_export(spark, landing_dir, warehouse, PAYMENTS).selectExpr(
        "unique_id",
        "anonymous_customer_id",
        "email AS customer",
        "created_at AS ts",
        "webhook_type",
        "payment_status",
        "total_amount",
    )
    signups_df = load_export(spark, landing_dir, warehouse, SIGNUPS).selectExpr(
        "unique_id",
        "anonymous_customer_id",
        "customer",
        "signedup_at AS ts",
        "hash_email",
    )
    return union_with_labels(
        "export_name", {PAYMENTS.name: payments_df, SIGNUPS.name: signups_df}
    )


def _read_folder(spark: SparkSession, landing_dir: str, folder: str) -> DataFrame:
    if not filesystem.exists(spark, f"{landing_dir}/{folder}"):
        return empty_table(spark, "file_path string, block_start bigint, line string")
    lines_df = read_lines(spark, f"{landing_dir}/{folder}")
    return lines_df.withColumn("file_path", concat(lit(f"{folder}/"), "file_path"))


def _parse_lines(lines_df: DataFrame, export: CsvExport) -> DataFrame:
    """Parse lines into typed columns and an `is_good` flag. Only invalid lines keep their raw text."""
    string_schema = ", ".join(f"`{name}` string" for name in export.columns)
    fields = from_csv("line", lit(string_schema), _QUOTE_ESCAPE_OPTIONS)
    raw_columns = {
        name: nullif(col("fields")[name], lit("")) for name in export.columns
    }
    typed_columns = {
        name: parse(raw_columns[name]) for name, parse in export.parsers.items()
    }
    is_valid = is_delimited_record("line", len(export.columns))
    for name in typed_columns:
        is_valid &= raw_columns[name].isNull() | isnotnull(name)
    return (
        lines_df.withColumn("fields", fields)
        .withColumns(raw_columns | typed_columns)
        .withColumn("is_good", is_valid)
        .withColumn("line", when(~col("is_good"), col("line")))
        .drop("fields")
    )
