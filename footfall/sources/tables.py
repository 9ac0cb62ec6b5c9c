"""Schemas and readers for the raw Parquet tables. All timestamps are timezone-naive UTC."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.columns import quoted
from footfall.storage import filesystem

_SUFFIX = ".parquet"

BATCH_BYTES_SETTING = "spark.footfall.maxBatchBytes"
DEFAULT_BATCH_BYTES = 64 * 2**30

SCHEMAS = {
    "event_data": (
        "uuid string, hash_email string, distinct_id string, ts timestamp_ntz, event string, "
        "path string, session_id string, received_at timestamp_ntz"
    ),
    "model_usage": (
        "uuid string, email string, anonymous_customer_id string, ts timestamp_ntz, "
        "apiinitiated boolean, model string, completion_tokens int, prompt_token int, "
        "received_at timestamp_ntz"
    ),
    "payment_data": (
        "unique_id string, anonymous_customer_id string, webhook_type string, "
        "created_at timestamp_ntz, payment_status string, total_amount int, email string, "
        "received_at timestamp_ntz"
    ),
    "signed_up_data": (
        "unique_id string, anonymous_customer_id string, customer string, "
        "signedup_at timestamp_ntz, hash_email string"
    ),
    "web_events": (
        "user_id string, ts timestamp_ntz, event_type string, customer string, "
        "revenue_amount decimal(12,2), page_url string, product_id bigint, category string, "
        "utm_source string, latitude double, longitude double"
    ),
    "activity_log": (
        "activity_id string, anonymous_customer_id string, customer string, activity string, "
        "ts timestamp_ntz, revenue_impact decimal(12,2), link string, feature_json string, "
        "received_at timestamp_ntz"
    ),
    "payment_ledger": (
        "entry_id bigint, unique_id string, email string, created_at timestamp_ntz, "
        "payment_status string, total_amount decimal(14,4), booked_at timestamp_ntz"
    ),
    "subscriptions": (
        "period_id bigint, customer string, period_no int, plan_name string, "
        "billing_cycle string, started_on date, ended_on date, seats int, "
        "list_price decimal(12,2), discount decimal(12,2), tax decimal(12,2), "
        "charged decimal(12,2)"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory NAME.parquet in `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}{_SUFFIX}")


def stream_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Stream Parquet files recursively from the NAME subdirectory of `input_dir`."""
    reader = spark.readStream.options(recursiveFileLookup=True, **stream_options(spark))
    return reader.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}")


def stream_options(spark: SparkSession) -> dict[str, str]:
    """Return file stream options that process a backlog in micro-batches of bounded size."""
    return {
        # By default, a stream ignores new files last modified over a week before the latest file.
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": spark.conf.get(
            BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
        ),
    }


def find_tables(
    spark: SparkSession, data_dir: str, pattern: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Return Parquet tables matching a case-insensitive LIKE pattern, keyed by lowercase name."""
    entries = filesystem.list_names(spark, data_dir)
    names = (
        entry.removesuffix(_SUFFIX) for entry in entries if entry.endswith(_SUFFIX)
    )
    return {
        name.lower(): spark.read.parquet(f"{data_dir}/{name}{_SUFFIX}")
        for name in names
        if matches_like_pattern(name, pattern)
        and not matches_like_pattern(name, exclude)
    }


def find_catalog_tables(
    spark: SparkSession, database_pattern: str, table_pattern: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Return catalog tables matching both LIKE patterns, keyed by 'database.table'."""
    databases = (database.name for database in spark.catalog.listDatabases())
    return {
        f"{database}.{table.name}": spark.table(
            f"{quoted(database)}.{quoted(table.name)}"
        )
        for database in databases
        if matches_like_pattern(database, database_pattern)
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
        and matches_like_pattern(table.name, table_pattern)
        and not matches_like_pattern(table.name, exclude)
    }


def matches_like_pattern(name: str, pattern: str) -> bool:
    """Check a name against a case-insensitive LIKE pattern (% is any text, _ any character)."""
    wildcards = {"%": ".*", "_": "."}
    regex = "".join(
        wildcards.get(character, re.escape(character)) for character in pattern
    )
    return re.fullmatch(regex, name, re.IGNORECASE) is not None
