"""Common operations on the raw source tables: deduplication, unions, cleaning and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from footfall.functions.hashing import surrogate_key, deterministic_rand
from footfall.functions.periods import timestamp_text
from footfall.operators.relations import (
    deduplicate,
    empty_text_to_null,
    select_all,
    union_tables,
)
from footfall.operators.reshape import group_by_first_columns
from footfall.sources.tables import find_tables, read_table


def deduplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery of each payment webhook."""
    deliveries = read_table(spark, data_dir, "payment_data")
    return deduplicate(deliveries, ["unique_id"], [desc("received_at")])


def union_tables_by_pattern(
    spark: SparkSession, data_dir: str, pattern: str = "%DATA", exclude: str = ""
) -> DataFrame:
    """Union the tables whose names match `pattern` by column name, allowing different schemas."""
    return union_tables(
        find_tables(spark, data_dir, pattern, exclude),
        exclude=["received_at"],
        column_types={"total_amount": "decimal(12,2)"},
    )


def clean_and_prefix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare shop hits for sharing: null out empty strings, drop coordinates, prefix columns."""
    hits = empty_text_to_null(read_table(spark, data_dir, "web_events"))
    return select_all(hits, exclude=["LATITUDE", "Longitude"], prefix="web_")


def keyed_web_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a surrogate key to shop hits, which have no ID, and count the hits per key."""
    hits = read_table(spark, data_dir, "web_events").select(
        "user_id", "ts", "event_type"
    )
    hit_counts = group_by_first_columns(hits, 3).agg(count("*").alias("hit_count"))
    hit_key = surrogate_key("user_id", timestamp_text("ts"), "event_type")
    return hit_counts.select(hit_key.alias("hit_key"), "*")


def random_activity_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Sample the activity log uniformly for spot checks. Deterministic for a given seed."""
    activity_log = read_table(spark, data_dir, "activity_log").select(
        "activity_id", "activity", "ts"
    )
    return activity_log.withColumn(
        "draw", deterministic_rand("activity_id", seed)
    ).where(col("draw") < fraction)
