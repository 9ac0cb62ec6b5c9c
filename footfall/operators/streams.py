"""Standard activity stream schema and helpers. Each row is one activity performed by a person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when, xxhash64

from footfall.operators import ordered
from footfall.operators.bloom import BloomFilter
from footfall.storage.scratch import is_small, materialize

JOIN_KEY = "join_key"
OCCURRENCE_COLUMN = "activity_occurrence"
REPEATED_AT_COLUMN = "activity_repeated_at"
REVENUE_TYPE = "decimal(12,2)"

ACTIVITY_COLUMNS = (
    "activity_id",
    "anonymous_customer_id",
    "customer",
    "activity",
    "ts",
    "revenue_impact",
    "link",
    "feature_json",
)
STREAM_COLUMNS = (*ACTIVITY_COLUMNS, OCCURRENCE_COLUMN, REPEATED_AT_COLUMN)
ID_COLUMNS = ("activity_id", "anonymous_customer_id", "customer", JOIN_KEY)
PERSON_ACTIVITY_KEY = (JOIN_KEY, "activity")
TIME_ORDER = ("ts", "activity_id")


def person_key() -> Column:
    """Return the customer ID, falling back to the anonymous device ID."""
    return coalesce("customer", "anonymous_customer_id")


def with_join_key(df: DataFrame) -> DataFrame:
    """Add the person key as the `join_key` column."""
    return df.withColumn(JOIN_KEY, person_key())


def filter_activities(stream_df: DataFrame, *activities: str) -> DataFrame:
    """Filter the stream to the given activities."""
    return stream_df.where(col("activity").isin(*activities))


def activity_timestamp(activity: str) -> Column:
    """Return `ts` for rows of the given activity and null otherwise, for use in aggregates."""
    return when(col("activity") == activity, col("ts"))


def number_occurrences(
    df: DataFrame,
    partition_by: Sequence[str] = PERSON_ACTIVITY_KEY,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Add `activity_occurrence`, counted from 1, and `activity_repeated_at`, the next row's time.

    Args:
        by: Whose rows are counted together; nulls form one group.
        order: `ts`, followed by the columns that break its ties.
    """
    measures = {
        OCCURRENCE_COLUMN: ordered.row_number(),
        REPEATED_AT_COLUMN: ordered.following("ts"),
    }
    numbered_df = ordered.with_window_measures(
        df, partition_by, order, measures, ids=ID_COLUMNS
    )
    return numbered_df.withColumn(OCCURRENCE_COLUMN, col(OCCURRENCE_COLUMN).cast("int"))


def prune_to_first_occurrences(
    stream_df: DataFrame, start_activity: str, *targets: str
) -> DataFrame:
    """Keep at least each person's first `start_activity` and the first row of each target after it.

    If a target first occurs after the start activity, its later occurrences are dropped without a
    shuffle. The stream must contain all of each person's rows for these activities, numbered per
    person. A large stream is read twice and the retained rows are materialized, because a temporal
    join scans its input several times.
    """
    df = filter_activities(stream_df, start_activity, *targets)
    if is_small(df):
        return df
    is_first = col(OCCURRENCE_COLUMN) == 1
    person_hash = xxhash64(person_key())
    is_target = col("activity").isin(*targets)
    first_df = materialize(df.where(is_first), dense=True)
    # Hash collisions group people together, which can only retain extra rows.
    has_early_target = F.min(when(is_target, col("ts"))) <= F.max(
        activity_timestamp(start_activity)
    )
    people_df = first_df.groupBy(person_hash.alias("hash")).agg(
        has_early_target.alias("early")
    )
    early_target_filter = BloomFilter.of(people_df.where("early"), col("hash"))
    later_df = early_target_filter.admitted(
        df.where(is_target & ~is_first), person_hash
    )
    return first_df.unionByName(materialize(later_df, dense=True))
