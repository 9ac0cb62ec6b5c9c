"""Product conversion reports: first session to sign-up to first model call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.identity import resolve_customers
from footfall.operators.temporal import TemporalJoin, multi_temporal_join, temporal_join
from footfall.plans.identity import identity_time_windows
from footfall.plans.staging import read_staged
from footfall.plans.streams import product_activities, session_starts
from footfall.plans.warehouse import open_table
from footfall.storage.scratch import materialize_if_large

# Maps each conversion activity to its source table.
MILESTONES = {"signed_up": "signed_up_data", "used_model": "model_usage"}


def signup_conversion(stream: DataFrame) -> DataFrame:
    """Join each person's first sign-up to their first subsequent model call."""
    return temporal_join(
        stream, "signed_up", "used_model", "first_after", cohort_filter="first"
    )


def session_conversion(stream: DataFrame) -> DataFrame:
    """Join each person's first session independently to their next sign-up and next model call."""
    joins = [TemporalJoin(activity, activity, "first_after") for activity in MILESTONES]
    return multi_temporal_join(stream, "started_session", joins, cohort_filter="first")


def conversion_analysis(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build and write the sign-up to first model call conversion report from raw sources."""
    windows = identity_time_windows(spark, data_dir, warehouse)
    report = signup_conversion(
        _resolve_activities(
            _get_milestone_activities(read_staged(spark, data_dir)), windows
        )
    )
    return open_table(spark, warehouse, "conversion_analysis").replace(report)


def session_conversion_analysis(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build and write the first-session conversion report from raw sources."""
    staged = read_staged(spark, data_dir)
    windows = identity_time_windows(spark, data_dir, warehouse)
    activities = session_starts(staged["event_data"]).unionByName(
        _get_milestone_activities(staged)
    )
    report = session_conversion(_resolve_activities(activities, windows))
    return open_table(spark, warehouse, "session_conversion_analysis").replace(report)


def _get_milestone_activities(staged: dict[str, DataFrame]) -> DataFrame:
    return product_activities(
        {source: staged[source] for source in MILESTONES.values()}
    )


def _resolve_activities(activities: DataFrame, windows: DataFrame) -> DataFrame:
    """Resolve each activity's customer. Skip row numbering, which the temporal join does itself."""
    return materialize_if_large(
        resolve_customers(materialize_if_large(activities), windows)
    )
