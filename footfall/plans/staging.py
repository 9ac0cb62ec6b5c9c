"""Staging layer that maps the raw product sources to the standard activity schema.

Staging only renames columns and labels activities; it never drops rows. It supports both batch and
streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from footfall.operators.relations import union_with_labels
from footfall.quality import suite
from footfall.quality.keys import find_duplicate_keys
from footfall.quality.rules import find_failing_rows
from footfall.sources.tables import read_table

FEATURE_PREFIX = "feature_"

_PROJECTIONS = {
    "event_data": (
        "uuid AS activity_id",
        "hash_email AS customer",
        "distinct_id AS anonymous_customer_id",
        "decode(event, '$pageview', 'viewed_page', '$identify', 'identify') AS activity",
        "ts",
        "path AS feature_path",
        "session_id AS feature_session_id",
        "received_at",
    ),
    "model_usage": (
        "uuid AS activity_id",
        "email AS customer",
        "anonymous_customer_id",
        "'used_model' AS activity",
        "ts",
        "if(apiinitiated, 'API', 'UI') AS feature_source",
        "model AS feature_model",
        "completion_tokens AS feature_completion_tokens",
        "prompt_token AS feature_prompt_tokens",
        "received_at",
    ),
    "payment_data": (
        "unique_id AS activity_id",
        "email AS customer",
        "anonymous_customer_id",
        "'purchased_credits' AS activity",
        "created_at AS ts",
        "webhook_type AS feature_webhook_type",
        "payment_status AS feature_payment_status",
        "total_amount AS feature_total_amount",
        "email AS feature_email",
        "received_at",
    ),
    # The sign-up form's device ID is almost always blank, so it is ignored as unreliable.
    "signed_up_data": (
        "unique_id AS activity_id",
        "customer",
        "CAST(NULL AS string) AS anonymous_customer_id",
        "'signed_up' AS activity",
        "signedup_at AS ts",
        "hash_email AS feature_email",
    ),
}
SOURCES = tuple(_PROJECTIONS)


def stage_source(raw_df: DataFrame, source: str) -> DataFrame:
    """Project one of `SOURCES` onto the standard columns and its source-specific features."""
    return raw_df.selectExpr(*_PROJECTIONS[source])


def read_staged(
    spark: SparkSession, data_dir: str, *sources: str
) -> dict[str, DataFrame]:
    """Read and stage the given sources, defaulting to all of `SOURCES`."""
    return {
        name: stage_source(read_table(spark, data_dir, name), name)
        for name in sources or SOURCES
    }


def register_views(staged: Mapping[str, DataFrame]) -> list[str]:
    """Register each staged source as the temp view `stg_<source>` and return the view names."""
    views = {f"stg_{source}": df for source, df in staged.items()}
    for view_name, df in views.items():
        df.createOrReplaceTempView(view_name)
    return list(views)


def build_staging_checks(
    staged: Mapping[str, DataFrame],
) -> Iterator[suite.CheckResult]:
    """Yield uniqueness and not-null checks for the staged sources, each with its failing rows."""
    for source, df in staged.items():
        yield suite.CheckResult(
            source, "activity_id", "unique", find_duplicate_keys(df, "activity_id")
        )
        allows_anonymous = source == "event_data"
        for column in ["activity_id", "ts"] + (
            [] if allows_anonymous else ["customer"]
        ):
            yield suite.CheckResult(
                source, column, "not_null", find_failing_rows(df, isnotnull(column))
            )


def staging_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staged sources as temp views and return their union."""
    staged = read_staged(spark, data_dir)
    register_views(staged)
    return union_with_labels("source", staged).drop("received_at")


def staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the results of all uniqueness and not-null checks on the staged sources.

    Each check's failing rows are registered as the temp view `<test>_stg_<source>_<column>`.
    """
    checks = list(build_staging_checks(read_staged(spark, data_dir)))
    for check in checks:
        view_name = f"{check.test_name}_stg_{check.source}_{check.column_name}"
        check.failing.createOrReplaceTempView(view_name)
    return suite.build_report(checks)
