"""Hosted model usage metrics: calls by customer and model, and prompt size distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_estimate,
    isnotnull,
    lit,
    ln,
    percentile_approx,
    posexplode,
    to_date,
    width_bucket,
)

from footfall.functions.numbers import or_zero
from footfall.functions.sketches import distinct_sketch
from footfall.operators.quantiles import with_group_quantiles
from footfall.operators.reshape import pivot_columns, unpivot, value_counts
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize_if_large

REPORTED_MODELS = ("varo-mini", "varo-pro", "kelm-7", "osk'a-beta")
HISTOGRAM_TOP = 4000
HISTOGRAM_BUCKETS = 20
PROFILE_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def pivot_tokens_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's calls, prompt tokens and active days, pivoted by model."""
    daily_usage_df = (
        read_table(spark, data_dir, "model_usage")
        .groupBy("email", "model", to_date("ts").alias("day"))
        .agg(count("*").alias("calls"), or_zero(F.sum("prompt_token")).alias("tokens"))
        .withColumn("days", isnotnull("day").cast("int"))
    )
    pivot_exprs = (
        expr
        for metric in ("calls", "tokens", "days")
        for expr in pivot_columns(
            "model", REPORTED_MODELS, then=col(metric), prefix=f"{metric}_"
        )
    )
    return daily_usage_df.groupBy("email").agg(*pivot_exprs)


def unpivot_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the attributes of each model call into name-value rows."""
    return unpivot(
        read_table(spark, data_dir, "model_usage"),
        keep=["uuid", "ts"],
        remove=["email", "anonymous_customer_id", "received_at"],
    )


def token_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-width histogram of prompt sizes for each model.

    Empty, underflow and overflow buckets are included.
    """
    calls_df = read_table(spark, data_dir, "model_usage").where(
        isnotnull("prompt_token")
    )
    bucket = width_bucket("prompt_token", lit(0), lit(HISTOGRAM_TOP), HISTOGRAM_BUCKETS)
    bucket_counts = pivot_columns(
        "bucket", range(HISTOGRAM_BUCKETS + 2), then=col("row_count")
    )
    return (
        value_counts(calls_df, "model", bucket.alias("bucket"))
        .groupBy("model")
        .agg(array(*bucket_counts).alias("counts"), F.sum("row_count").alias("total"))
        .select("model", "total", posexplode("counts").alias("bucket", "call_count"))
        .withColumn("share", col("call_count") / col("total"))
        .drop("total")
    )


def token_percentiles_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's prompt size with the exact median and 95th percentile for its model."""
    usage_df = read_table(spark, data_dir, "model_usage")
    calls_df = materialize_if_large(
        usage_df.select("uuid", "model", "prompt_token").distinct()
    )
    probabilities = {"model_median": 0.5, "model_p95": 0.95}
    enriched_df = with_group_quantiles(
        calls_df, "prompt_token", probabilities, group_by=["model"]
    )
    return enriched_df.withColumn("log_prompt", ln("prompt_token"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile calls by model in one pass, with approximate customer counts and prompt quantiles."""
    probabilities = list(PROFILE_QUANTILES.values())
    quantiles = percentile_approx("prompt_token", probabilities, _QUANTILE_ACCURACY)
    return (
        read_table(spark, data_dir, "model_usage")
        .groupBy("model")
        .agg(
            count("*").alias("row_count"),
            count("prompt_token").alias("token_count"),
            hll_sketch_estimate(distinct_sketch("email")).alias("customer_estimate"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PROFILE_QUANTILES)
            ),
        )
    )
