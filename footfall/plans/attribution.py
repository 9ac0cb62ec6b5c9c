"""Attribute the shop's purchases to marketing channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, stack, when

from footfall.functions.numbers import sum_money
from footfall.functions.parsing import json_string
from footfall.operators import markov, ordered
from footfall.operators.streams import (
    JOIN_KEY,
    TIME_ORDER,
    filter_activities,
    person_key,
)
from footfall.plans.warehouse import open_table
from footfall.sources.tables import read_table

UNKNOWN_CHANNEL = "unknown"
NO_CHANNEL = "direct"


def attribution_analysis(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write purchase count and revenue per channel for first-touch and last-touch attribution."""
    measures = {
        "first_click": ordered.group_first("channel"),
        "last_touch": ordered.previous("channel"),
    }
    # A click with the same timestamp as a purchase is not a touchpoint, so sort the purchase first.
    order = ["ts", "is_click", "activity_id"]
    windowed_df = ordered.with_window_measures(
        _read_touchpoints(spark, data_dir), [JOIN_KEY], order, measures
    )
    attributed_df = (
        windowed_df.where(~col("is_click"))
        .withColumn("first_touch", when(isnotnull("last_touch"), col("first_click")))
        .unpivot(
            "revenue_impact",
            ["first_touch", "last_touch"],
            "attribution_model",
            "credited",
        )
    )
    channel = coalesce("credited", lit(NO_CHANNEL)).alias("channel")
    report_df = attributed_df.groupBy("attribution_model", channel).agg(
        count("*").alias("purchase_count"), sum_money("revenue_impact").alias("revenue")
    )
    return open_table(spark, warehouse, "attribution_analysis").replace(report_df)


def attribution_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's Markov removal effect: the drop in conversion probability without it.

    A journey is a person's sequence of clicks, ending in a purchase (a conversion) or at their last
    click.
    """
    state = coalesce(markov.channel_state("channel"), lit(markov.WON))
    events_df = (
        _read_touchpoints(spark, data_dir)
        .where(isnotnull(JOIN_KEY))
        .withColumn("state", state)
    )
    measures = {
        "came_from": ordered.previous("state"),
        "went_to": ordered.following("state"),
    }
    clicks_df = ordered.with_window_measures(
        events_df, [JOIN_KEY], TIME_ORDER, measures
    ).where("is_click")
    is_journey_start = coalesce("came_from", lit(markov.WON)) == markov.WON
    start_transition = (when(is_journey_start, markov.START), col("state"))
    next_transition = (col("state"), coalesce("went_to", lit(markov.LOST)))
    transitions_df = clicks_df.select(
        stack(lit(2), *start_transition, *next_transition).alias("source", "target")
    )
    return markov.compute_removal_effects(transitions_df.where(isnotnull("source")))


def _read_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read campaign clicks that have a person key, with their channel, and all purchases."""
    log_df = read_table(spark, data_dir, "activity_log")
    log_df = filter_activities(log_df, "clicked_campaign", "made_purchase")
    is_click = col("activity") == "clicked_campaign"
    channel = coalesce(json_string("feature_json", "utm_source"), lit(UNKNOWN_CHANNEL))
    return log_df.where(person_key().isNotNull() | ~is_click).select(
        person_key().alias(JOIN_KEY),
        *TIME_ORDER,
        is_click.alias("is_click"),
        when(is_click, channel).alias("channel"),
        "revenue_impact",
    )
