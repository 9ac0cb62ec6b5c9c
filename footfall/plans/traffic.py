"""Web traffic analysis: page views, URL parsing and device locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from footfall.functions.numbers import KM_PER_MILE, haversine_distance
from footfall.functions.text import match_position, url_host, url_parameter, url_path
from footfall.operators import ordered
from footfall.operators.reshape import pivot_counts, top_values, value_counts
from footfall.sources.tables import read_table

CAMPAIGN_PARAMETERS = ("utm_source", "utm_medium", "utm_campaign")


def top_column_values(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the most viewed paths on the product's website."""
    events = read_table(spark, data_dir, "event_data")
    return top_values(events, "path", count, condition=col("event") == "$pageview")


def pivot_discovered_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot event counts per device, with one column for each event name in the data.

    Names that differ only in case or punctuation get numbered columns, the most frequent first.
    """
    events = read_table(spark, data_dir, "event_data")
    return pivot_counts(events, "distinct_id", "event", prefix="event_")


def url_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count, host, path and UTM parameters of each shop URL."""
    hits = read_table(spark, data_dir, "web_events")
    return value_counts(hits, "page_url", condition=isnotnull("page_url")).select(
        "page_url",
        col("row_count").alias("hit_count"),
        url_host("page_url").alias("url_host"),
        url_path("page_url").alias("url_path"),
        *(url_parameter("page_url", name).alias(name) for name in CAMPAIGN_PARAMETERS),
    )


def regex_match_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the start positions of each URL's first two numbers, path and first UTM parameter."""
    urls = read_table(spark, data_dir, "web_events").select("page_url").distinct()
    return urls.where(isnotnull("page_url")).withColumns(
        {
            "first_number_at": match_position("page_url", "[0-9]+"),
            "second_number_at": match_position("page_url", "[0-9]+", occurrence=2),
            "slash_at": match_position("page_url", "/", start=len("https://") + 1),
            "utm_at": match_position("page_url", "utm_[a-z]+=", flags="i"),
        }
    )


def device_travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the distances between each device's consecutive locations to spot sharing or spoofing."""
    location_columns = ("ts", "latitude", "longitude")
    has_valid_coordinates = col("latitude").between(-90, 90) & col("longitude").between(
        -180, 180
    )
    hits = read_table(spark, data_dir, "web_events").where(
        isnotnull("user_id") & has_valid_coordinates
    )
    lag_measures = {"origin": ordered.previous(struct(*location_columns))}
    lagged_hits = ordered.with_window_measures(
        hits.select("user_id", *location_columns),
        ["user_id"],
        location_columns,
        lag_measures,
    )
    # Duplicate location records are adjacent after sorting, so dropping them here avoids a shuffle.
    hops = lagged_hits.where(col("origin") != struct(*location_columns))
    miles = haversine_distance(
        "origin.latitude", "origin.longitude", "latitude", "longitude"
    )
    return hops.groupBy("user_id").agg(
        F.count("*").alias("hop_count"),
        F.sum(miles).alias("total_miles"),
        (F.sum(miles) * KM_PER_MILE).alias("total_km"),
        (F.max(miles) * KM_PER_MILE).alias("longest_hop_km"),
    )
