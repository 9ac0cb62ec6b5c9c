"""Readers for the web tracker's landing files: current JSON Lines and legacy delimited formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, substring, to_date

from footfall.functions.parsing import parse_int, parse_timestamp, variant_string
from footfall.quality.schemas import detect_schema_drift
from footfall.sources.external import ExternalSource, read_external
from footfall.sources.lines import read_lines

REGIONS = ("eu", "us")

# Expected keys of a JSON event and their allowed types.
REQUIRED_KEYS = {
    "event_id": ["string"],
    "app_id": ["string"],
    "platform": ["string"],
    "etl_tstamp": ["string"],
    "domain_sessionidx": ["bigint"],
    "contexts": ["struct"],
}
OPTIONAL_KEYS = {"load_seconds": ["bigint", "double"]}

# Schema of an event's `contexts` field: an envelope around an array of self-describing contexts.
_CONTEXTS_TYPE = "struct<schema string, data array<struct<schema string, data string>>>"


def _typed_json_columns() -> dict[str, Column]:
    hour_partition = substring("file_path", len("events/") + 1, len("yyyy/MM/dd/HH"))
    # Legacy clients send only a date, while newer ones send a full timestamp.
    raw_timestamp = variant_string("etl_tstamp")
    return {
        "collector_hour": parse_timestamp(hour_partition, "yyyy/MM/dd/HH"),
        "domain_sessionidx": parse_int("domain_sessionidx"),
        "etl_tstamp": parse_timestamp(raw_timestamp, "yyyy-MM-dd HH:mm:ss"),
        "etl_date": to_date(parse_timestamp(raw_timestamp, "yyyyMMdd")),
    }


JSON_EVENTS = ExternalSource(
    name="tracker_json",
    file_format="json",
    file_pattern="*.json",
    fields="event_id string, app_id string, domain_sessionidx string, etl_tstamp variant",
    computed=_typed_json_columns,
    shown=(
        "file_path",
        "collector_hour",
        "event_id",
        "app_id",
        "domain_sessionidx",
        "etl_tstamp",
        "etl_date",
    ),
)
JSON_CONTEXTS = ExternalSource(
    name="tracker_json_contexts",
    file_format="json",
    file_pattern="*.json",
    fields=f"event_id string, contexts {_CONTEXTS_TYPE}",
)
CSV_EVENTS = ExternalSource(
    name="tracker_csv",
    file_format="csv",
    locations=REGIONS,
    file_pattern="*.csv",
    options={
        "sep": "|",
        "header": "true",
        "escape": '"',
        "timestampNTZFormat": "yyyy-MM-dd HH:mm",
    },
    fields=(
        "event_id string, app_id string, domain_sessionidx int, etl_tstamp timestamp_ntz, "
        "contexts string"
    ),
    partitions={"year": "int", "month": "int", "day": "int"},
    shown=("* EXCEPT (file_path)",),
    keeps_blank_lines=True,
)
JSON_INFERRED = ExternalSource(
    name="tracker_inferred", file_format="json", file_pattern="*.json"
)
CATALOG_TABLES = (JSON_EVENTS, CSV_EVENTS, JSON_INFERRED)


def read_csv_events(spark: SparkSession, landing: str) -> DataFrame:
    """Read delimited events from all regions. Unparseable fields become null; the row is kept."""
    return read_external(spark, landing, CSV_EVENTS)


def read_json_events(spark: SparkSession, landing: str) -> DataFrame:
    """Read JSON events with their collection hour. Values that fail to cast become null."""
    return read_external(spark, landing, JSON_EVENTS)


def check_schema_drift(spark: SparkSession, landing: str) -> DataFrame:
    """Report missing keys, unexpected keys and type mismatches for each JSON file."""
    return detect_schema_drift(
        read_lines(spark, landing, "*.json"), REQUIRED_KEYS, OPTIONAL_KEYS
    )


def read_contexts(spark: SparkSession, landing: str) -> DataFrame:
    """Explode the contexts of each JSON event into one row per context."""
    contexts_df = read_external(spark, landing, JSON_CONTEXTS).select(
        "event_id",
        "contexts.schema",
        posexplode("contexts.data").alias("index", "context"),
    )
    return contexts_df.select(
        "event_id",
        col("schema").alias("envelope_schema"),
        (col("index") + 1).alias("context_position"),
        col("context.schema").alias("context_schema"),
        col("context.data").alias("context_data"),
    )
