"""Strict parsers for untrusted strings. Malformed input returns null instead of raising."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    to_json,
    when,
    xxhash64,
)

from footfall.functions.columns import ColumnOrName, as_column

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_TIME_FIELD = re.compile("yyyy|MM|dd|HH|mm|ss")


def parse_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, accepting only an optional sign followed by digits."""
    text = as_column(text)
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def parse_timestamp(text: ColumnOrName, layout: str) -> Column:
    """Parse a TIMESTAMP_NTZ that exactly matches a format such as 'yyyy/MM/dd HH:mm:ss.S'.

    '.S' denotes optional fractional seconds. Spark's built-ins are unsuitable: `try_to_timestamp`
    parses in the session time zone, and `to_timestamp_ntz` raises on malformed input.
    """
    pattern = re.escape(layout).replace(r"\.S", r"(?<S>(?:\.[0-9]{1,6})?)")
    pattern = _TIME_FIELD.sub(
        lambda field: f"(?<{field[0]}>{'[0-9]' * len(field[0])})", pattern
    )
    iso_template = _TIME_FIELD.sub(
        lambda field: f"${{{field[0]}}}" if field[0] in layout else "00",
        "yyyy-MM-dd HH:mm:ss",
    )
    # Input in any other format matches the catch-all alternative, leaving every group empty.
    normalized = regexp_replace(
        text,
        rf"(?s)\A(?:{pattern}|.*)\z",
        iso_template + ("${S}" if ".S" in layout else ""),
    )
    return normalized.try_cast("timestamp_ntz")


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the string is exactly one valid JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the string is
    wrapped in an array and followed by its own hash as a sentinel. The sentinel parses as the
    second element only if the string is a single complete value.
    """
    text = as_column(text)
    sentinel = xxhash64(text).cast("string")
    json_array = concat(lit("["), text, lit(","), sentinel, lit("]"))
    second_element = get(from_json(json_array, "array<string>", STRICT_JSON), 1)
    return text.rlike(r"\A\s*\{") & second_element.eqNullSafe(sentinel)


def variant_string(value: ColumnOrName) -> Column:
    """Extract a string from a variant, returning null for numbers and all other types."""
    return when(schema_of_variant(value) == "STRING", as_column(value).cast("string"))


def json_string(text: ColumnOrName, key: str) -> Column:
    """Extract the string at `key` from a JSON object; null if there is none or JSON is invalid."""
    value = from_json(text, f"`{key}` variant", STRICT_JSON)[key]
    return when(is_json_object(text), variant_string(value))


def json_object(fields: Mapping[str, ColumnOrName]) -> Column:
    """Serialize the non-null fields to a compact JSON object, preserving their order."""
    struct = F.struct(*(as_column(value).alias(name) for name, value in fields.items()))
    return to_json(struct, {"ignoreNullFields": "true"})


def is_delimited_record(
    text: ColumnOrName, field_count: int, separator: str = ","
) -> Column:
    """Check that a line has exactly `field_count` fields, unquoted or properly double-quoted."""
    escaped_sep = re.escape(separator)
    field = f'(?:(?:"[^"]*+")++|[^"{escaped_sep}]*+)'
    return as_column(text).rlike(
        rf"\A{field}(?:{escaped_sep}{field}){{{field_count - 1}}}\z"
    )
