"""Helpers for extracting URL components and locating regex matches.

Tracked URLs are often malformed, so they are split as plain strings without decoding or validation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split_part,
    substr,
    substring_index,
    when,
)

from footfall.functions.columns import ColumnOrName, as_column

# Schemes stripped from a URL before it is split.
APP_SCHEMES = ("android-app://",)
WEB_SCHEMES = ("http://", "https://")

_REGEX_FLAGS = frozenset("imsux")
# Built from Unicode noncharacters, which are reserved for internal use.
_MATCH_MARKER = f"{chr(0xFDD0)}match{chr(0xFDD1)}"


def url_host(url: ColumnOrName) -> Column:
    """Extract the host and port: everything between the scheme and the first '/' or '?'."""
    stripped = _remove_substrings(url, APP_SCHEMES + WEB_SCHEMES)
    return substring_index(substring_index(stripped, "/", 1), "?", 1)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path between the first '/' and the next '?', after stripping the scheme.

    If neither delimiter is present, the entire remaining string is returned.
    """
    stripped = _remove_substrings(url, WEB_SCHEMES)
    return when(
        stripped.rlike("[/?]"), regexp_extract(stripped, "/([^?]*)", 1)
    ).otherwise(stripped)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the value between the first 'name=' and the next '&'; null if missing or empty."""
    remainder = split_part(url, lit(f"{name}="), lit(2))
    return nullif(substring_index(remainder, "&", 1), lit(""))


def add_regex_flags(pattern: str, flags: str) -> str:
    """Prefix a Java regex with inline flags, such as 'i' for ASCII case-insensitive matching."""
    if not _REGEX_FLAGS.issuperset(flags):
        raise ValueError(
            f"Unknown flags {flags!r}; choose from {''.join(sorted(_REGEX_FLAGS))}"
        )
    return f"(?{flags}){pattern}" if flags else pattern


def match_position(
    text: ColumnOrName,
    pattern: str,
    *,
    start: int = 1,
    occurrence: int = 1,
    flags: str = "",
) -> Column:
    """Return the 1-based code point position of the n-th match at or after `start`, or 0 if none.

    Spark's `regexp_instr` finds only the first match and counts an emoji as two characters, so this
    inserts a marker before each match and measures the prefix before the n-th marker instead.
    """
    if start < 1 or occurrence < 1:
        raise ValueError("start and occurrence count from 1")
    search_text = substr(text, lit(start))
    marked = regexp_replace(
        search_text, add_regex_flags(pattern, flags), f"{_MATCH_MARKER}$0"
    )
    prefix = substring_index(marked, _MATCH_MARKER, occurrence)
    n_marker_chars = (occurrence - 1) * len(_MATCH_MARKER)
    return when(prefix == marked, 0).otherwise(
        length(prefix) + (start - n_marker_chars)
    )


def _remove_substrings(text: ColumnOrName, substrings: Sequence[str]) -> Column:
    result = as_column(text)
    for substring in substrings:
        result = replace(result, lit(substring))
    return result
