"""Helpers for column names and references."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning expressions unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Backtick-quote an identifier so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def slug(text: str) -> str:
    """Normalize arbitrary text to a lowercase, underscore-separated identifier."""
    words = re.split(r"[ -]+", text.lower())
    name = "_".join(re.sub(r"[^a-z0-9_]", "", word) for word in words)
    return f"_{name}" if name[:1].isdigit() else name


def deduplicate_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Add a numeric suffix to names that collide with `taken` or an earlier name, ignoring case."""
    used_names = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
