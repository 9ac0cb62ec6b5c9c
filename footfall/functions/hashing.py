"""Deterministic hash-based values, derived from row content and stable across task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    md5,
    shiftrightunsigned,
    xxhash64,
)

from footfall.functions.columns import ColumnOrName, as_column

# The field separator and null placeholder must match those used to hash existing warehouse keys.
KEY_SEPARATOR = "-"
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"

_DOUBLE_PRECISION_BITS = 53


def surrogate_key(*fields: ColumnOrName, null_as: str = NULL_PLACEHOLDER) -> Column:
    """Generate a surrogate key as the hex MD5 digest of the fields concatenated as strings.

    Engines cast timestamps and floats to strings differently, so format those first, for example
    with `timestamp_text`. With `null_as=""`, nulls and empty strings produce the same key.
    """
    if not fields:
        raise ValueError("A surrogate key needs at least one field")
    key_parts = (
        coalesce(as_column(field).cast("string"), lit(null_as)) for field in fields
    )
    return md5(concat_ws(KEY_SEPARATOR, *key_parts))


def deterministic_rand(row_id: ColumnOrName, seed: int) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) for each id.

    Unlike `rand(seed)`, the result does not depend on row order or partitioning.
    """
    bits = shiftrightunsigned(xxhash64(lit(seed), row_id), 64 - _DOUBLE_PRECISION_BITS)
    return bits / float(2**_DOUBLE_PRECISION_BITS)
