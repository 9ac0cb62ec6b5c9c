"""Compact binary encoding of IDs to reduce shuffle size.

UUIDs and digests use two hexadecimal digits per byte, which Spark's default shuffle codec cannot
compress. Packing halves their size and adds one byte to any other string. The encoding is lossless
and preserves equality, but not sort order.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

from footfall.functions.columns import quoted
from footfall.storage.scratch import is_small

_TEXT, _UUID, _DIGEST = "X'00'", "X'01'", "X'02'"
# The 1-based start position and byte length of each UUID group in the packed value.
_UUID_GROUPS = ((2, 4), (6, 2), (8, 2), (10, 2), (12, 6))


def get_packable_columns(df: DataFrame, id_columns: Collection[str]) -> list[str]:
    """Return the ID columns of plain string type, or an empty list if the DataFrame is small."""
    string_columns = [
        f.name for f in df.schema if f.name in id_columns and f.dataType == StringType()
    ]
    return string_columns if string_columns and not is_small(df) else []


def pack_ids(df: DataFrame, id_columns: Collection[str]) -> DataFrame:
    """Replace the given string columns with their packed binary encoding."""
    return _transform_id_columns(df, id_columns, _pack_id)


def unpack_ids(df: DataFrame, id_columns: Collection[str]) -> DataFrame:
    """Decode columns packed by `pack_ids` back to strings."""
    return _transform_id_columns(df, id_columns, _unpack_id)


def _transform_id_columns(
    df: DataFrame, id_columns: Collection[str], transform: Callable[[str], Column]
) -> DataFrame:
    return (
        df.withColumns({name: transform(quoted(name)) for name in id_columns})
        if id_columns
        else df
    )


def _pack_id(text: str) -> Column:
    uuid_pattern = "-".join(f"[0-9a-f]{{{2 * size}}}" for _, size in _UUID_GROUPS)
    return expr(rf"""
        CASE
            WHEN octet_length({text}) = 36 AND {text} RLIKE r'\A{uuid_pattern}\z'
                THEN {_UUID} || unhex(replace({text}, '-'))
            WHEN octet_length({text}) % 2 = 0 AND {text} RLIKE r'\A[0-9a-f]++\z'
                THEN {_DIGEST} || unhex({text})
            ELSE {_TEXT} || CAST({text} AS binary)
        END
    """)


def _unpack_id(packed: str) -> Column:
    groups = ", ".join(
        f"hex(substr({packed}, {start}, {size}))" for start, size in _UUID_GROUPS
    )
    return expr(f"""
        CASE substr({packed}, 1, 1)
            WHEN {_UUID} THEN lower(concat_ws('-', {groups}))
            WHEN {_DIGEST} THEN lower(hex(substr({packed}, 2)))
            ELSE CAST(substr({packed}, 2) AS string)
        END
    """)
