"""Duplicate detection for large tables whose keys are mostly unique.

Only a short hash of each key is shuffled. Rows with a duplicate hash are then compared by their
full keys, so hash collisions add work but never change the result. The input is read more than
once and must be deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StringType

from footfall.functions.columns import ColumnOrName, quoted
from footfall.operators.bloom import BloomFilter
from footfall.operators.relations import deduplicate
from footfall.storage.scratch import is_small, materialize

# With this many bits, about 1% of ten billion distinct keys collide with another key.
_HASH_BITS = 40


def find_duplicate_candidates(
    df: DataFrame, key: Sequence[str], *, expect_none: bool = False
) -> DataFrame:
    """Return all rows with a duplicate key, plus possible false positives. Null keys compare equal.

    Args:
        expect_none: Shuffle full hashes, which are unlikely to collide below billions of keys. If
            there are no duplicate hashes, adaptive query execution skips the second scan.
    """
    if not _should_hash_key(df, key):
        return df
    key_hash = _full_hash(key) if expect_none else _truncated_hash(key)
    return _build_duplicate_hash_filter(df, key_hash).admitted(df, key_hash)


def drop_sparse_duplicates(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the same result as `deduplicate`, shuffling only the candidate duplicate rows."""
    if not _should_hash_key(df, key):
        return deduplicate(df, key, order)
    key_hash = _truncated_hash(key)
    candidate_df, unique_df = _build_duplicate_hash_filter(df, key_hash).split(
        df, key_hash
    )
    return unique_df.unionByName(
        materialize(deduplicate(candidate_df, key, order), dense=True)
    )


def _should_hash_key(df: DataFrame, key: Sequence[str]) -> bool:
    """Return whether the input is large and its key consists only of plain string columns.

    Numeric keys are already as small as their hashes, and strings that are equal under a collation
    may hash differently.
    """
    string_columns = {
        field.name for field in df.schema if field.dataType == StringType()
    }
    return bool(key) and string_columns.issuperset(key) and not is_small(df)


def _full_hash(key: Sequence[str]) -> Column:
    return xxhash64(*map(quoted, key))


def _truncated_hash(key: Sequence[str]) -> Column:
    return _full_hash(key).bitwiseAND(2**_HASH_BITS - 1)


def _build_duplicate_hash_filter(df: DataFrame, key_hash: Column) -> BloomFilter:
    counts = df.groupBy(key_hash.alias("hash")).count()
    return BloomFilter.of(counts.where(col("count") > 1), col("hash"))
