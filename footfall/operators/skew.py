"""Detect skewed groups and split them across multiple tasks.

A device with a masked ID or a test customer can account for a third of a table. Hot groups and
their slice boundaries are estimated from small samples. Sampling only affects where rows are
processed, never the results.
"""

from __future__ import annotations

import bisect
import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    floor,
    from_json,
    get,
    isnotnull,
    left,
    lit,
    rand,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from footfall.functions.columns import ColumnOrName
from footfall.operators.bloom import BloomFilter
from footfall.operators.relations import join_null_safe
from footfall.storage.scratch import is_small, is_file_backed, materialize

SLICE_COLUMN = "_slice"
# Flags the rows of a precomputed sample; see `with_sample_flag`.
SAMPLED_COLUMN = "_sampled"
MAX_GROUP_ROWS_SETTING = "spark.footfall.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 2_000_000
# Caps the number of hot groups and slice boundaries, and so the size of broadcasts built from them.
MAX_SLICES = 65_536

_SKEW_THRESHOLD_ROWS = 20_000
_SAMPLES_PER_HOT_GROUP = 32
_SLICES_PER_HOT_GROUP = 8
_SAMPLES_PER_SLICE = 16
# Maximum total length of the string values across all slice boundaries.
_CUT_CHARACTERS = 2**24
_JSON_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class HotGroups:
    """Skewed groups that need to be split. Falsy if there are none.

    Attributes:
        keys: Grouping columns.
        hashes: Key hashes of the hot groups.
        slice_rows: Target number of rows per slice.
        rows: Estimated total row count of the hot groups.
    """

    keys: Sequence[str]
    hashes: Sequence[int] = ()
    slice_rows: int = 0
    rows: float = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def include(self, keys: Sequence[ColumnOrName] | None = None) -> Column:
        """Return a predicate that is true for rows in a hot group."""
        return _group_hash(self.keys if keys is None else keys).isin(*self.hashes)


@dataclass(frozen=True)
class SlicedRows:
    """Rows whose `SLICE_COLUMN` increases in sort order within a hot group and is 0 elsewhere.

    Attributes:
        cut_groups: Group hash of each slice boundary, in boundary order.
    """

    rows: DataFrame
    hot: HotGroups
    cut_groups: Sequence[int]

    def with_slice_range(self, groups_df: DataFrame) -> DataFrame:
        """Add the group's `_first_slice` and `_last_slice` to each row with a hot key."""
        ranges = {
            "_group": self.hot.hashes,
            "_first_slice": [
                bisect.bisect_left(self.cut_groups, h) for h in self.hot.hashes
            ],
            "_last_slice": [
                bisect.bisect_right(self.cut_groups, h) for h in self.hot.hashes
            ],
        }
        ranges_df = broadcast(groups_df.sparkSession.createDataFrame(pa.table(ranges)))
        return groups_df.join(
            ranges_df, _group_hash(self.hot.keys) == col("_group")
        ).drop("_group")


def get_max_group_rows(df: DataFrame) -> int:
    """Return the maximum number of rows from one group that a task should process."""
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )


def with_sample_flag(df: DataFrame) -> DataFrame:
    """Flag a sample in `SAMPLED_COLUMN`, used to find hot groups and slice boundaries for any keys.

    If the data is stored partitioned by this flag, reading the sample skips the remaining rows.
    """
    return df.withColumn(SAMPLED_COLUMN, rand(0) < _sample_fraction(df))


def with_materialized_sample(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Flag a sample like `with_sample_flag`, materializing only the sampled rows.

    Intended for input that is cheap to re-read. Rows are sampled by a hash of `key`, which should
    be unique per row, so every scan excludes the same rows.
    """
    sample_hash = shiftrightunsigned(xxhash64(*key, lit(SAMPLED_COLUMN)), 32)
    is_sampled = sample_hash < _sample_fraction(df) * 2**32
    sample_df = materialize(df.where(is_sampled)).withColumn(SAMPLED_COLUMN, lit(True))
    return (
        df.where(~is_sampled)
        .withColumn(SAMPLED_COLUMN, lit(False))
        .unionByName(sample_df)
    )


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotGroups:
    """Find groups that exceed one core's share of the rows or the per-task row limit.

    Scans the key columns once, unless the input is small or has a precomputed sample. With no
    keys, the whole table is a single group, which is always hot.
    """
    if keys and is_small(df):
        return HotGroups(keys)
    max_group_rows = get_max_group_rows(df)
    min_threshold = min(_SKEW_THRESHOLD_ROWS, max_group_rows) if keys else 0
    total_rows, group_sizes = _estimate_group_sizes(df, keys, min_threshold)
    rows_per_core = total_rows / max(df.sparkSession.sparkContext.defaultParallelism, 2)
    threshold = max(
        min(rows_per_core, max_group_rows), min_threshold, total_rows / MAX_SLICES
    )
    slice_rows = math.ceil(
        max(threshold / _SLICES_PER_HOT_GROUP, total_rows / MAX_SLICES)
    )
    hot_sizes = {group: size for group, size in group_sizes.items() if size > threshold}
    return HotGroups(keys, list(hot_sizes), slice_rows, sum(hot_sizes.values()))


def slice_hot_groups(df: DataFrame, hot: HotGroups, order: Sequence[str]) -> SlicedRows:
    """Split each hot group, sorted by `order`, into slices of about `hot.slice_rows` rows."""
    order_columns = (
        col(name).alias(f"order_{index}") for index, name in enumerate(order)
    )
    sort_key = when(
        hot.include(), struct(_group_hash(hot.keys).alias("group"), *order_columns)
    )
    # Parsed boundaries have nullable fields; matching their type now avoids a cast per comparison.
    sort_key_type = df.select(sort_key).schema[0].dataType.toNullable()
    keyed_df = df.withColumn("_place", sort_key.cast(sort_key_type))
    boundary_rows = _compute_slice_boundaries(keyed_df, hot)
    boundaries = [row.place for row in boundary_rows]
    sliced_df = _with_boundary_count(keyed_df, SLICE_COLUMN, boundaries, operator.lt)
    if len(set(boundaries)) < len(boundaries):
        # Duplicate boundaries mean that tied rows span more than one slice. Ties cannot be ordered,
        # so assign them at random and materialize to keep the assignment stable in later passes.
        bounded_df = _with_boundary_count(
            sliced_df, "_last_slice", boundaries, operator.le
        )
        offset = floor(rand() * (col("_last_slice") - col(SLICE_COLUMN) + 1))
        salted_df = bounded_df.withColumn(SLICE_COLUMN, col(SLICE_COLUMN) + offset)
        sliced_df = materialize(salted_df.drop("_place", "_last_slice"))
    return SlicedRows(
        sliced_df.drop("_place"), hot, [row.group for row in boundary_rows]
    )


def transform_with_skew_isolation(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, HotGroups], DataFrame],
) -> DataFrame:
    """Apply a multi-step ordered transformation separately to hot and non-hot groups.

    Non-hot groups keep the same partitioning across all steps. Only the rows of hot groups, which
    are materialized first, are sliced and shuffled again at each step.
    """
    hot = find_hot_groups(df, keys)
    if not hot:
        return transform(df, hot)
    non_hot_df = transform(df.where(~hot.include()), HotGroups(keys))
    return non_hot_df.unionByName(transform(materialize(df.where(hot.include())), hot))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: HotGroups | None = None,
) -> DataFrame:
    """Join `df`, which may be skewed, to a `lookup_df` with at most one row per key.

    Adaptive query execution (AQE) does not split a skewed join when one side was just aggregated by
    the join key, as is typical for a lookup. So unless the whole lookup is small enough to
    broadcast, rows with hot keys are broadcast-joined to their few lookup rows and only the
    remaining rows are shuffled. The join is null-safe.

    Args:
        how: 'inner', 'left', 'left_semi' or 'left_anti'.
        hot: Hot groups of `df`, if already computed.
    """
    if is_small(lookup_df):
        # Only a file-backed lookup has a known size; AQE measures any other at runtime.
        return join_null_safe(
            df,
            broadcast(lookup_df) if is_file_backed(lookup_df) else lookup_df,
            keys,
            how,
        )
    hot = find_hot_groups(df, keys) if hot is None else hot
    if not hot:
        return join_null_safe(df, lookup_df, keys, how)
    cast_keys = [col(key).try_cast(df.schema[key].dataType) for key in keys]
    hot_lookup_df = broadcast(lookup_df.where(hot.include(cast_keys)))
    hot_joined_df = join_null_safe(df.where(hot.include()), hot_lookup_df, keys, how)
    return hot_joined_df.unionByName(
        join_null_safe(df.where(~hot.include()), lookup_df, keys, how)
    )


def prefiltered_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner `lookup_join` optimized for inputs where most rows have no match.

    If the lookup is too large to broadcast, a fixed-size blocked Bloom filter of its keys drops
    most unmatched rows before the shuffle. The join keys must have the same types on both sides.
    """
    if not is_small(lookup_df):
        key_hash = _group_hash(keys)
        df = BloomFilter.of(lookup_df, key_hash).admitted(df, key_hash)
    return lookup_join(df, lookup_df, keys, "inner")


def _group_hash(keys: Sequence[ColumnOrName]) -> Column:
    return xxhash64(*keys) if keys else lit(0)


def _sample_fraction(df: DataFrame) -> float:
    return min(
        _SAMPLES_PER_HOT_GROUP / min(_SKEW_THRESHOLD_ROWS, get_max_group_rows(df)), 1.0
    )


def _get_sample(df: DataFrame, fraction: float) -> tuple[DataFrame, float]:
    """Return a sample and its actual fraction, which is capped by any precomputed sample."""
    if SAMPLED_COLUMN not in df.columns:
        return df.sample(fraction, seed=0), fraction
    max_fraction = _sample_fraction(df)
    return df.where(SAMPLED_COLUMN).sample(
        min(fraction / max_fraction, 1.0), seed=1
    ), min(fraction, max_fraction)


def _estimate_group_sizes(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> tuple[float, dict[int, float]]:
    """Estimate the row count and the sizes, by key hash, of the largest groups over `threshold`."""
    if not keys:
        total_rows = df.count()
        return total_rows, {0: total_rows}
    sample_df, fraction = _get_sample(df, _sample_fraction(df))
    groups_df = sample_df.select(_group_hash(keys).alias("group"))
    # The rollup adds the grand total as a row with a null group.
    counts_df = groups_df.rollup("group").agg((count("*") / fraction).alias("size"))
    largest = (
        counts_df.where(col("size") > threshold)
        .orderBy(desc("size"))
        .take(MAX_SLICES + 1)
    )
    group_sizes = dict(largest)
    return group_sizes.pop(None, 0), group_sizes


def _compute_slice_boundaries(keyed_df: DataFrame, hot: HotGroups) -> list[Row]:
    """Return the sorted slice boundaries as rows of `group` hash and JSON sort key (`place`)."""
    target_fraction = min(_SAMPLES_PER_SLICE / hot.slice_rows, 1.0)
    sample_df, fraction = _get_sample(
        keyed_df.where(isnotnull("_place")), target_fraction
    )
    stride = max(round(fraction * hot.slice_rows), 1)
    max_boundaries = 2 * math.ceil(hot.rows * fraction / stride) + _SLICES_PER_HOT_GROUP

    # A boundary need not match an actual row, so its strings can be truncated to limit its size.
    sort_key = col("_place")
    string_fields = [
        f.name
        for f in keyed_df.schema["_place"].dataType
        if isinstance(f.dataType, StringType)
    ]
    for name in string_fields:
        max_length = lit(_CUT_CHARACTERS // max_boundaries // len(string_fields))
        sort_key = sort_key.withField(name, left(f"_place.{name}", max_length))

    row_index = (
        row_number().over(Window.partitionBy("_place.group").orderBy("_place")) - 1
    )
    boundaries_df = (
        sample_df.select(sort_key.alias("_place"))
        .withColumn("earlier", row_index)
        .where((col("earlier") > 0) & (col("earlier") % stride == 0))
        .select(
            "_place.group",
            "earlier",
            to_json("_place", _JSON_TIMESTAMP_OPTIONS).alias("place"),
        )
    )
    return boundaries_df.orderBy("group", "earlier").take(max_boundaries)


def _with_boundary_count(
    keyed_df: DataFrame,
    name: str,
    boundaries: list[str],
    precedes: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the number of boundaries that precede each row's sort key, using binary search.

    Each search level determines one bit of the count and needs only that level's midpoints. The
    result is a short chain of simple expressions that stays within whole-stage code generation.
    """
    array_type = ArrayType(keyed_df.schema["_place"].dataType)
    result_df = keyed_df.withColumn(name, lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        midpoints = ",".join(boundaries[2**level - 1 :: 2 ** (level + 1)])
        boundary = get(
            from_json(lit(f"[{midpoints}]"), array_type, _JSON_TIMESTAMP_OPTIONS),
            col(name),
        )
        bit = when(precedes(boundary, col("_place")), 1).otherwise(0)
        result_df = result_df.withColumn(name, col(name) * 2 + bit)
    return result_df
