"""Window functions over ordered groups that stay parallel under data skew.

Spark processes each window partition in a single task. `with_window_measures` instead splits hot
groups into slices, evaluates the window within each slice, and merges the result with one-row
summaries of the other slices. The rows are still shuffled only once, and without hot groups the
plan is a plain window.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from footfall.functions.columns import ColumnOrName, quoted
from footfall.functions.numbers import or_zero, safe_add
from footfall.operators.packed_ids import pack_ids, unpack_ids, get_packable_columns
from footfall.operators.relations import join_null_safe
from footfall.operators.skew import (
    SLICE_COLUMN,
    HotGroups,
    SlicedRows,
    slice_hot_groups,
    find_hot_groups,
)
from footfall.storage.scratch import materialize


@dataclass(frozen=True)
class _WindowFrames:
    """Window specs that share the same partition keys and sort columns."""

    keys: Sequence[str]
    order: Sequence[str]

    @cached_property
    def ordered(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @cached_property
    def before(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    @cached_property
    def after(self) -> WindowSpec:
        # Spark recomputes a frame that ends at unboundedFollowing for every row, in quadratic time.
        descending = Window.partitionBy(*self.keys).orderBy(*map(desc, self.order))
        return descending.rowsBetween(Window.unboundedPreceding, -1)

    @cached_property
    def whole(self) -> WindowSpec:
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed per slice and merged. All measures ignore nulls.

    Attributes:
        value: The input column or expression.
        window: The window function, run over the rows of a slice and over the slices of a group.
        summary: Aggregates a slice to one value, given the input column name and the sort key.
        merge: Combines the result within the row's slice with the cross-slice result.
    """

    value: ColumnOrName
    window: Callable[[str, _WindowFrames], Column]
    summary: Callable[[str, Column], Column]
    merge: Callable[[Column, Column], Column]


def previous(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the last non-null value before the current row."""
    return WindowMeasure(
        value,
        window=lambda name, frames: last(name, ignorenulls=True).over(frames.before),
        summary=_last_in_slice,
        merge=coalesce,
    )


def following(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the first non-null value after the current row."""
    return WindowMeasure(
        value,
        window=lambda name, frames: _next_non_null(name).over(frames.ordered),
        summary=_first_in_slice,
        merge=coalesce,
    )


def sum_before(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the sum of the preceding values, or 0 if there are none."""
    return WindowMeasure(
        value,
        window=lambda name, frames: or_zero(F.sum(name).over(frames.before)),
        summary=lambda name, _: F.sum(name),
        merge=safe_add,
    )


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return WindowMeasure(
        lit(1),
        window=lambda name, frames: or_zero(F.sum(name).over(frames.before)) + 1,
        summary=lambda name, _: F.sum(name),
        merge=lambda in_slice, slice_start: in_slice + or_zero(slice_start - 1),
    )


def max_before(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the maximum value before the current row."""
    return WindowMeasure(
        value,
        window=lambda name, frames: F.max(name).over(frames.before),
        summary=lambda name, _: F.max(name),
        merge=greatest,
    )


def max_after(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the maximum value after the current row."""
    return WindowMeasure(
        value,
        window=lambda name, frames: F.max(name).over(frames.after),
        summary=lambda name, _: F.max(name),
        merge=greatest,
    )


def group_first(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the first non-null value in the group."""
    return WindowMeasure(
        value,
        window=lambda name, frames: first(name, ignorenulls=True).over(frames.whole),
        summary=_first_in_slice,
        merge=_coalesce_across_slices,
    )


def group_last(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the last non-null value in the group."""
    return WindowMeasure(
        value,
        window=lambda name, frames: last(name, ignorenulls=True).over(frames.whole),
        summary=_last_in_slice,
        merge=_coalesce_across_slices,
    )


def group_sum(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the sum of the group's values, or 0 if there are none."""
    return WindowMeasure(
        value,
        window=lambda name, frames: or_zero(F.sum(name).over(frames.whole)),
        summary=lambda name, _: F.sum(name),
        merge=_coalesce_across_slices,
    )


def group_max(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the maximum value in the group."""
    return WindowMeasure(
        value,
        window=lambda name, frames: F.max(name).over(frames.whole),
        summary=lambda name, _: F.max(name),
        merge=greatest,
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    *,
    hot: HotGroups | None = None,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each measure.

    Hot groups require two extra passes over a few input columns, neither of which shuffles the
    rows. In that case, materialize the input first if it is expensive to compute.

    Args:
        keys: Partition columns; nulls compare equal. If empty, all rows form one group.
        order: Sort columns, ascending with nulls first. Ties are broken arbitrarily.
        hot: Precomputed hot groups. Detected from the input if omitted.
        ids: UUID or digest columns to pack for the shuffle.
    """
    hot = find_hot_groups(rows, keys) if hot is None else hot
    input_exprs = {
        f"_value_{name}": measure.value
        for name, measure in measures.items()
        if isinstance(measure.value, Column)
    }
    prepared, frames = rows.withColumns(input_exprs), _WindowFrames(keys, order)
    if hot:
        prepared = _with_cross_slice_aggregates(
            slice_hot_groups(prepared, hot, order), order, measures
        )
        frames = _WindowFrames([*keys, SLICE_COLUMN], order)
    if frames.keys and (id_columns := get_packable_columns(rows, ids)):
        # Partition the window by copies of the shuffle keys to avoid a second shuffle.
        shuffled_keys = {f"_shuffled_{key}": col(key) for key in frames.keys}
        shuffled = (
            pack_ids(prepared, id_columns)
            .repartition(*frames.keys)
            .withColumns(shuffled_keys)
        )
        prepared, frames = unpack_ids(shuffled, id_columns), _WindowFrames(
            list(shuffled_keys), order
        )

    def build_measure_expr(name: str, measure: WindowMeasure) -> Column:
        in_slice = measure.window(_input_column_name(name, measure), frames)
        return measure.merge(in_slice, col(f"_others_{name}")) if hot else in_slice

    measure_exprs = (
        build_measure_expr(name, measure).alias(name)
        for name, measure in measures.items()
    )
    return prepared.select("*", *measure_exprs).drop(
        *set(prepared.columns) - set(rows.columns)
    )


def _with_cross_slice_aggregates(
    sliced: SlicedRows, order: Sequence[str], measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """Evaluate the measures over each hot group's slice summaries and join them to its rows."""
    keys = sliced.hot.keys
    inputs = {
        name: _input_column_name(name, measure) for name, measure in measures.items()
    }
    has_value = reduce(operator.or_, map(isnotnull, inputs.values()))
    sort_key = struct(*order)
    summary_exprs = (
        m.summary(inputs[name], sort_key).alias(name) for name, m in measures.items()
    )
    hot_rows = sliced.rows.where(sliced.hot.include() & has_value)
    summaries = _with_empty_slices(
        hot_rows.groupBy(*keys, SLICE_COLUMN).agg(*summary_exprs), sliced
    )
    frames = _WindowFrames(keys, [SLICE_COLUMN])
    measure_exprs = (
        m.window(name, frames).alias(f"_others_{name}") for name, m in measures.items()
    )
    # Materialize the summaries so that Spark knows their size and broadcasts them only if small.
    cross_slice_df = materialize(summaries.select(*keys, SLICE_COLUMN, *measure_exprs))
    return join_null_safe(sliced.rows, cross_slice_df, [*keys, SLICE_COLUMN], "left")


def _with_empty_slices(summaries: DataFrame, sliced: SlicedRows) -> DataFrame:
    """Add null summaries for the missing slices of each group that has at least one summary."""
    keys = sliced.hot.keys
    window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    span_start = when(isnull(lag(SLICE_COLUMN).over(window)), col("_first_slice"))
    span_end = coalesce(lead(SLICE_COLUMN).over(window) - 1, "_last_slice")
    with_range = sliced.with_slice_range(summaries)
    spans = with_range.withColumn(
        "_each", sequence(coalesce(span_start, SLICE_COLUMN), span_end)
    )
    is_original_slice = col("_each") == col(SLICE_COLUMN)
    values = (
        when(is_original_slice, col(n)).alias(n)
        for n in summaries.columns[len(keys) + 1 :]
    )
    exploded = spans.withColumn("_each", explode("_each"))
    return exploded.select(*keys, col("_each").alias(SLICE_COLUMN), *values)


def _input_column_name(name: str, measure: WindowMeasure) -> str:
    return measure.value if isinstance(measure.value, str) else f"_value_{name}"


def _next_non_null(name: str) -> Column:
    return expr(f"lead({quoted(name)}) IGNORE NULLS")


def _first_in_slice(name: str, place: Column) -> Column:
    return min_by(name, when(isnotnull(name), place))


def _last_in_slice(name: str, place: Column) -> Column:
    return max_by(name, when(isnotnull(name), place))


def _coalesce_across_slices(in_slice: Column, all_slices: Column) -> Column:
    return coalesce(all_slices, in_slice)
