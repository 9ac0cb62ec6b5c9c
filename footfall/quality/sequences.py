"""Checks that compare consecutive rows in sort order, per group or across the whole table."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, try_add, try_subtract

from footfall.functions.periods import Interval
from footfall.operators import ordered

# The comparison that must hold between a range's upper bound and the next range's lower bound.
GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def find_sequence_violations(
    rows: DataFrame, column: str, step: int | Interval = 1, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return each non-null `value` that is not exactly one step after its group's `previous_value`.

    This detects both gaps and duplicates.
    """
    values_df = rows.where(isnotnull(column)).select(
        *group_by, col(column).alias("value")
    )
    lag_measures = {"previous_value": ordered.previous("value")}
    lagged_df = ordered.with_window_measures(
        values_df, group_by, ["value"], lag_measures
    )
    if isinstance(step, Interval):
        expected = step.after("previous_value")
    else:
        expected = try_add("previous_value", lit(step))
    return lagged_df.where(
        isnotnull("previous_value") & ~expected.eqNullSafe(col("value"))
    )


def find_monotonicity_violations(
    rows: DataFrame,
    column: str,
    sort_by: Sequence[str],
    *,
    rising: bool = True,
    strictly: bool = True,
    step: float | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows where a column stops increasing (or decreasing) in `sort_by` order.

    Rows in which the column is null are skipped. The `previous` struct holds the previous row's
    values for the column and the sort columns.

    Args:
        strictly: Whether an unchanged value is a violation.
        step: If given, the exact difference required between consecutive values.
    """
    previous_row = ordered.previous(struct(*dict.fromkeys([column, *sort_by])))
    non_null_df = rows.where(isnotnull(column))
    lagged_df = ordered.with_window_measures(
        non_null_df, group_by, sort_by, {"previous": previous_row}
    )
    current = col(column)
    previous = col("previous")[column]
    low, high = (previous, current) if rising else (current, previous)
    if step is not None:
        is_valid = try_subtract(high, low).eqNullSafe(step)
    else:
        is_valid = low < high if strictly else low <= high
    return lagged_df.where(isnotnull("previous") & ~is_valid)


def with_next_lower_bound(
    rows: DataFrame,
    lower: str,
    upper: str,
    group_by: Sequence[str] = (),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add `next_lower_bound`, the lower bound of the group's next range when sorted by bounds."""
    lead_measures = {"next_lower_bound": ordered.following(lower)}
    return ordered.with_window_measures(
        rows, group_by, [lower, upper, *tie_break], lead_measures
    )


def range_violation_flags(
    lower: str, upper: str, gaps: str = "allowed", *, zero_length_allowed: bool = False
) -> list[Column]:
    """Build the `bad_length` and `bad_gap` flags for the output of `with_next_lower_bound`.

    A range with a null bound is flagged as `bad_length`.
    """
    if gaps not in GAP_RULES:
        raise ValueError(
            f"Unknown gap rule {gaps!r}; choose from {', '.join(GAP_RULES)}"
        )
    has_valid_length = (operator.le if zero_length_allowed else operator.lt)(
        col(lower), col(upper)
    )
    has_valid_gap = GAP_RULES[gaps](col(upper), col("next_lower_bound"))
    return [
        (~has_valid_length.eqNullSafe(True)).alias("bad_length"),
        has_valid_gap.eqNullSafe(False).alias("bad_gap"),
    ]


def find_range_violations(
    rows: DataFrame,
    lower: str,
    upper: str,
    *,
    gaps: str = "allowed",
    zero_length_allowed: bool = False,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return ranges that have an invalid length, overlap the next one, or violate the `gaps` rule."""
    flags = range_violation_flags(
        lower, upper, gaps, zero_length_allowed=zero_length_allowed
    )
    flagged_df = with_next_lower_bound(rows, lower, upper, group_by).select("*", *flags)
    return flagged_df.where(col("bad_length") | col("bad_gap"))
