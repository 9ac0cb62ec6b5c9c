"""Reconciliation checks that compare two tables, `df_a` and `df_b`.

The two sides are unioned and aggregated rather than joined. This scans each side once, allows
partial aggregation before the shuffle, and makes the comparison null-safe.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import FractionalType

from footfall.functions.columns import ColumnOrName
from footfall.functions.numbers import or_zero
from footfall.operators.relations import (
    Condition,
    columns_except,
    union_all,
    union_with_labels,
    where,
)
from footfall.operators.reshape import value_counts


@dataclass(frozen=True)
class ReconciliationRule:
    """An aggregate that should match between two tables. A side with no rows or values counts as 0.

    Attributes:
        measure: The aggregate expression, such as `F.sum("amount")`.
        measure_b: The aggregate expression for `df_b`, if it differs, for example by a factor.
        tolerance: The allowed absolute difference.
        relative_tolerance: The allowed difference as a fraction of the absolute value for `df_b`.
    """

    measure: Column
    measure_b: Column | None = None
    tolerance: Decimal | int = 0
    relative_tolerance: Decimal | int = 0


def diff_rows(
    df_a: DataFrame,
    df_b: DataFrame,
    *,
    columns: Sequence[str] = (),
    exclude: Sequence[str] = (),
    decimals: int | None = None,
) -> DataFrame:
    """Return the distinct rows found on only one side; `which_diff` is 'a_minus_b' or 'b_minus_a'.

    Args:
        columns: Compare only these columns.
        exclude: Compare all columns of `df_a` except these.
        decimals: Round fractional columns to this many decimal places first (half away from zero).
    """
    if columns and exclude:
        raise ValueError("Give columns to compare or columns to exclude, not both")
    compare_columns = list(columns) or columns_except(df_a, exclude)

    def select_and_round(df: DataFrame) -> DataFrame:
        df = df.select(*compare_columns)
        if decimals is None:
            return df
        names = (
            field.name
            for field in df.schema
            if isinstance(field.dataType, FractionalType)
        )
        return df.withColumns({name: F.round(name, decimals) for name in names})

    counts_df = _count_rows_by_side(
        select_and_round(df_a), select_and_round(df_b), compare_columns
    )
    side = when(col("count_b") == 0, "a_minus_b").when(col("count_a") == 0, "b_minus_a")
    return counts_df.select(side.alias("which_diff"), *compare_columns).where(
        isnotnull("which_diff")
    )


def difference_score() -> Column:
    """Return an aggregate over `diff_rows` output: the row count plus the imbalance between sides."""
    only_in_a_count = count_if(col("which_diff") == "a_minus_b")
    return 2 * greatest(only_in_a_count, count("*") - only_in_a_count)


def diff_value_counts(df_a: DataFrame, df_b: DataFrame, column: str) -> DataFrame:
    """Return each `side` and column value whose `num_rows` differs from the other side's."""
    counts_df = _count_rows_by_side(df_a, df_b, [column]).where(
        col("count_a") != col("count_b")
    )
    unpivoted_df = counts_df.toDF(column, "a", "b").unpivot(
        column, None, "side", "num_rows"
    )
    return unpivoted_df.where(col("num_rows") > 0).select("side", column, "num_rows")


def compare_row_counts(
    df_a: DataFrame, df_b: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return both row counts for each group, with scores that are positive when a check fails.

    `diff_count` scores the check that the counts are equal, and `row_count_delta` the check that
    `df_a` has fewer rows than `df_b`. Groups present on only one side are not scored; they are
    flagged as `one_sided`.
    """
    count_a = col("count_a")
    count_b = col("count_b")
    counts_df = _count_rows_by_side(df_a, df_b, group_by)
    if group_by:
        counts_df = counts_df.withColumns(
            {c: nullif(c, lit(0)) for c in ("count_a", "count_b")}
        )
    excess = greatest(count_a - count_b, lit(1))
    return counts_df.withColumns(
        {
            "one_sided": count_a.isNull() | count_b.isNull(),
            "diff_count": F.abs(count_a - count_b),
            "row_count_delta": when(count_a >= count_b, excess).otherwise(0),
        }
    )


def compare_row_counts_to_table(
    df_a: DataFrame,
    df_b: DataFrame,
    factor: Decimal | int = 1,
    *,
    group_by: Sequence[ColumnOrName] = (),
    group_by_b: Sequence[ColumnOrName] | None = None,
    condition: Condition = None,
    condition_b: Condition = None,
) -> DataFrame:
    """Check that each group's row count in `df_a` equals its row count in `df_b` times `factor`.

    The result has the grouping columns, `row_count`, `expected_count` and `passed`. A group missing
    from either side has a count of 0 there. Without grouping, the result always has one row.

    Args:
        group_by_b: The grouping columns for `df_b`, if they differ from `group_by`.
        condition: A filter applied to `df_a` before counting.
        condition_b: A filter applied to `df_b` before counting.
    """
    keys_a_df = where(df_a, condition).select(*group_by)
    keys_b_df = where(df_b, condition_b).select(
        *(group_by if group_by_b is None else group_by_b)
    )
    counts_df = _count_rows_by_side(
        keys_a_df, keys_b_df.toDF(*keys_a_df.columns), keys_a_df.columns
    )
    result_df = _with_expected_count(
        counts_df.withColumnRenamed("count_a", "row_count"), col("count_b") * factor
    )
    return result_df.drop("count_b")


def compare_row_counts_to_value(
    df: DataFrame,
    expected_count: int,
    *,
    group_by: Sequence[ColumnOrName] = (),
    condition: Condition = None,
) -> DataFrame:
    """Like `compare_row_counts_to_table`, but expect a fixed count for every non-empty group."""
    return _with_expected_count(
        value_counts(df, *group_by, condition=condition),
        lit(expected_count).cast("long"),
    )


def find_aggregate_mismatches(
    df_a: DataFrame,
    df_b: DataFrame,
    rules: Mapping[str, ReconciliationRule],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return each `check_name` and group whose `value_a` and `value_b` differ beyond tolerance."""
    measures_a = []
    measures_b = []
    result_structs = []
    for name, rule in rules.items():
        measure_b = rule.measure if rule.measure_b is None else rule.measure_b
        measures_a.append(rule.measure.alias(f"{name}_a"))
        measures_b.append(measure_b.alias(f"{name}_b"))
        value_a = or_zero(F.max(f"{name}_a"))
        value_b = or_zero(F.max(f"{name}_b"))
        scaled_tolerance = F.abs(value_b) * lit(rule.relative_tolerance)
        result_structs.append(
            struct(
                lit(name).alias("check_name"),
                value_a.alias("value_a"),
                value_b.alias("value_b"),
                greatest(lit(rule.tolerance), scaled_tolerance).alias("tolerated"),
            )
        )
    agg_a_df = df_a.groupBy(*group_by).agg(*measures_a)
    agg_b_df = df_b.groupBy(*group_by).agg(*measures_b)
    combined_df = union_all([agg_a_df, agg_b_df])
    return (
        combined_df.groupBy(*group_by)
        .agg(array(*result_structs).alias("outcomes"))
        .select(*group_by, inline("outcomes"))
        .where(F.abs(col("value_a") - col("value_b")) > col("tolerated"))
        .select("check_name", *group_by, "value_a", "value_b")
    )


def _with_expected_count(counts_df: DataFrame, expected: Column) -> DataFrame:
    passed = col("row_count") == expected
    return counts_df.withColumns({"expected_count": expected, "passed": passed})


def _count_rows_by_side(
    df_a: DataFrame, df_b: DataFrame, columns: Sequence[str]
) -> DataFrame:
    combined_df = union_with_labels(
        "_side", {"a": df_a.select(*columns), "b": df_b.select(*columns)}
    )
    count_exprs = (
        count_if(col("_side") == side).alias(f"count_{side}") for side in "ab"
    )
    return combined_df.groupBy(*columns).agg(*count_exprs)
