"""Pivot, unpivot and value count helpers."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, isnotnull, row_number, when
from pyspark.sql.types import DataType

from footfall.functions.columns import (
    ColumnOrName,
    as_column,
    deduplicate_column_names,
    quoted,
    slug,
)
from footfall.operators.relations import Condition, columns_except, where
from footfall.storage.scratch import materialize_if_large


def group_by_first_columns(df: DataFrame, count: int) -> GroupedData:
    """Group by the first `count` columns."""
    return df.groupBy(*map(quoted, df.columns[:count]))


def value_counts(
    df: DataFrame, *columns: ColumnOrName, condition: Condition = None
) -> DataFrame:
    """Return the `row_count` of each distinct value or combination of values, including nulls."""
    return where(df, condition).groupBy(*columns).agg(F.count("*").alias("row_count"))


def top_values(
    df: DataFrame, column: str, count: int, *, condition: Condition = None
) -> DataFrame:
    """Return the `count` most frequent values with their `value_rank` and `row_count`.

    Ties are broken by value.
    """
    order = [desc("row_count"), asc_nulls_last(column)]
    top_df = value_counts(df, column, condition=condition).orderBy(*order).limit(count)
    return top_df.select(
        row_number().over(Window.orderBy(*order)).alias("value_rank"), "*"
    )


def collect_distinct_values(
    df: DataFrame,
    column: str,
    *,
    order: Sequence[ColumnOrName] = (),
    limit: int | None = None,
    condition: Condition = None,
    default: Sequence[Any] = (),
) -> list[Any]:
    """Collect a column's distinct values into a Python list, for use in building other queries.

    Args:
        order: Sort expressions on the column or `row_count`. Defaults to most frequent first.
        limit: Maximum number of values to collect.
        default: Values to return if there are no rows.
    """
    counts = value_counts(df, column, condition=condition)
    sorted_counts = counts.orderBy(
        *(order or [desc("row_count")]), asc_nulls_last(column)
    )
    rows = sorted_counts.collect() if limit is None else sorted_counts.take(limit)
    return [row[0] for row in rows] or list(default)


def pivot_columns(
    column: ColumnOrName,
    values: Sequence[Any],
    *,
    aggregate: Callable[[Column], Column] = F.sum,
    then: Any = 1,
    otherwise: Any = 0,
    compare: Callable[[Column, Any], Column] = operator.eq,
    prefix: str = "",
    suffix: str = "",
    name_of: Callable[[str], str] = slug,
) -> list[Column]:
    """Build one conditional aggregate per pivot value, to pass to `groupBy(...).agg`.

    Unlike `DataFrame.pivot`, cells without rows can be 0, and several pivots share one pass.

    Args:
        aggregate: Aggregate function, such as `F.max` or `F.count_distinct`.
        then: Value to aggregate when a row matches the pivot value.
        otherwise: Value to aggregate when it does not match.
        compare: Predicate that tests whether `column` matches a pivot value.
        name_of: Maps a value's string form to a column name. Duplicate names are numbered.
    """
    names = deduplicate_column_names(
        f"{prefix}{name_of(str(value))}{suffix}" for value in values
    )
    case_exprs = (
        when(compare(as_column(column), value), then).otherwise(otherwise)
        for value in values
    )
    return [
        aggregate(expr).alias(name)
        for expr, name in zip(case_exprs, names, strict=True)
    ]


def pivot_counts(df: DataFrame, key: str, column: str, prefix: str = "") -> DataFrame:
    """Count rows per key, with one output column for each distinct non-null value of `column`.

    Rows are aggregated before pivoting, so the cost per row is independent of the number of values.
    Columns are ordered by descending frequency, and duplicate names are numbered.
    """
    counts = materialize_if_large(df.groupBy(key, column).count())
    totals = (
        counts.where(isnotnull(column))
        .groupBy(column)
        .agg(F.sum("count").alias("total"))
    )
    values = [row[0] for row in totals.orderBy(desc("total"), column).collect()]
    if not values:
        return counts.select(key)
    names = deduplicate_column_names(
        (f"{prefix}{slug(str(value))}" for value in values), taken=[key]
    )
    pivoted = counts.groupBy(key).pivot(column, values).sum("count").toDF(key, *names)
    return pivoted.fillna(0, list(map(quoted, names)))


def unpivot(
    df: DataFrame,
    *,
    keep: Sequence[str] = (),
    remove: Sequence[str] = (),
    value_type: DataType | str = "string",
    name_column: str = "field_name",
    value_column: str = "value",
) -> DataFrame:
    """Unpivot all columns not in `keep` or `remove` into name/value rows, preserving nulls."""
    unpivot_columns = map(quoted, columns_except(df, [*keep, *remove]))
    cast_df = df.select(
        *keep, *(col(name).cast(value_type) for name in unpivot_columns)
    )
    return cast_df.unpivot(list(keep), None, name_column, value_column)
