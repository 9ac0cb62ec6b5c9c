"""Checks on table-level or per-group aggregates."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, inline, lit, struct

from footfall.functions.numbers import safe_add, safe_divide
from footfall.operators.quantiles import exact_quantiles
from footfall.operators.relations import union_all
from footfall.quality.rules import between


@dataclass(frozen=True)
class Quantile:
    """A measure for an exact quantile of a column. Defaults to the median."""

    column: str
    fraction: float = 0.5


@dataclass(frozen=True)
class Expectation:
    """An aggregate measure, such as `F.avg("price")`, and the rule its value must satisfy."""

    measure: Column | Quantile
    rule: Callable[[Column], Column]


def expect_between(
    measure: Column | Quantile,
    minimum: Any = None,
    maximum: Any = None,
    *,
    strictly: bool = False,
) -> Expectation:
    """Expect the measure to be within the bounds, which are inclusive unless `strictly` is set."""
    return Expectation(
        measure, lambda value: between(value, minimum, maximum, strictly=strictly)
    )


def expect_equal(measure: Column | Quantile, expected: Any) -> Expectation:
    """Expect the measure to equal `expected` exactly."""
    return Expectation(measure, lambda value: value == expected)


def expect_any_non_null(column: str) -> Expectation:
    """Expect the column to have at least one non-null value."""
    return expect_between(F.count(column), minimum=1)


def expect_not_constant(column: str) -> Expectation:
    """Expect the column's distinct count to be anything other than 1."""
    return Expectation(count_distinct(column), lambda count: count != 1)


def non_null_ratio(column: str) -> Column:
    """Return an aggregate for the fraction of rows in which the column is not null."""
    return safe_divide(F.count(column), F.count("*"))


def distinct_ratio(column: str) -> Column:
    """Return an aggregate for the column's distinct count divided by its non-null count."""
    return safe_divide(count_distinct(column), F.count(column))


def grand_total(*columns: str) -> Column:
    """Return an aggregate for the sum across several columns, treating nulls as 0."""
    return safe_add(*map(F.sum, columns))


def find_failing_groups(
    df: DataFrame, expectations: Mapping[str, Expectation], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per failing `check_name` and group, with the `observed` measure as a double.

    All regular aggregates are computed in a single pass, as are all quantiles of the same column.
    A measure that is undefined for a group passes. Non-numeric measures are reported as null.
    """
    agg_exprs = []
    quantiles_by_column: dict[str, dict[str, float]] = defaultdict(dict)
    for name, expectation in expectations.items():
        if isinstance(expectation.measure, Quantile):
            quantiles_by_column[expectation.measure.column][
                name
            ] = expectation.measure.fraction
        else:
            agg_exprs.append(expectation.measure.alias(name))
    measure_dfs = [
        exact_quantiles(df, column, probabilities, group_by)
        for column, probabilities in quantiles_by_column.items()
    ]
    if agg_exprs:
        measure_dfs.append(df.groupBy(*group_by).agg(*agg_exprs))
    return union_all(
        _evaluate_expectations(measure_df, expectations, group_by)
        for measure_df in measure_dfs
    )


def _evaluate_expectations(
    measure_df: DataFrame,
    expectations: Mapping[str, Expectation],
    group_by: Sequence[str],
) -> DataFrame:
    result_structs = (
        struct(
            lit(name).alias("check_name"),
            col(name).cast("string").try_cast("double").alias("observed"),
            expectations[name].rule(col(name)).alias("_passed"),
        )
        for name in measure_df.columns[len(group_by) :]
    )
    result_df = measure_df.select(*group_by, inline(array(*result_structs)))
    return result_df.where(~col("_passed")).select("check_name", *group_by, "observed")
