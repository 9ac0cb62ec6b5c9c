"""Row-level validation rules, and functions to find the rows that violate them.

Any boolean expression is a rule, for example `F.col("ended_on") > F.col("started_on")`,
`F.isnotnull("email")` or `F.col("plan").isin(...)`. The helpers here build more complex rules.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from footfall.functions.columns import ColumnOrName, as_column
from footfall.functions.text import add_regex_flags

_QUANTIFIERS = {"any": operator.or_, "all": operator.and_}


def find_failing_rows(df: DataFrame, rule: Column | str) -> DataFrame:
    """Return the rows for which a rule, given as a Column or a SQL expression, is false."""
    return df.where(~(expr(rule) if isinstance(rule, str) else rule))


def find_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each row once per rule it violates, labeled with `check_name`, in a single scan."""
    failed_checks = array(*(when(~rule, name) for name, rule in rules.items()))
    return df.select(explode(failed_checks).alias("check_name"), "*").where(
        isnotnull("check_name")
    )


def between(
    value: ColumnOrName,
    minimum: Any = None,
    maximum: Any = None,
    *,
    strictly: bool = False,
) -> Column:
    """Check that the value is within the bounds, which are inclusive unless `strictly` is set."""
    if minimum is None and maximum is None:
        raise ValueError("Give a minimum, a maximum or both")
    value = as_column(value)
    compare = operator.lt if strictly else operator.le
    pairs = ((minimum, value), (value, maximum))
    return _combine_conditions(
        (compare(a, b) for a, b in pairs if a is not None and b is not None), "all"
    )


def length_between(
    text: ColumnOrName,
    minimum: int | None,
    maximum: int | None,
    *,
    strictly: bool = False,
) -> Column:
    """Check that the string's length in code points is within the bounds."""
    return between(length(text), minimum, maximum, strictly=strictly)


def not_blank(text: ColumnOrName, *, trim: bool = True) -> Column:
    """Check that the string is not empty, after trimming spaces if `trim` is set."""
    return (F.trim(text) if trim else as_column(text)) != ""


def matches_patterns(
    text: ColumnOrName, *patterns: str, need: str = "any", flags: str = ""
) -> Column:
    """Check that 'any' or 'all' of the regexes match somewhere in the string. Negate with `~`."""
    return _combine_conditions(
        (
            as_column(text).rlike(add_regex_flags(pattern, flags))
            for pattern in patterns
        ),
        need,
    )


def like(text: ColumnOrName, *patterns: str, need: str = "any") -> Column:
    """Check that 'any' or 'all' of the LIKE patterns match the whole string. Negate with `~`."""
    return _combine_conditions(
        (as_column(text).like(pattern) for pattern in patterns), need
    )


def combination_in(
    columns: Sequence[ColumnOrName], allowed: Iterable[Sequence[Any]]
) -> Column:
    """Check that the columns match an allowed combination of values. Skipped if any is null."""
    match_conditions = (
        _combine_conditions(
            (
                as_column(column) == value
                for column, value in zip(columns, row, strict=True)
            ),
            "all",
        )
        for row in allowed
    )
    return when(
        ~is_missing(columns, "any"), _combine_conditions(match_conditions, "any")
    )


def all_different(
    columns: Sequence[ColumnOrName], *, skip_if_missing: str = "all"
) -> Column:
    """Check that no two columns are equal. Skipped if 'any' or 'all' of them are null."""
    pairs = itertools.combinations(map(as_column, columns), 2)
    all_distinct = _combine_conditions((a != b for a, b in pairs), "all")
    return when(~is_missing(columns, skip_if_missing), all_distinct)


def is_missing(columns: Sequence[ColumnOrName], need: str) -> Column:
    """Check whether 'any' or 'all' of the columns are null."""
    return _combine_conditions(map(isnull, columns), need)


def _combine_conditions(conditions: Iterable[Column], need: str) -> Column:
    if need not in _QUANTIFIERS:
        raise ValueError(f"Expected 'any' or 'all', not {need!r}")
    return reduce(_QUANTIFIERS[need], conditions, lit(need == "all"))
