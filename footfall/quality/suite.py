"""Run a suite of data quality checks and report the results."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, when

from footfall.functions.numbers import or_zero
from footfall.operators.relations import union_all

_MAX_ERROR_EXAMPLES = 3


class DataQualityError(Exception):
    """Raised when data fails a check that is required for publishing."""


@dataclass(frozen=True)
class CheckResult:
    """The result of a check, with the labels that identify it in the report.

    Attributes:
        failing: The DataFrame returned by the check.
        score: An aggregate over `failing` that gives the failure count. Defaults to the row count.
        tolerated: The maximum number of failures that results in only a warning.
    """

    source: str
    column_name: str
    test_name: str
    failing: DataFrame
    score: Column | None = None
    tolerated: int = 0


def build_report(checks: Iterable[CheckResult]) -> DataFrame:
    """Return one row per check, with its `failures` and a `status` of 'pass', 'warn' or 'fail'."""
    return union_all(map(_build_report_row, checks))


def assert_no_failures(failures_df: DataFrame, message: str) -> None:
    """Raise `DataQualityError` with a few example rows if `failures_df` is not empty."""
    # A passing check must scan every partition. Sorting makes Spark scan them all in one job
    # instead of the incremental jobs that a plain `take` would run.
    examples = failures_df.orderBy(failures_df[0]).take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise DataQualityError(f"{message}, for example: {examples}")


def _build_report_row(check: CheckResult) -> DataFrame:
    failure_count = (
        count("*") if check.score is None else or_zero(check.score).cast("bigint")
    )
    status = when(failure_count == 0, "pass").when(
        failure_count <= check.tolerated, "warn"
    )
    return check.failing.agg(
        lit(check.source).alias("source"),
        lit(check.column_name).alias("column_name"),
        lit(check.test_name).alias("test_name"),
        failure_count.alias("failures"),
        status.otherwise("fail").alias("status"),
    )
