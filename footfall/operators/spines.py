"""Number series and date/time spines for filling gaps in sparse data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, make_date, sequence, year

from footfall.functions.clock import Clock
from footfall.functions.periods import (
    TimestampLike,
    add_periods,
    to_timestamp_ntz,
    periods_between,
)


def evaluate(spark: SparkSession, *expressions: Column) -> Row:
    """Evaluate constant expressions and return their values as a single row."""
    return spark.sql("VALUES (1)").select(*expressions).first()


def number_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Generate a `generated_number` column from 1 to `upper_bound`, inclusive."""
    if upper_bound < 1:
        raise ValueError(f"A series must end at 1 or later, not at {upper_bound}")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def count_periods(
    spark: SparkSession, unit: str, start: TimestampLike, end: TimestampLike
) -> int:
    """Count the period boundaries between two constant timestamps."""
    return evaluate(
        spark, periods_between(to_timestamp_ntz(start), to_timestamp_ntz(end), unit)
    )[0]


def time_spine(
    spark: SparkSession, unit: str, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Generate one timestamp per period, from `start` up to but excluding the period of `end`.

    The output column is named after the unit, e.g. `date_hour`.
    """
    offsets_df = spark.range(max(count_periods(spark, unit, start, end), 0))
    return offsets_df.select(
        add_periods(to_timestamp_ntz(start), col("id"), unit).alias(f"date_{unit}")
    )


def day_spine(
    spark: SparkSession, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Generate a `date_day` date column from `start` (inclusive) to `end` (exclusive)."""
    return time_spine(spark, "day", start, end).select(col("date_day").cast("date"))


def recent_spine(
    spark: SparkSession, unit: str, num_periods: int, clock: Clock
) -> DataFrame:
    """Generate a spine from `num_periods` periods before today up to but excluding tomorrow."""
    return time_spine(
        spark, unit, add_periods(clock.today(), -num_periods, unit), clock.tomorrow()
    )


def full_year_day_spine(df: DataFrame, time_column: str) -> DataFrame:
    """Generate a `date_day` row for every day of the calendar years that `time_column` spans."""
    year_range_df = df.agg(
        sequence(year(F.min(time_column)), year(F.max(time_column))).alias("all")
    )
    years_df = year_range_df.select(explode("all").alias("year"))
    year_start = make_date("year", lit(1), lit(1))
    year_end = make_date("year", lit(12), lit(31))
    return years_df.select(explode(sequence(year_start, year_end)).alias("date_day"))
