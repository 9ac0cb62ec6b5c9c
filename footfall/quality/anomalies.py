"""Z-score anomaly checks that compare totals across groups or against a rolling trend."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lag,
    ln,
    stddev,
    struct,
    when,
)

from footfall.functions.clock import Clock
from footfall.functions.numbers import or_zero, safe_divide
from footfall.functions.periods import truncate

# A standard deviation below this is floating-point noise and would give a meaningless z-score.
_STDDEV_EPSILON = 1e-9


@dataclass(frozen=True)
class TrendConfig:
    """Settings for trend anomaly detection. Periods without a total are skipped.

    Attributes:
        period: The time unit to aggregate by.
        take_logs: Whether to log-transform totals, excluding those that are not positive.
        lookback_periods: The lag used for differencing, in periods; 0 disables differencing.
        trend_periods: The number of preceding periods in the rolling mean and standard deviation.
        test_periods: The number of periods before the current one to test.
        sigma_above: The maximum allowed number of standard deviations above the mean.
        sigma_below: The maximum allowed number of standard deviations below the mean.
    """

    period: str = "day"
    take_logs: bool = True
    lookback_periods: int = 1
    trend_periods: int = 7
    test_periods: int = 14
    sigma_above: float = 3
    sigma_below: float = 3


def find_outlier_groups(
    df: DataFrame, column: str, group_by: Sequence[str], max_sigma: float = 3
) -> DataFrame:
    """Return groups whose `total` is over `max_sigma` sample standard deviations from the mean.

    The mean is taken over all group totals. If `group_by` is empty, each non-null value is tested
    individually.
    """
    if group_by:
        totals_df = df.groupBy(*group_by).agg(or_zero(F.sum(column)).alias("total"))
    else:
        totals_df = df.select(col(column).alias("total"))
    stats_df = totals_df.agg(
        struct(avg("total").alias("mean"), stddev("total").alias("stdev"))
    )
    return (
        totals_df.withColumn("_spread", stats_df.scalar())
        .select(*totals_df.columns, "_spread.*")
        .withColumn("sigma", safe_divide(col("total") - col("mean"), "stdev"))
        .where(F.abs("sigma") > max_sigma)
    )


def find_trend_anomalies(
    df: DataFrame,
    column: str,
    time_column: str,
    *,
    trend: TrendConfig = TrendConfig(),
    clock: Clock = Clock(),
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return recent periods whose `change` deviates from the trend, with their `total` and `sigma`.

    A period is tested only if its trailing window is full. The windows run over one row per
    period, so their size is bounded by the number of periods.
    """
    totals_df = (
        df.where(isnotnull(time_column))
        .groupBy(*group_by, truncate(time_column, trend.period).alias("period_start"))
        .agg(F.sum(column).alias("total"))
    )
    level = ln("total") if trend.take_logs else col("total").cast("double")
    window = Window.partitionBy(*group_by).orderBy("period_start")
    lagged_level = (
        lag(level, trend.lookback_periods).over(window) if trend.lookback_periods else 0
    )
    trailing_window = window.rowsBetween(-trend.trend_periods, -1)
    rolling_stddev = stddev("change").over(trailing_window)
    has_full_window = count("change").over(trailing_window) == trend.trend_periods
    z_score = (col("change") - avg("change").over(trailing_window)) / rolling_stddev
    return (
        totals_df.where(level.isNotNull())
        .withColumn("change", level - lagged_level)
        .withColumn(
            "sigma",
            when(has_full_window & (rolling_stddev >= _STDDEV_EPSILON), z_score),
        )
        .where(
            clock.periods_since("period_start", trend.period).between(
                1, trend.test_periods
            )
        )
        .where(~col("sigma").between(-trend.sigma_below, trend.sigma_above))
    )
