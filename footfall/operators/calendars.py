"""Calendar attributes for a date column: the standard date dimension and a 4-5-4 fiscal calendar.

Every attribute is computed arithmetically from the date, so it can be added to a date spine or
directly to a fact table without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    element_at,
    least,
    lit,
    make_date,
    pmod,
    to_date,
    weekofyear,
    when,
)

from footfall.functions import dates
from footfall.functions.periods import first_day, last_day
from footfall.operators.spines import day_spine

_WEEKS_PER_QUARTER = 13
# The week offset at which each of the three periods of a 4-5-4 quarter starts.
_WEEKS_BEFORE_PERIOD = (0, 4, 9)


def with_date_attributes(df: DataFrame, date_col: str = "date_day") -> DataFrame:
    """Add the date dimension columns.

    Prior-year week columns use the date 52 weeks earlier, which falls on the same weekday.
    Prior-year month columns use the same date one year earlier.
    """
    prior_year_date = add_months(date_col, -12)
    date_52_weeks_ago = date_sub(date_col, 52 * 7)
    return df.withColumns(
        {
            "prior_date_day": date_sub(date_col, 1),
            "next_date_day": date_add(date_col, 1),
            "prior_year_date_day": prior_year_date,
            "prior_year_over_year_date_day": date_52_weeks_ago,
            "day_of_week": dates.day_of_week(date_col, iso=False),
            "day_of_week_iso": dates.day_of_week(date_col),
            "day_of_week_name": dates.day_name(date_col),
            "day_of_week_name_short": dates.day_name(date_col, short=True),
            "day_of_month": dayofmonth(date_col),
            "day_of_year": dayofyear(date_col),
            "week_start_date": dates.week_start(date_col),
            "week_end_date": dates.week_end(date_col),
            "prior_year_week_start_date": dates.week_start(date_52_weeks_ago),
            "prior_year_week_end_date": dates.week_end(date_52_weeks_ago),
            "week_of_year": dates.week_of_year(date_col),
            "iso_week_start_date": dates.iso_week_start(date_col),
            "iso_week_end_date": dates.iso_week_end(date_col),
            "prior_year_iso_week_start_date": dates.iso_week_start(date_52_weeks_ago),
            "prior_year_iso_week_end_date": dates.iso_week_end(date_52_weeks_ago),
            "iso_week_of_year": weekofyear(date_col),
            "iso_year_week": dates.iso_year_week(date_col),
            "prior_year_week_of_year": dates.week_of_year(date_52_weeks_ago),
            "prior_year_iso_week_of_year": weekofyear(date_52_weeks_ago),
            "month_of_year": F.month(date_col),
            "month_name": dates.month_name(date_col),
            "month_name_short": dates.month_name(date_col, short=True),
            "month_start_date": first_day(date_col, "month"),
            "month_end_date": last_day(date_col, "month"),
            "prior_year_month_start_date": first_day(prior_year_date, "month"),
            "prior_year_month_end_date": last_day(prior_year_date, "month"),
            "quarter_of_year": F.quarter(date_col),
            "quarter_start_date": first_day(date_col, "quarter"),
            "quarter_end_date": last_day(date_col, "quarter"),
            "year_number": F.year(date_col),
            "year_start_date": first_day(date_col, "year"),
            "year_end_date": last_day(date_col, "year"),
        }
    )


@dataclass(frozen=True)
class FiscalCalendar:
    """A retail calendar of whole weeks, with periods of 4, 5 and 4 weeks in each quarter.

    Attributes:
        year_end_month: A year ends with the week whose last day is nearest this month's end.
        week_start_day: The first day of a week, from 1 for Sunday to 7 for Saturday.
        shift_year: Subtracted from the end month's calendar year to get the fiscal year number.
    """

    year_end_month: int = 12
    week_start_day: int = 1
    shift_year: int = 1

    def __post_init__(self) -> None:
        if not (1 <= self.year_end_month <= 12 and 1 <= self.week_start_day <= 7):
            raise ValueError("year_end_month must be 1 to 12 and week_start_day 1 to 7")

    def year_end(self, fiscal_year: Column) -> Column:
        """Return the last date of a fiscal year."""
        month = make_date(
            fiscal_year + self.shift_year, lit(self.year_end_month), lit(1)
        )
        # Exactly one week ends within three days of the month's end.
        earliest_end = date_sub(F.last_day(month), 3)
        return date_add(
            earliest_end, pmod(self.week_start_day - 1 - dayofweek(earliest_end), 7)
        )

    def year_start(self, fiscal_year: Column) -> Column:
        """Return the first date of a fiscal year."""
        return date_add(self.year_end(fiscal_year - 1), 1)

    def days(self, spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
        """Return a `date_day` spine covering an inclusive range of fiscal years."""
        start = self.year_start(lit(first_year))
        end = self.year_start(lit(last_year + 1))
        return day_spine(spark, start, end)

    def with_years(self, df: DataFrame, date_col: str = "date_day") -> DataFrame:
        """Add the fiscal year and week of each date."""
        # A year can run up to three days past its end month, so start from the year before.
        earliest_year = F.year(date_sub(date_col, 3)) - self.shift_year
        year = when(
            to_date(date_col) > self.year_end(earliest_year), earliest_year + 1
        ).otherwise(earliest_year)
        elapsed_weeks = (datediff(date_col, "fiscal_year_start_date") / 7).cast("int")
        week_start = date_add("fiscal_year_start_date", elapsed_weeks * 7)
        return (
            df.withColumn("fiscal_year_number", year)
            .withColumn(
                "fiscal_year_start_date", self.year_start(col("fiscal_year_number"))
            )
            .withColumns(
                {
                    "fiscal_year_end_date": self.year_end(col("fiscal_year_number")),
                    "week_start_date": week_start,
                    "week_end_date": date_add(week_start, 6),
                    "fiscal_week_of_year": elapsed_weeks + 1,
                }
            )
        )

    def with_periods(self, df: DataFrame, date_col: str = "date_day") -> DataFrame:
        """Add the fiscal year, quarter, period and week. A 53rd week extends the last period."""
        week = col("fiscal_week_of_year")
        quarter = least(ceil(week / _WEEKS_PER_QUARTER), lit(4)).cast("int")
        week_of_quarter = week - (quarter - 1) * _WEEKS_PER_QUARTER
        period = sum(
            (week_of_quarter > offset).cast("int") for offset in _WEEKS_BEFORE_PERIOD
        )
        weeks_before_period = element_at(lit(list(_WEEKS_BEFORE_PERIOD)), period)
        return self.with_years(df, date_col).withColumns(
            {
                "fiscal_week_of_period": week_of_quarter - weeks_before_period,
                "fiscal_period_number": (quarter - 1) * 3 + period,
                "fiscal_quarter_number": quarter,
                "fiscal_period_of_quarter": period,
            }
        )
