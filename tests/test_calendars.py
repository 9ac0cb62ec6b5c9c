"""Tests for date spines, the date dimension, fiscal calendars and localized names."""

from __future__ import annotations

import calendar
import datetime as dt
import unicodedata

import pytest

from footfall.functions.clock import Clock
from footfall.functions.dates import LANGUAGES, day_name, month_name
from footfall.operators import spines
from footfall.operators.calendars import FiscalCalendar, with_date_attributes
from footfall.plans.calendars import localized_activity_calendar
from tests.support import assert_rows, parse_datetime, create_df, on, write_tables

DAY = dt.timedelta(days=1)


def test_time_spine_excludes_end_and_does_not_drift_after_short_months(spark):
    months_df = spines.time_spine(spark, "month", "2024-01-31", "2024-04-01")
    assert months_df.columns == ["date_month"]
    assert_rows(
        months_df,
        [
            (parse_datetime("2024-01-31"),),
            (parse_datetime("2024-02-29"),),
            (parse_datetime("2024-03-31"),),
        ],
    )
    assert spines.time_spine(spark, "hour", "2024-01-02", "2024-01-01").isEmpty()
    assert spines.count_periods(spark, "week", "2025-01-05", "2025-01-06") == 1


def test_recent_spine_ends_on_current_date(spark):
    days_df = spines.recent_spine(spark, "day", 2, Clock("2025-03-01 15:00"))
    assert_rows(
        days_df,
        [
            (parse_datetime("2025-02-27"),),
            (parse_datetime("2025-02-28"),),
            (parse_datetime("2025-03-01"),),
        ],
    )


def test_number_series_starts_at_one(spark):
    assert_rows(spines.number_series(spark, 3), [(1,), (2,), (3,)])
    with pytest.raises(ValueError):
        spines.number_series(spark, 0)


def test_sunday_starts_calendar_week_and_ends_iso_week(spark):
    sunday = with_date_attributes(
        spines.day_spine(spark, "2020-11-29", "2020-11-30")
    ).first()
    assert (sunday.day_of_week, sunday.day_of_week_iso) == (1, 7)
    assert (sunday.week_of_year, sunday.iso_week_of_year) == (48, 48)
    assert sunday.week_start_date == sunday.iso_week_end_date == on("2020-11-29")
    assert sunday.iso_week_start_date == on("2020-11-23")
    assert sunday.week_end_date == on("2020-12-05")


def test_iso_weeks_and_leap_days_over_three_decades(spark):
    for row in with_date_attributes(
        spines.day_spine(spark, "1999-12-01", "2029-02-01")
    ).collect():
        assert row.iso_year_week == row.date_day.strftime("%G-W%V")
        assert row.week_start_date == row.date_day - row.date_day.isoweekday() % 7 * DAY
        assert row.prior_year_date_day.month == row.month_of_year


@pytest.mark.parametrize(
    ("month", "week_start", "shift"), [(1, 1, 1), (12, 1, 1), (12, 2, 0), (6, 7, 0)]
)
def test_fiscal_periods_match_reference_implementation(spark, month, week_start, shift):
    def get_year_end(year: int) -> dt.date:
        month_end = dt.date(
            year + shift, month, calendar.monthrange(year + shift, month)[1]
        )
        candidates = (month_end + offset * DAY for offset in range(-7, 8))
        week_ends = (
            day for day in candidates if (day + DAY).isoweekday() % 7 + 1 == week_start
        )
        return min(week_ends, key=lambda day: abs(day - month_end))

    expected = []
    for year in range(2010, 2030):
        day = get_year_end(year - 1) + DAY
        weeks_per_period = [4, 5, 4] * 4
        weeks_per_period[-1] += (
            get_year_end(year) - get_year_end(year - 1)
        ).days // 7 - 52
        for period, weeks in enumerate(weeks_per_period, start=1):
            for day_offset in range(weeks * 7):
                expected.append(
                    (day, year, (period + 2) // 3, period, day_offset // 7 + 1)
                )
                day += DAY
    fiscal_calendar = FiscalCalendar(month, week_start, shift)
    suffixes = ("year_number", "quarter_number", "period_number", "week_of_period")
    days_df = fiscal_calendar.with_periods(fiscal_calendar.days(spark, 2010, 2029))
    assert_rows(
        days_df.select("date_day", *(f"fiscal_{suffix}" for suffix in suffixes)),
        expected,
    )


def test_month_and_day_names_are_localized_for_every_language(spark, tmp_path):
    activities = [
        {"ts": parse_datetime("2024-01-01 23:59") + offset * DAY}
        for offset in range(366)
    ]
    rows = localized_activity_calendar(
        spark, write_tables(tmp_path, activity_log=activities)
    ).collect()
    for language in LANGUAGES:
        language_rows = [row for row in rows if row.language_code == language]
        names = {row.month_name for row in language_rows} | {
            row.day_name for row in language_rows
        }
        assert sum(row.activity_count for row in language_rows) == 366
        assert len(names) == 12 + 7
        assert all(unicodedata.is_normalized("NFC", name) for name in names)
        assert {name[0].isupper() for name in names} == {language in ("en", "de", "tr")}
    labels = {row[:3]: row[3:5] for row in rows}
    assert labels["pl", 1, 3] == ("styczeń", "środa")
    assert labels["cs", 12, 4] == ("prosinec", "čtvrtek")
    assert labels["fi", 1, 1] == ("tammikuu", "maanantai")
    assert labels["fi", 7, 3] == ("heinäkuu", "keskiviikko")
    assert labels["pt", 3, 1] == ("março", "segunda-feira")
    assert labels["tr", 12, 7] == ("Aralık", "Pazar")


def test_abbreviated_names_have_no_trailing_dot(spark):
    days_df = create_df(spark, "day date", [(on("2025-06-02"),), (None,)])
    month_cols = (
        month_name("day", short=True, language=code)
        for code in ("nl", "sv", "cs", "fr")
    )
    names_df = days_df.select(day_name("day", short=True, language="de"), *month_cols)
    assert_rows(names_df, [("Mo", "jun", "jun", "čer", "juin"), [None] * 5])
