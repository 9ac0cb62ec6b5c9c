"""Week-based date attributes and localized weekday and month names.

Non-ISO weeks run from Sunday to Saturday, ISO weeks from Monday to Sunday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    concat,
    date_add,
    date_sub,
    dayofweek,
    dayofyear,
    isnotnull,
    lit,
    lpad,
    regexp_replace,
    rtrim,
    struct,
    to_csv,
    to_date,
    weekday,
    weekofyear,
    when,
    year,
)

from footfall.functions.columns import ColumnOrName
from footfall.functions.periods import first_day, last_day

LANGUAGES = (
    "en",
    "nl",
    "de",
    "fr",
    "es",
    "it",
    "pt",
    "pl",
    "da",
    "sv",
    "tr",
    "cs",
    "fi",
)

# Overrides for the locale data, as (regex, replacement) pairs: strip the Finnish weekday suffix
# meaning 'on', truncate Swedish months to three letters, and change the Czech abbreviation of June.
_LOCALE_OVERRIDES = {
    ("fi", "EEEE"): ("na$", ""),
    ("sv", "LLL"): ("^(...).+", "$1"),
    ("cs", "LLL"): ("čvn", "čer"),
}


def day_of_week(date: ColumnOrName, *, iso: bool = True) -> Column:
    """Return the weekday number (1-7), starting from Monday if `iso`, otherwise from Sunday."""
    return weekday(date) + 1 if iso else dayofweek(date)


def week_start(date: ColumnOrName) -> Column:
    """Return the Sunday on or before `date`."""
    return date_sub(date, dayofweek(date) - 1)


def week_end(date: ColumnOrName) -> Column:
    """Return the Saturday on or after `date`."""
    return date_add(week_start(date), 6)


def week_of_year(date: ColumnOrName) -> Column:
    """Return the 1-based week number, counting seven-day periods from 1 January."""
    return ceil(dayofyear(date) / 7).cast("int")


def iso_week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before `date`."""
    return first_day(date, "week")


def iso_week_end(date: ColumnOrName) -> Column:
    """Return the Sunday on or after `date`."""
    return last_day(date, "week")


def iso_year_week(date: ColumnOrName) -> Column:
    """Format the ISO week, e.g. '2025-W01'. A week belongs to the year of its Thursday."""
    thursday = date_add(iso_week_start(date), 3)
    week = lpad(weekofyear(date).cast("string"), 2, "0")
    return concat(year(thursday).cast("string"), lit("-W"), week)


def day_name(
    date: ColumnOrName, *, short: bool = False, language: str = "en"
) -> Column:
    """Return the weekday name in one of `LANGUAGES`."""
    return _format_localized_name(date, "EEE" if short else "EEEE", language)


def month_name(
    date: ColumnOrName, *, short: bool = False, language: str = "en"
) -> Column:
    """Return the standalone (nominative) month name in one of `LANGUAGES`."""
    return _format_localized_name(date, "LLL" if short else "LLLL", language)


def _format_localized_name(date: ColumnOrName, pattern: str, language: str) -> Column:
    """Format a name using the JVM's Unicode locale data, stripping any trailing period.

    Uses `to_csv` because the CSV writer is the only Spark date formatter that accepts a locale.
    """
    if language not in LANGUAGES:
        raise ValueError(
            f"Unknown language {language!r}; choose from {', '.join(LANGUAGES)}"
        )
    formatted = to_csv(
        struct(to_date(date)), {"dateFormat": pattern, "locale": language}
    )
    if (language, pattern) in _LOCALE_OVERRIDES:
        formatted = regexp_replace(formatted, *_LOCALE_OVERRIDES[language, pattern])
    return when(isnotnull(date), rtrim(formatted, lit(".")))
