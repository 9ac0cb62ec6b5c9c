"""Unit tests for column functions, using hand-picked inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re

import pytest
from pyspark.sql.functions import lit, month, struct

from footfall.functions import numbers, parsing, periods, text
from footfall.functions.clock import Clock
from footfall.functions.columns import deduplicate_column_names, slug
from footfall.functions.dates import month_name
from footfall.functions.hashing import NULL_PLACEHOLDER, surrogate_key
from footfall.functions.periods import to_timestamp_ntz
from footfall.operators.spines import evaluate
from tests.support import parse_datetime, create_df, on, settings


@pytest.fixture(params=["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def any_zone(request, spark):
    with settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def apply_column_function(
    spark, function, values: list, data_type: str = "string"
) -> list:
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function("x")).collect()]


def assert_maps(spark, function, cases: dict, data_type: str = "string") -> None:
    assert (
        dict(zip(cases, apply_column_function(spark, function, list(cases), data_type)))
        == cases
    )


def test_safe_arithmetic(spark):
    df = create_df(
        spark, "a int, b int, c int", [(9, 2, 3), (None, 4, None), (5, 0, 1), ()]
    )
    result_df = df.select(
        numbers.safe_add("a", "b", "c"),
        numbers.safe_subtract("a", "b", "c"),
        numbers.safe_divide("a", "b"),
    )
    assert result_df.collect() == [
        (14, 4, 4.5),
        (4, -4, None),
        (6, 4, None),
        (0, 0, None),
    ]


def test_haversine_distance(spark):
    coords = [
        (0.0, 0.0, 90.0, 0.0),
        (12.0, -94.0, -12.0, 86.0),
        (1.0, 2.0, 1.0, 2.0),
        (1.0, 2.0),
    ]
    df = create_df(spark, "a double, b double, c double, d double", coords)
    km = [
        row[0]
        for row in df.select(numbers.haversine_distance(*"abcd", unit="km")).collect()
    ]
    antipodal_km = math.pi * 3961 * 1.60934
    assert km == [pytest.approx(antipodal_km / 2), pytest.approx(antipodal_km), 0, None]


def test_surrogate_key_distinguishes_null_from_empty_by_default(spark):
    fields = lit("é"), lit(None), lit(7)
    keys = evaluate(spark, surrogate_key(*fields), surrogate_key(*fields, null_as=""))
    hash_inputs = f"é-{NULL_PLACEHOLDER}-7", "é--7"
    assert list(keys) == [
        hashlib.md5(value.encode()).hexdigest() for value in hash_inputs
    ]


def test_url_parts(spark):
    cases = {
        "https://shop.example:8443/a/b/?c=d/e#f": (
            "shop.example:8443",
            "a/b/",
            "d/e#f",
        ),
        "android-app://m.example/": ("m.example", "/m.example/", None),
        "shop.example?abc=1&c=2": ("shop.example", "", "1"),
        "shop.example?c=&d=1": ("shop.example", "", None),
        "shop.example": ("shop.example", "shop.example", None),
        "": ("", "", None),
        None: (None, None, None),
    }
    assert_maps(
        spark,
        lambda x: struct(
            text.url_host(x), text.url_path(x), text.url_parameter(x, "c")
        ),
        cases,
    )


@pytest.mark.parametrize("pattern", ["[0-9]+", r"(a)\1", "x*", "B|$"])
@pytest.mark.parametrize(("start", "occurrence"), [(1, 1), (1, 3), (3, 2)])
def test_match_position_counts_code_points(spark, pattern, start, occurrence):
    texts = ["🌿🌿12aa345b6AAxx", "b\n7 aa 8 aa 9", "none", "$0\\"]

    def expected(value):
        starts = [
            match.start() for match in re.finditer(pattern, value[start - 1 :], re.I)
        ]
        return starts[occurrence - 1] + start if len(starts) >= occurrence else 0

    def position(column):
        return text.match_position(
            column, pattern, start=start, occurrence=occurrence, flags="i"
        )

    assert apply_column_function(spark, position, [*texts, None]) == [
        *map(expected, texts),
        None,
    ]


def test_is_json_object_accepts_only_a_single_valid_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]} ', '{"a":1,"a":2}', '{"a":"\\u00e9\\n"}']
    # Synthetic inputs that are deliberately malformed or are not JSON objects.
    invalid = [
        "",
        "null",
        "[]",
        "[{}]",
        '"{}"',
        '{"a":1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
        '{"a":',
    ]
    invalid += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\\q"}',
        '{"a":"\t"}',
        None,
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(spark, parsing.is_json_object, cases)


def test_integers_parse_strictly(spark):
    cases = {
        "7": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        " 7": None,
        "7.0": None,
        "": None,
    }
    assert_maps(spark, parsing.parse_int, cases)


def test_timestamps_parse_strictly(spark, any_zone):
    valid = {
        "2025-03-09 02:30:00.25 Z": parse_datetime("2025-03-09 02:30:00.25"),
        "2024-02-29 23:59:59 Z": parse_datetime("2024-02-29 23:59:59"),
    }
    invalid = ["2025-02-29 00:00:00 Z", "2025-01-01 24:00:00 Z", "2025-1-01 00:00:00 Z"]
    invalid += ["2025", "", None]
    assert_maps(
        spark,
        lambda x: parsing.parse_timestamp(x, "yyyy-MM-dd HH:mm:ss.S Z"),
        valid | dict.fromkeys(invalid),
    )


def test_time_arithmetic_ignores_session_time_zone(spark, any_zone):
    ts = to_timestamp_ntz("2025-03-09 02:30:45.12")
    assert evaluate(spark, *(periods.truncate(ts, unit) for unit in periods.UNITS)) == (
        parse_datetime("2025-03-09 02:30:45"),
        parse_datetime("2025-03-09 02:30"),
        parse_datetime("2025-03-09 02:00"),
        parse_datetime("2025-03-09"),
        parse_datetime("2025-03-03"),
        parse_datetime("2025-03-01"),
        parse_datetime("2025-01-01"),
        parse_datetime("2025-01-01"),
    )
    assert evaluate(
        spark,
        periods.timestamp_text(ts),
        periods.date_part("epoch", ts),
        periods.date_part("hour", ts),
        periods.convert_timezone(ts, "Asia/Tokyo", source="Europe/Berlin"),
    ) == (
        "2025-03-09 02:30:45.120000",
        1741487445,
        2,
        parse_datetime("2025-03-09 10:30:45.12"),
    )


def test_epoch_conversions(spark, any_zone):
    assert evaluate(
        spark,
        periods.to_epoch_seconds(to_timestamp_ntz("1969-12-31 23:59:59.5")),
        periods.from_epoch(lit(4102444800)),
        periods.from_epoch(lit(1500), "milliseconds"),
        periods.from_epoch(lit(-1), "microseconds"),
    ) == (
        -1,
        parse_datetime("2100-01-01"),
        parse_datetime("1970-01-01 00:00:01.5"),
        parse_datetime("1969-12-31 23:59:59.999999"),
    )


def test_periods_between_counts_boundaries(spark):
    start = to_timestamp_ntz("2023-12-31 23:59:59.9")
    end = to_timestamp_ntz("2024-01-01 00:00:00.1")
    forwards = evaluate(
        spark, *(periods.periods_between(start, end, u) for u in periods.UNITS)
    )
    backwards = evaluate(
        spark, *(periods.periods_between(end, start, u) for u in periods.UNITS)
    )
    assert (set(forwards), set(backwards)) == ({1}, {-1})


def test_nearest_midnight_rounds_noon_up(spark):
    cases = {
        parse_datetime("2025-01-01 11:59:59"): parse_datetime("2025-01-01"),
        parse_datetime("2025-01-01 12:00"): parse_datetime("2025-01-02"),
    }
    assert_maps(spark, periods.nearest_midnight, cases, "timestamp_ntz")


def test_fixed_clock_uses_local_dates(spark, any_zone):
    clock = Clock("2025-01-01 03:00", "America/Los_Angeles")
    expected = {
        "2024-12-31": clock.today(),
        "2024-12-30": clock.yesterday(),
        "2025-01-01": clock.tomorrow(),
        "2024-12-23": clock.last("week"),
        "2025-01-06": clock.next("week"),
        "2024-11-01": clock.last("month"),
        "2025-02-01": clock.away(2, "month"),
        "2024-12-21": clock.ago(10, "day"),
    }
    assert list(evaluate(spark, *expected.values())) == list(map(on, expected))
    month_columns = month_name(clock.last("month"), short=True), month(
        clock.next("month")
    )
    assert evaluate(spark, *month_columns) == ("Nov", 1)


def test_default_clock_returns_current_utc_time(spark, any_zone):
    (now,) = evaluate(spark, Clock().now())
    assert abs(now.replace(tzinfo=dt.UTC) - dt.datetime.now(dt.UTC)) < dt.timedelta(
        minutes=5
    )


def test_column_names_are_slugified_and_deduplicated():
    assert [slug(name) for name in ("It's A-B", "7 up", "$")] == [
        "its_a_b",
        "_7_up",
        "",
    ]
    assert deduplicate_column_names(["a", "A", "a_2", "b"]) == [
        "a",
        "A_2",
        "a_2_2",
        "b",
    ]
