"""Tests for temporal joins: comparison with a brute-force reference and boundary conditions."""

from __future__ import annotations

import calendar
import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from footfall.operators.temporal import (
    JOIN_TYPES,
    TemporalJoin,
    multi_temporal_join,
    temporal_join,
)
from footfall.plans.journeys import support_contact_purchase_history
from tests.support import (
    assert_rows,
    parse_datetime,
    create_df,
    get_physical_plan,
    write_tables,
)

UNNUMBERED_SCHEMA = (
    "activity_id string, anonymous_customer_id string, customer string, activity string, "
    "ts timestamp_ntz, revenue_impact decimal(12,2), link string, feature_json string"
)
NUMBERED_SCHEMA = (
    f"{UNNUMBERED_SCHEMA}, activity_occurrence int, activity_repeated_at timestamp_ntz"
)
ONE_MICROSECOND = dt.timedelta(microseconds=1)


def random_stream(activities=("visit", "order")) -> list[dict]:
    """Generate rows with few distinct timestamps, so ties and window boundary cases are common."""
    rng = random.Random(7)
    return [
        {
            "activity_id": f"{rng.random():.6f}-{i}",
            "anonymous_customer_id": rng.choice(["phone", "laptop", "", None]),
            "customer": rng.choice(
                ["busy", "busy", "busy", "calm", f"rare{i % 9}", None]
            ),
            "activity": rng.choice(activities),
            "ts": parse_datetime("2025-01-29")
            + dt.timedelta(
                days=rng.choice([0, 1, 2, 7, 9, 14, 30, 31, 32, 58, 59, 60, 61])
            )
            + rng.choice([0, 0, 0, 1, -1]) * ONE_MICROSECOND,
            "revenue_impact": rng.choice([None, Decimal("-2.50"), Decimal(i)]),
            "link": None,
            "feature_json": rng.choice([None, f'{{"n":{i}}}']),
        }
        for i in range(240)
    ]


def person(row: dict) -> str | None:
    return row["anonymous_customer_id"] if row["customer"] is None else row["customer"]


def place(row: dict) -> tuple:
    return row["ts"], row["activity_id"], row.get("activity_occurrence", 0)


def numbered(rows: list[dict], by) -> list[dict]:
    groups = defaultdict(list)
    for row in sorted(rows, key=place):
        groups[row["activity"], by(row)].append(row)
    return [
        row
        | {
            "activity_occurrence": index + 1,
            "activity_repeated_at": next_row and next_row["ts"],
        }
        for group in groups.values()
        for index, (row, next_row) in enumerate(zip(group, [*group[1:], None]))
    ]


def shift_timestamp(ts: dt.datetime, window: str | None, direction: int) -> dt.datetime:
    if window is None:
        return dt.datetime.max if direction > 0 else dt.datetime.min
    amount, unit = window.split()
    if unit == "days":
        return ts + direction * dt.timedelta(days=int(amount))
    year, month = divmod(ts.year * 12 + ts.month - 1 + direction * int(amount), 12)
    return ts.replace(
        year, month + 1, min(ts.day, calendar.monthrange(year, month + 1)[1])
    )


def days(start: dt.datetime | None, end: dt.datetime | None) -> int | None:
    return (end.date() - start.date()).days if start and end else None


def brute_force_join(ts, next_ts, targets: list[dict], join: TemporalJoin) -> list:
    in_scope = {
        "ever": lambda t: True,
        "before": lambda t: shift_timestamp(ts, join.window, -1) <= t < ts,
        "after": lambda t: ts < t <= shift_timestamp(ts, join.window, 1),
        "in_between": lambda t: ts < t < (next_ts or dt.datetime.max),
    }[join.scope]
    candidates = targets[:1] if join.join_type == "first_before" else targets
    matches = [target for target in candidates if in_scope(target["ts"])]
    if join.pick == "aggregate":
        timestamps = [target["ts"] for target in matches]
        revenue = sum(
            (target["revenue_impact"] or 0 for target in matches), Decimal("0.00")
        )
        max_occurrence = max(
            (target["activity_occurrence"] for target in matches), default=None
        )
        ts_range = min(timestamps, default=None), max(timestamps, default=None)
        return [len(matches), *ts_range, revenue, int(bool(matches)), max_occurrence]
    target = matches[0 if join.pick == "first" else -1] if matches else {}
    target_ts = target.get("ts")
    day_counts = {
        "ever": [],
        "before": [days(target_ts, ts)],
        "after": [days(ts, target_ts)],
        "in_between": [days(ts, target_ts), days(target_ts, next_ts)],
    }[join.scope]
    target_values = map(
        target.get, ("activity_id", "ts", "feature_json", "activity_occurrence")
    )
    return [*target_values, int(bool(matches)), *day_counts]


def brute_force_dataset(
    rows: list[dict], activity: str, joins, cohort_filter: str
) -> list[list]:
    in_cohort = {
        "all": lambda row: True,
        "first": lambda row: row["activity_occurrence"] == 1,
        "nth": lambda row: row["activity_occurrence"] == 2,
        "last": lambda row: row["activity_repeated_at"] is None,
    }[cohort_filter]
    rows = sorted(rows, key=place)
    cohort = [row for row in rows if row["activity"] == activity and in_cohort(row)]
    results = []
    for index, row in enumerate(cohort):
        later_timestamps = (
            other["ts"] for other in cohort[index + 1 :] if person(other) == person(row)
        )
        next_ts = next(later_timestamps, None)
        customer_rows = [
            other for other in rows if person(other) == person(row) is not None
        ]
        result = list(row.values())
        for join in joins:
            targets = [
                other
                for other in customer_rows
                if other["activity"] == join.target_activity
            ]
            result += brute_force_join(row["ts"], next_ts, targets, join)
        results.append(result)
    return results


@pytest.mark.parametrize(
    ("target", "window", "cohort_filter"),
    [
        ("order", None, "all"),
        ("order", "7 days", "all"),
        ("visit", "1 months", "all"),
        ("order", "1 months", "nth"),
        ("visit", None, "first"),
    ],
)
def test_all_join_types_match_brute_force_on_unnumbered_stream(
    spark, either_route, target, window, cohort_filter
):
    rows = random_stream()
    joins = [TemporalJoin(name, target, name, window) for name in JOIN_TYPES]
    stream_df = create_df(spark, UNNUMBERED_SCHEMA, rows)
    joined_df = multi_temporal_join(
        stream_df, "visit", joins, cohort_filter=cohort_filter, nth=2
    )
    assert_rows(
        joined_df,
        brute_force_dataset(numbered(rows, person), "visit", joins, cohort_filter),
    )


@pytest.mark.parametrize(
    ("target", "window", "cohort_filter"),
    [("order", None, "all"), ("order", "7 days", "all"), ("visit", "1 months", "last")],
)
def test_all_join_types_match_brute_force_on_stream_numbered_per_device(
    spark, either_route, target, window, cohort_filter
):
    rows = numbered(random_stream(), by=lambda row: row["anonymous_customer_id"])
    joins = [TemporalJoin(name, target, name, window) for name in JOIN_TYPES]
    stream_df = create_df(spark, NUMBERED_SCHEMA, rows)
    joined_df = multi_temporal_join(
        stream_df, "visit", joins, cohort_filter=cohort_filter
    )
    assert_rows(joined_df, brute_force_dataset(rows, "visit", joins, cohort_filter))


@pytest.mark.parametrize(
    "schema", [UNNUMBERED_SCHEMA, NUMBERED_SCHEMA], ids=["unnumbered", "numbered"]
)
def test_duplicate_cohort_rows_each_produce_a_result(spark, either_route, schema):
    rows = random_stream()
    rows = numbered(
        rows + [row for row in rows if row["activity"] == "visit"] * 2, person
    )
    joins = [TemporalJoin(name, "order", name, "7 days") for name in JOIN_TYPES]
    stream_df = create_df(spark, schema, rows[::-1])
    joined_df = multi_temporal_join(stream_df, "visit", joins, cohort_filter="all")
    assert_rows(joined_df, brute_force_dataset(rows, "visit", joins, "all"))


def test_support_contact_purchase_history_includes_all_join_types(spark, tmp_path):
    rows = random_stream(("contacted_support", "made_purchase"))
    joins = [
        TemporalJoin(name, "made_purchase", name, "30 days") for name in JOIN_TYPES
    ]
    report_df = support_contact_purchase_history(
        spark, write_tables(tmp_path, activity_log=rows)
    )
    assert_rows(
        report_df,
        brute_force_dataset(numbered(rows, person), "contacted_support", joins, "all"),
    )


def create_single_customer_df(spark, *events: tuple[str, str]):
    rows = [
        (f"e{n}", None, "ann", activity, parse_datetime(ts))
        for n, (activity, ts) in enumerate(events)
    ]
    return create_df(spark, UNNUMBERED_SCHEMA, rows)


def test_first_before_has_no_match_when_earliest_target_precedes_window(spark):
    stream_df = create_single_customer_df(
        spark, ("ad", "2025-01-01"), ("ad", "2025-02-27"), ("order", "2025-03-01")
    )
    join = TemporalJoin("ad", "ad", "first_before", "7 day")
    joined_df = multi_temporal_join(stream_df, "order", [join])
    assert_rows(
        joined_df.select("ad_occurred", "ad_activity_id", "days_since_ad"),
        [(0, None, None)],
    )


def test_one_month_lookback_clamps_to_last_day_of_february(spark):
    stream_df = create_single_customer_df(
        spark,
        ("ad", "2025-02-28 09:59:59.999999"),
        ("ad", "2025-02-28 10:00:00"),
        ("ad", "2025-03-31 10:00:00"),
        ("order", "2025-03-31 10:00:00"),
    )
    joined_df = temporal_join(
        stream_df, "order", "ad", "aggregate_before", window="1 month"
    )
    assert_rows(joined_df.select("target_count", "max_target_occurrence"), [(1, 2)])


@pytest.mark.parametrize("no_window", [None, "all", "unlimited"])
def test_days_are_counted_by_calendar_date(spark, no_window):
    stream_df = create_single_customer_df(
        spark, ("visit", "2025-01-01 23:00"), ("order", "2025-01-02 01:00")
    )
    joined_df = temporal_join(
        stream_df, "visit", "order", "first_after", window=no_window
    )
    assert_rows(joined_df.select("days_to_target"), [(1,)])


def test_all_join_types_share_one_shuffle_without_a_join_operator(spark):
    joins = [TemporalJoin(name, "order", name, "7 days") for name in JOIN_TYPES]
    stream_df = create_df(spark, UNNUMBERED_SCHEMA, random_stream())
    plan = get_physical_plan(
        multi_temporal_join(stream_df, "visit", joins, cohort_filter="all")
    )
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


@pytest.mark.parametrize("join_type", ["first_ever", "last_ever", "first_before"])
def test_time_independent_targets_are_partially_aggregated_before_shuffle(
    spark, join_type
):
    stream_df = create_df(spark, UNNUMBERED_SCHEMA, random_stream())
    plan = get_physical_plan(temporal_join(stream_df, "visit", "order", join_type))
    assert "partial_min_by" in plan or "partial_max_by" in plan


@pytest.mark.parametrize(
    "arguments",
    [
        {"join_type": "nearest"},
        {"join_type": "first_after", "cohort_filter": "second"},
        {"join_type": "first_after", "window": "7"},
        {"join_type": "first_after", "window": "7 fortnights"},
    ],
)
def test_invalid_arguments_are_rejected(spark, arguments):
    with pytest.raises(ValueError):
        temporal_join(create_single_customer_df(spark), "visit", "order", **arguments)


def test_join_names_must_be_unique_ignoring_case(spark):
    joins = [TemporalJoin(name, "order", "first_after") for name in ("next", "Next")]
    with pytest.raises(ValueError, match="name of its own"):
        multi_temporal_join(create_single_customer_df(spark), "visit", joins)
