"""Tests for tie-breaking and boundary conditions in the activity log reports."""

from __future__ import annotations

import json

from footfall.plans import attribution, customers
from tests.support import assert_rows, parse_datetime, on, write_tables


def activity(name: str, ts: str, customer: str | None = "ann", **columns: str) -> dict:
    row_id = f"{customer} {name} {ts}"
    return {
        "activity_id": row_id,
        "customer": customer,
        "activity": name,
        "ts": parse_datetime(ts),
    } | columns


def click(channel: str, ts: str, customer: str | None = "ann") -> dict:
    features = json.dumps({"utm_source": channel})
    return activity(
        "clicked_campaign", ts, customer, activity_id=channel, feature_json=features
    )


def test_attribution_breaks_timestamp_ties_by_activity_id(spark, tmp_path):
    log = [
        *(click(channel, "2025-01-01") for channel in ("b", "d", "a", "c")),
        click("not earlier", "2025-01-02"),
        activity("made_purchase", "2025-01-02"),
        click("nobody's", "2025-01-01", customer=None),
        activity("made_purchase", "2025-01-02", customer=None),
    ]
    report_df = attribution.attribution_analysis(
        spark, write_tables(tmp_path, activity_log=log)
    )
    assert_rows(
        report_df.drop("revenue"),
        [
            ("first_touch", "a", 1),
            ("last_touch", "d", 1),
            ("first_touch", "direct", 1),
            ("last_touch", "direct", 1),
        ],
    )


def test_funnel_steps_must_be_strictly_ordered_and_within_a_week(spark, tmp_path):
    start, next_day = "2025-01-06", "2025-01-07"
    journeys = {
        "just in time": [start, next_day, "2025-01-08", "2025-01-13"],
        "just too late": [start, next_day, "2025-01-08", "2025-01-13 00:00:00.000001"],
        "simultaneous cart": [start, next_day, next_day, "2025-01-09"],
        None: [start, next_day, "2025-01-08", "2025-01-09"],
    }
    log = [
        activity(step, ts, customer)
        for customer, timestamps in journeys.items()
        for step, ts in zip(customers.FUNNEL_STEPS, timestamps)
    ]
    report_df = customers.purchase_funnel(
        spark, write_tables(tmp_path, activity_log=log)
    )
    assert_rows(report_df, [(on(start), 4, 3, 2, 1, 7 * 86_400.0)])


def test_customer_active_exactly_thirty_days_ago_is_not_churned(spark, tmp_path):
    last_sessions = {
        "stayed": "2025-03-02",
        "left": "2025-03-01 23:59:59",
        "never": "2025-02-20",
    }
    log = [activity("signed_up", "2025-02-20", customer) for customer in last_sessions]
    log += [
        activity("started_session", ts, customer)
        for customer, ts in last_sessions.items()
    ]
    report_df = customers.churn_analysis(
        spark, write_tables(tmp_path, activity_log=log)
    )
    assert_rows(report_df, [(on("2025-02-01"), False, 3, 2, 2 / 3, 9.0)])


def test_retention_includes_inactive_weeks_and_counts_only_post_signup_sessions(
    spark, tmp_path
):
    sessions = [
        "2025-03-03",
        "2025-03-19",
        "2025-03-30 23:59",
        "2025-03-24",
        "2025-04-01",
    ]
    log = [
        activity("signed_up", "2025-03-19"),
        activity("signed_up", "2025-03-23", "bob"),
    ]
    log += [activity("started_session", ts) for ts in sessions]
    report_df = customers.weekly_retention(
        spark, write_tables(tmp_path, activity_log=log)
    )
    week = on("2025-03-17")
    assert_rows(
        report_df, [(week, 0, 2, 0, 0.0), (week, 1, 2, 1, 0.5), (week, 2, 2, 0, 0.0)]
    )
