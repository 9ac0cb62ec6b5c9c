"""Test intended report behaviour against hand-computed results, not another implementation."""

from __future__ import annotations

import pytest

from footfall.operators.snapshots import update_scd2_snapshot
from footfall.plans.calendars import recent_hourly_traffic
from footfall.plans.customers import purchase_frequency
from footfall.plans.journeys import shop_purchase_browsing
from footfall.plans.reconciliation import ledger_sign_off
from footfall.quality.keys import find_inconsistent_casing
from footfall.storage.table import Table
from tests.support import (
    assert_rows,
    parse_datetime,
    create_df,
    get_physical_plan,
    write_tables,
)


def test_purchase_frequency_includes_max_purchase_count(spark, tmp_path):
    buyers = ["heavy"] * 186 + ["light"]
    log = [{"activity": "made_purchase", "customer": name} for name in buyers]
    report_df = purchase_frequency(spark, write_tables(tmp_path, activity_log=log))
    assert report_df.count() == 186
    assert_rows(report_df.where("person_count > 0"), [(1, 1, 0.5), (186, 1, 0.5)])


def test_anonymous_views_are_attributed_to_device_owner_purchase(spark, tmp_path):
    web_events = [
        {
            "user_id": "d",
            "event_type": "viewed_product",
            "ts": parse_datetime("2025-01-01"),
        },
        {
            "user_id": "other",
            "event_type": "viewed_product",
            "ts": parse_datetime("2025-01-01"),
        },
        {
            "user_id": "d",
            "event_type": "made_purchase",
            "ts": parse_datetime("2025-01-05"),
            "customer": "ann",
        },
    ]
    report_df = shop_purchase_browsing(
        spark, write_tables(tmp_path, web_events=web_events)
    )
    assert_rows(report_df.select("join_key", "target_count"), [("ann", 1)])


def test_empty_ledger_fails_control_totals(spark, tmp_path):
    payments = [{"unique_id": "1", "email": "ann", "total_amount": 5}]
    report_df = ledger_sign_off(spark, write_tables(tmp_path, payment_data=payments))
    status = dict(report_df.select("test_name", "status").collect())
    assert (status["same_totals"], status["same_content"]) == ("fail", "warn")


@pytest.mark.parametrize(
    ("zone", "as_of", "events", "local_hours"),
    [
        (
            "America/Los_Angeles",
            "2025-03-09 11:00",
            ["10:59", "11:00"],
            [(0, 0), (1, 0), (3, 1)],
        ),
        (
            "America/Los_Angeles",
            "2024-11-03 09:30",
            ["08:10", "09:10"],
            [(0, 0), (1, 1), (1, 1)],
        ),
        (
            "Asia/Kolkata",
            "2025-01-01 20:00",
            ["18:29", "18:30", "19:29"],
            [(0, 2), (1, 0)],
        ),
    ],
)
def test_hourly_traffic_handles_dst_and_half_hour_offsets(
    spark, tmp_path, zone, as_of, events, local_hours
):
    rows = [{"ts": parse_datetime(f"{as_of[:10]} {time}")} for time in events]
    input_dir = write_tables(tmp_path, event_data=rows)
    traffic_df = recent_hourly_traffic(
        spark, input_dir, parse_datetime(as_of), zone, days=0
    )
    assert (
        "GreaterThanOrEqual(ts"
        in get_physical_plan(traffic_df).partition("PushedFilters")[2]
    )
    assert_rows(traffic_df.selectExpr("hour(date_hour)", "event_count"), local_hours)


def test_casing_check_is_locale_independent(spark):
    paths_df = create_df(spark, "path string", [("/ÜI",), ("/üi",)])
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        violations = find_inconsistent_casing(paths_df.repartition(1), "path").collect()
    finally:
        locale.setDefault(original_locale)
    assert [(row.lower_value, row.spelling_count) for row in violations] == [("/üi", 2)]


def test_scd2_snapshot_adds_version_only_when_tracked_column_changes(spark, tmp_path):
    history = Table(spark, str(tmp_path), key=["name", "valid_from"])
    january, february, march = (
        parse_datetime(f"2025-0{month}-01") for month in (1, 2, 3)
    )

    def run_snapshot(run_time, *rows):
        current_df = create_df(spark, "name string, plan string, untracked int", rows)
        update_scd2_snapshot(history, current_df, ["name"], ["plan"], run_time)

    run_snapshot(january, ("ann", None, 1), ("bob", "solo", 1))
    run_snapshot(february, ("ann", None, 2), ("bob", "team", 2), ("cy", None, 2))
    for _ in range(2):
        run_snapshot(march, ("ann", "", 3), ("bob", "solo", 3))
    assert_rows(
        history.read(),
        [
            ("ann", january, march, None),
            ("ann", march, None, ""),
            ("bob", january, february, "solo"),
            ("bob", february, march, "team"),
            ("bob", march, None, "solo"),
            ("cy", february, None, None),
        ],
    )
    with pytest.raises(ValueError, match="already reaches"):
        run_snapshot(february, ("ann", "firm", 4))
