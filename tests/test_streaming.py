"""Tests that streaming jobs match a full rebuild despite out-of-order data and crashes."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from footfall.plans.sql import load_sql
from footfall.sources.tables import BATCH_BYTES_SETTING
from footfall.storage import table as table_module
from footfall.storage.table import Table
from footfall.streaming.activities import (
    ActivityOccurrences,
    HourlyActivities,
    SessionConversions,
)
from footfall.streaming.identity import DeviceSummaries, ResolvedPageViews
from footfall.streaming.ingest import FileIngest
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows,
    parse_datetime,
    with_row_counter,
    create_df,
    run_sql,
    settings,
    write_files,
    write_table,
    write_tables,
)
from tests.test_identity import EVENTS_SCHEMA, login

NUM_DELIVERIES = 3
TABLES = generate_edge_case_tables(seed=2)
ACTIVITY_BY_EVENT = {"$pageview": "viewed_page", "$identify": "identify"}


def distinct_events(*event_names: str) -> list[dict]:
    events = {row["uuid"]: row for row in TABLES["event_data"]}.values()
    return [row for row in events if row["event"] in event_names and row["ts"]]


def hourly_activities(_: str) -> list[tuple]:
    total_counts = Counter()
    anonymous_counts = Counter()
    for row in distinct_events(*ACTIVITY_BY_EVENT):
        key = (
            row["ts"].replace(minute=0, second=0, microsecond=0),
            ACTIVITY_BY_EVENT[row["event"]],
        )
        total_counts[key] += 1
        anonymous_counts[key] += row["hash_email"] is None
    return [(*key, total_counts[key], anonymous_counts[key]) for key in total_counts]


def numbered_log(folder: str, columns: str) -> list[tuple]:
    return run_sql(
        folder, f"SELECT {columns} FROM ({load_sql('numbered_log')}) ORDER BY ALL"
    )[1]


def activity_occurrences(folder: str) -> list[tuple]:
    columns = (
        "activity_id, activity, join_key, ts, activity_occurrence, activity_repeated_at"
    )
    return numbered_log(folder, columns)


def session_conversions(folder: str) -> list[tuple]:
    activity_log = numbered_log(
        folder, "activity, join_key, ts, activity_id, revenue_impact"
    )
    conversions = []
    for activity, join_key, ts, session_id, _ in activity_log:
        if activity == "started_session" and join_key is not None:
            conversions += [
                (session_id, join_key, ts, purchase_id, purchase_ts, revenue)
                for *group_key, purchase_ts, purchase_id, revenue in activity_log
                if group_key == ["made_purchase", join_key]
                and 0 < (purchase_ts - ts).total_seconds() <= 3600
            ][:1]
    return conversions


def device_summaries(folder: str) -> list[tuple]:
    return run_sql(folder, load_sql("identity_change_detector"))[1]


def resolved_page_views(folder: str) -> list[tuple]:
    windows = run_sql(folder, load_sql("identity_time_windows"))[1]

    def resolve_customer(view: dict) -> str | None:
        matching_customers = (
            customer
            for device, customer, _, start, end in windows
            if device == view["distinct_id"] and start < view["ts"] <= end
        )
        return (
            next(matching_customers, None)
            if view["hash_email"] is None
            else view["hash_email"]
        )

    views = distinct_events("$pageview")
    return [
        (view["uuid"], view["distinct_id"], resolve_customer(view), view["ts"])
        for view in views
    ]


def crash_after_first_write(job, monkeypatch) -> None:
    original_add = Table.add

    def write_then_crash(table, df):
        original_add(table, df)
        raise RuntimeError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(Table, "add", write_then_crash)
        job.catch_up()


@pytest.mark.parametrize(
    ("job_type", "rebuild"),
    [
        (HourlyActivities, hourly_activities),
        (ActivityOccurrences, activity_occurrences),
        (SessionConversions, session_conversions),
        (DeviceSummaries, device_summaries),
        (ResolvedPageViews, resolved_page_views),
    ],
)
def test_job_matches_full_rebuild_after_out_of_order_data_and_crash(
    spark, either_route, tmp_path, monkeypatch, job_type, rebuild
):
    for batch_index in range(NUM_DELIVERIES):
        for name, rows in TABLES.items():
            shuffled = random.Random(0).sample(rows, len(rows))
            path = tmp_path / "inbox" / name / f"{batch_index}.parquet"
            write_table(path, name, shuffled[batch_index::NUM_DELIVERIES])
        job = job_type(spark, f"{tmp_path}/inbox", f"{tmp_path}/job", shards=3)
        if batch_index == 1:
            crash_after_first_write(job, monkeypatch)
        job.catch_up()
    expected = rebuild(write_tables(tmp_path / "whole", **TABLES))
    assert expected
    assert_rows(job.read(), expected)


def test_files_of_any_age_are_ingested_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch
):
    input_dir = write_files(
        tmp_path / "in", {"x/a.json": ["{}", "", "no", "{}"], "b.json.tmp": ["{}"]}
    )
    job = FileIngest(spark, input_dir, f"{tmp_path}/job")
    job.catch_up()
    write_files(tmp_path / "in", {"y/b.json": ["[]", ' {"é": 1} ']})
    old_mtime = 1_000_000_000
    os.utime(tmp_path / "in/y/b.json", (old_mtime, old_mtime))
    crash_after_first_write(job, monkeypatch)
    query = job.start(every="1 second")
    query.processAllAvailable()
    query.stop()
    assert_rows(
        job.read().where("copied_at IS NOT NULL").drop("copied_at"),
        [("x/a.json", 1, "{}"), ("x/a.json", 4, "{}"), ("y/b.json", 2, ' {"é": 1} ')],
    )


class JobSpy:
    """Run a job on test batches, recording the partitions read and row counts written per table."""

    def __init__(self, spark, tmp_path, monkeypatch, job_type) -> None:
        self.job = job_type(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")
        self._inbox = tmp_path / "inbox"
        self._deliveries = 0
        original_read = Table.read
        original_add = Table.add

        def spy_read(table, narrow=None, folders=None):
            self.read[os.path.basename(table.path)] |= (
                {"all"} if folders is None else folders
            )
            return original_read(table, narrow, folders)

        def spy_add(table, df):
            written_df = original_add(table, df)
            self.written[os.path.basename(table.path)] += written_df.count()
            return written_df

        monkeypatch.setattr(Table, "read", spy_read)
        monkeypatch.setattr(Table, "add", spy_add)

    def deliver(self, **tables: list[dict]) -> None:
        self.read, self.written = defaultdict(set), Counter()
        self._deliveries += 1
        for name in ("event_data", "payment_data", "activity_log"):
            path = self._inbox / name / f"{self._deliveries}.parquet"
            write_table(path, name, tables.get(name, []))
        self.job.catch_up()


def page_view(ts: str, device: str = "d") -> dict:
    return {**login("", ts, device=device), "event": "$pageview", "hash_email": None}


def test_login_rewrites_only_views_whose_customer_changes(spark, tmp_path, monkeypatch):
    spy = JobSpy(spark, tmp_path, monkeypatch, ResolvedPageViews)
    views = [
        page_view(f"2025-01-0{day} {hour}:00")
        for day in range(1, 6)
        for hour in (10, 20)
    ]
    spy.deliver(event_data=[*views, login("ann", "2025-01-01")])
    spy.deliver(event_data=[login("bob", "2025-02-01")])
    assert (spy.read["views"], spy.written["views"]) == (set(), 0)
    spy.deliver(event_data=[login("cy", "2025-01-04 12:00")])
    assert (spy.read["views"], spy.written["views"]) == (
        {"2025-01-04", "2025-01-05"},
        3,
    )


def test_batch_of_logins_and_views_is_scanned_once(spark, tmp_path):
    noon = parse_datetime("2025-01-01 12:00")
    rows = [("d", "ann", noon, "1", "identify"), ("d", None, noon, "2", "viewed_page")]
    batch_df, rows_read = with_row_counter(
        create_df(spark, f"{EVENTS_SCHEMA}, activity string", rows)
    )
    job = ResolvedPageViews(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")
    job.apply(batch_df, 0)
    assert_rows(job.read(), [("2", "d", "ann", noon)])
    assert rows_read.value == len(rows)


def test_views_with_nulls_and_empty_strings_are_kept_and_deduplicated(
    spark, tmp_path, monkeypatch
):
    spy = JobSpy(spark, tmp_path, monkeypatch, ResolvedPageViews)
    # Synthetic page views as (device, source customer, expected resolved customer).
    cases = [("d", None, "ann"), ("d", "", ""), ("", None, ""), (None, None, None)]
    views = [
        {
            **page_view("2025-01-02", device),
            "uuid": str(i),
            "hash_email": source_customer,
        }
        for i, (device, source_customer, _) in enumerate(cases)
    ]
    logins = [
        login(customer, "2025-01-01", device=device)
        for device, customer in [("d", "ann"), ("", "")]
    ]
    ignored_events = [
        login("cy", "2025-01-01", device=None),
        {**page_view("2025-01-03"), "ts": None},
    ]
    for batch in (views * 2, ignored_events, logins * 2 + views[:2]):
        spy.deliver(event_data=batch)
    expected = [
        (str(i), device, customer) for i, (device, _, customer) in enumerate(cases)
    ]
    assert_rows(spy.job.read().drop("ts"), expected)


def test_day_index_skips_merge_on_read(spark, tmp_path, monkeypatch):
    spy = JobSpy(spark, tmp_path, monkeypatch, ResolvedPageViews)
    for hour in (10, 20):
        spy.deliver(event_data=[page_view(f"2025-01-01 {hour}:00")])
    with mock.patch.object(
        table_module, "_newest", wraps=table_module._newest
    ) as mock_merge:
        spy.deliver(event_data=[login("ann", "2025-01-02")])
    merge_keys = [call.args[1] for call in mock_merge.call_args_list]
    assert spy.job.table.key in merge_keys
    assert spy.job.anonymous_days.key not in merge_keys
    assert spy.written["views"] == 2
    assert_rows(spy.job.read().select("customer"), [("ann",)] * 2)


def test_late_event_adds_only_its_date_partition_to_the_scan(
    spark, tmp_path, monkeypatch
):
    spy = JobSpy(spark, tmp_path, monkeypatch, HourlyActivities)
    spy.deliver(event_data=[page_view(f"2025-0{month}-01") for month in (1, 2, 3)])
    spy.deliver(event_data=[page_view("2025-01-01"), page_view("2025-03-02")])
    assert spy.read == {"seen": {"2025-01-01", "2025-03-02"}, "hours": {"2025-03-01"}}


def test_occurrence_numbering_reads_history_only_for_late_rows(
    spark, tmp_path, monkeypatch
):
    def make_visits(*days: int) -> list[dict]:
        common_fields = {"activity": "visit", "customer": "ann"}
        return [
            {
                **common_fields,
                "activity_id": str(day),
                "ts": parse_datetime(f"2025-01-{day}"),
            }
            for day in days
        ]

    spy = JobSpy(spark, tmp_path, monkeypatch, ActivityOccurrences)
    spy.deliver(activity_log=make_visits(10, 12, 20))
    spy.deliver(activity_log=make_visits(25))
    assert (spy.read["activities"], spy.written["activities"]) == (set(), 2)
    spy.deliver(activity_log=make_visits(18))
    assert spy.read["activities"] == {"2025-01-12", "2025-01-20", "2025-01-25"}
    occurrences_df = spy.job.read().select("activity_occurrence", "activity_id")
    assert_rows(occurrences_df, enumerate(["10", "12", "18", "20", "25"], start=1))


def test_login_reads_one_shard_of_device_summaries(spark, tmp_path, monkeypatch):
    spy = JobSpy(spark, tmp_path, monkeypatch, DeviceSummaries)
    spy.deliver(
        event_data=[login("ann", "2025-01-01", device=device) for device in "abcd"]
    )
    spy.deliver(event_data=[login("ann", "2025-01-02")])
    assert [len(shards - {"all"}) for shards in spy.read.values()] == [1, 1]
    assert spy.written == {"tallies": 1, "devices": 1}
    assert spy.job.tallies.read().count() == 4
    with pytest.raises(ValueError, match="32 shards"):
        DeviceSummaries(spark, spy.job.inbox, spy.job.folder, shards=8).catch_up()


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {f"{name}.json": ["{}"] for name in "abc"})
    job = FileIngest(spark, input_dir, f"{tmp_path}/job")
    with settings(spark, {BATCH_BYTES_SETTING: "4"}):
        job.catch_up()
    assert job.read().count() == len(list(tmp_path.glob("job/records/v*"))) == 3
