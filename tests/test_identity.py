"""Identity windows, resolution, incremental upkeep and clusters."""

from __future__ import annotations

import random
import re

import pytest

from footfall.operators import identity
from footfall.plans import identity as jobs
from footfall.plans.invariants import identity_layer_tests, build_identity_checks
from footfall.quality.suite import build_report
from footfall.sources.tables import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows,
    parse_datetime,
    with_row_counter,
    data_dir,
    create_df,
    get_physical_plan,
    write_tables,
)

EVENTS_SCHEMA = "anonymous_customer_id string, customer string, ts timestamp_ntz, activity_id string"


def login(
    customer: str, ts: str, received: str | None = None, device: str = "d"
) -> dict:
    return {
        "uuid": f"{device} {customer} {ts}",
        "event": "$identify",
        "distinct_id": device,
        "hash_email": customer,
        "ts": parse_datetime(ts),
        "received_at": parse_datetime(received or ts),
    }


@pytest.fixture(scope="module")
def layer(spark, tmp_path_factory):
    """The events, summary and windows of two devices that have a customer in common."""
    logins = [
        login(name, f"2025-01-0{day}") for day, name in enumerate("aaabc", start=1)
    ]
    logins.append(login("a", "2025-01-09", device="e"))
    folder = write_tables(tmp_path_factory.mktemp("layer"), event_data=logins)
    builders = (
        jobs.identity_events,
        jobs.identity_change_detector,
        jobs.identity_time_windows,
    )
    return [build(spark, folder) for build in builders]


@pytest.mark.parametrize("copies", [0, 30])
def test_identity_events_are_read_once_to_be_numbered(spark, as_if_large, copies):
    pairs = [("d", "ann"), ("", ""), (None, None)]
    events = [(*pair, parse_datetime("2025-01-01"), None, "identify") for pair in pairs]
    rows, read = with_row_counter(
        create_df(spark, f"{EVENTS_SCHEMA}, activity string", events * copies)
    )
    expected = [(*event, number + 1) for event in events for number in range(copies)]
    assert_rows(identity.number_identity_events(rows), expected)
    assert read.value == len(expected)


def test_rows_stored_for_resolution_are_read_by_folder(spark, layer):
    noon = parse_datetime("2025-01-01 12:00")
    rows = create_df(
        spark, EVENTS_SCHEMA, [("d", None, noon, "1"), ("d", "b", noon, "2")]
    )
    resolved = identity.resolve_customers(
        identity.materialize_for_resolution(rows), layer[2]
    )
    assert (
        len(re.findall(r"PartitionFilters: \[[^]]*_open", get_physical_plan(resolved)))
        == 2
    )
    assert_rows(resolved.select("activity_id", "customer"), [("1", "a"), ("2", "b")])


def test_a_device_that_returns_to_its_first_customer_stays_with_the_second(
    spark, either_route
):
    logins = [("ann", "2025-01-01"), ("bob", "2025-01-02 12:00"), ("ann", "2025-01-03")]
    events = create_df(
        spark, EVENTS_SCHEMA, [("d", who, parse_datetime(ts), ts) for who, ts in logins]
    )
    cases = [
        ("d", None, "1970-01-01", None),
        ("d", None, "2020-01-01", "ann"),
        ("d", None, "2025-01-02 11:30", "ann"),
        ("d", None, "2025-01-02 11:30:00.000001", "bob"),
        ("d", None, "2200-01-01", "bob"),
        ("d", None, "2200-01-02", None),
        ("d", "", "2025-01-05", ""),
        ("other", None, "2025-01-05", None),
        (None, None, "2025-01-05", None),
    ]
    rows = [
        (device, own, parse_datetime(ts), str(n))
        for n, (device, own, ts, _) in enumerate(cases)
    ]
    windows = identity.build_ownership_windows(events)
    resolved = identity.resolve_customers(
        create_df(spark, EVENTS_SCHEMA, rows * 10), windows
    )
    expected = [(str(n), case[-1]) for n, case in enumerate(cases)]
    assert_rows(resolved.select("activity_id", "customer"), expected * 10)


def test_the_identity_layer_passes_its_own_tests(spark, either_route, tmp_path):
    outcome = identity_layer_tests(
        spark, write_tables(tmp_path, **generate_edge_case_tables(seed=4))
    )
    assert_rows(outcome.select("status"), [("pass",)] * 10)


@pytest.mark.parametrize(
    ("table", "damage", "failing"),
    [
        (0, "identity_sequence = 2", {"sequential", "matches_events"}),
        (
            0,
            "identity_sequence = 1 AND ts < '2025-01-02'",
            {"starts_at_one", "matches_events"},
        ),
        (0, "anonymous_customer_id = 'e'", {"has_event", "matches_events"}),
        (2, "anonymous_customer_id = 'e'", {"has_window"}),
        (2, "identity_timestamp < '2025-01-02'", {"has_window", "covers_the_past"}),
        (2, "customer = 'b'", {"has_window", "gapless"}),
        (2, "customer = 'c'", {"has_window", "covers_the_future"}),
        (1, None, {"unique", "matches_events"}),
        (2, None, {"unique_per_device", "gapless"}),
    ],
)
def test_the_identity_layer_tests_notice_lost_or_doubled_rows(
    layer, table, damage, failing
):
    tables, rows = list(layer), layer[table]
    tables[table] = rows.where(f"NOT ({damage})") if damage else rows.union(rows)
    outcome = build_report(build_identity_checks(*tables)).collect()
    assert {row.test_name for row in outcome if row.status == "fail"} == failing


def test_the_high_water_mark_misses_late_events_but_the_exact_update_does_not(
    spark, tmp_path
):
    first = [login("ann", "2025-02-20")]
    later = [
        login("bob", "2025-03-28"),
        login("cy", "2025-02-01", received="2025-03-02", device="late"),
    ]
    folders = [
        write_tables(tmp_path / "february", event_data=first),
        write_tables(tmp_path / "april", event_data=first + later),
    ]

    def after_both_runs(job):
        return [job(spark, folder, f"{tmp_path}/{job.__name__}") for folder in folders][
            -1
        ]

    shown = identity.DEVICE_COLUMN, "customers"
    by_mark = after_both_runs(jobs.identity_change_detector_incremental)
    assert_rows(by_mark.select(*shown), [("d", "bob")])
    exact = after_both_runs(jobs.identity_summary_late_arrivals)
    assert_rows(exact.select(*shown), [("d", "ann, bob"), ("late", "cy")])
    windows = after_both_runs(jobs.identity_time_windows_incremental)
    ends = [
        ("ann", parse_datetime("2025-03-27 23:30")),
        ("bob", parse_datetime("2200-01-01")),
    ]
    assert_rows(windows.select("customer", "window_end"), ends)


def test_one_call_makes_a_stream_of_any_standard_rows(spark, either_route):
    log = [
        {"activity_id": "1", "activity": "view", "ts": parse_datetime("2025-01-01")},
        {
            "activity_id": "2",
            "activity": "login",
            "ts": parse_datetime("2025-01-02"),
            "customer": "ann",
        },
        {
            "activity_id": "3",
            "activity": "view",
            "ts": parse_datetime("2025-01-03"),
            "customer": "ann",
        },
    ]
    rows = create_df(
        spark,
        SCHEMAS["activity_log"],
        [{identity.DEVICE_COLUMN: "d", **row} for row in log],
    )
    windows = identity.build_ownership_windows(identity.collect_identity_events([rows]))
    stream = identity.build_activity_stream(rows, windows)
    assert stream.columns == [
        *rows.columns,
        "activity_occurrence",
        "activity_repeated_at",
    ]
    assert_rows(
        stream.select("activity_id", "customer", *stream.columns[-2:]),
        [
            ("1", "ann", 1, parse_datetime("2025-01-03")),
            ("2", "ann", 1, None),
            ("3", "ann", 2, None),
        ],
    )
    with pytest.raises(ValueError, match="link"):
        identity.build_activity_stream(rows.drop("link"), windows)


@pytest.mark.parametrize(
    "job",
    [
        jobs.identity_change_detector_incremental,
        jobs.identity_summary_late_arrivals,
        jobs.identity_time_windows_incremental,
    ],
)
def test_repeating_an_update_changes_nothing(spark, tmp_path, job):
    first = job(spark, data_dir("sf0.001"), str(tmp_path)).collect()
    assert_rows(job(spark, data_dir("sf0.001"), str(tmp_path)), first)


def test_clusters_span_long_chains_and_hubs(spark, either_route):
    names = [f"c{number:03}" for number in random.Random(2).sample(range(300), 300)]
    chain = [(f"d{n}", name) for n in range(299) for name in names[n : n + 2]]
    hub = [("hub", f"h{number:03}") for number in range(200)]
    events = create_df(
        spark, EVENTS_SCHEMA, [*chain, *hub, *hub, ("c000", ""), ("", "hub")]
    )
    clusters = jobs.cluster_identities(events)
    assert_rows(
        clusters.groupBy("cluster_id", "cluster_customers", "cluster_devices").count(),
        [
            ("c000", 300, 299, 599),
            ("h000", 200, 1, 201),
            ("", 1, 1, 2),
            ("hub", 1, 1, 2),
        ],
    )
