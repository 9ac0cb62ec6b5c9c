"""Tests for the end-to-end build and the CLI."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, to_date

from footfall.cli import main
from footfall.plans.build import MERGES, STEPS, Build
from footfall.plans.sql import load_sql
from footfall.plans.staging import staging_tests
from footfall.storage.scratch import is_file_backed
from footfall.storage.table import Table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    on,
    write_files,
    write_tables,
)
from tests.test_identity import login


def test_build_resumes_from_failed_model(spark, tmp_path, monkeypatch):
    folder = data_dir("sf0.001")
    build = Build(spark, folder, str(tmp_path))
    stream_step = STEPS["activity_stream_build"]
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        failing_filter = assert_true(col("activity_occurrence") < 5).isNull()
        patch.setitem(
            STEPS,
            "activity_stream_build",
            lambda b: stream_step(b).where(failing_filter),
        )
        build.run()
    assert Build(spark, folder, str(tmp_path)).run() == list(STEPS)[4:]
    for name in STEPS:
        assert_matches_sql(build[name], folder, load_sql(name))

    inventory = build.inventory().drop("action").collect()
    assert build.run() == list(STEPS)
    assert_rows(build.inventory().drop("action"), inventory)
    assert {path.name for path in (tmp_path / "mart").iterdir()} == set(
        list(STEPS)[-2:]
    )
    assert "feature_model" not in spark.table("stg_event_data").columns


def test_incremental_runs_merge_identity_layer_unless_full_refresh(spark, tmp_path):
    page_view = {
        **login("", "2025-03-10", device="late"),
        "event": "$pageview",
        "hash_email": None,
    }
    initial_events = [login("ann", "2025-03-20"), page_view]
    new_events = [
        login("bob", "2025-03-28"),
        login("cy", "2025-03-01", "2025-03-30", device="late"),
    ]

    def run_build(name, events, **options):
        folder = write_tables(tmp_path / name, event_data=events)
        build = Build(
            spark, folder, f"{tmp_path}/warehouse", on("2025-04-01"), **options
        )
        build.run()
        inventory = build.inventory().drop("layer", "materialized").collect()
        models = {name: tuple(stats) for name, *stats in inventory}
        assert len(models) == 11
        return [
            models[name]
            for name in ("stg_event_data", *MERGES, "activity_stream_build")
        ]

    created = [("create", 2, 1), ("create", 1, 1), ("create", 1, 1), ("create", 2, 1)]
    assert run_build("a", initial_events) == created
    # The late login predates the watermark: its device gets no window and its view stays anonymous.
    merged = [("replace", 4, 3), ("merge", 1, 1), ("merge", 2, 2), ("replace", 4, 3)]
    assert run_build("b", initial_events + new_events) == merged
    refreshed = [
        ("replace", 4, 3),
        ("replace", 2, 3),
        ("replace", 3, 3),
        ("replace", 4, 4),
    ]
    assert run_build("b", initial_events + new_events, full_refresh=True) == refreshed


def test_merged_windows_are_read_without_recomputing_merge(spark, tmp_path):
    def build_windows(name, events):
        folder = write_tables(tmp_path / name, event_data=events)
        build = Build(spark, folder, f"{tmp_path}/warehouse", on("2025-04-01"))
        build.run(through_layer="identity")
        windows_df = build["identity_time_windows"]
        return windows_df.select(
            "anonymous_customer_id", "customer", to_date("window_end")
        )

    initial_events = [
        login("ann", "2025-03-20"),
        login("cy", "2025-03-01", device="idle"),
    ]
    edge_cases = [
        login("", "2025-03-29", device=""),
        login("di", "2025-03-29", device=None),
    ]
    new_events = [
        login("bob", "2025-03-28"),
        login(None, "2025-03-29"),
        *edge_cases,
    ] * 2
    open_ended = [
        (*pair, on("2200-01-01")) for pair in [("d", "bob"), ("idle", "cy"), ("", "")]
    ]
    build_windows("first", initial_events)
    for name in ("second", "repeated"):
        merged_df = build_windows(name, initial_events + new_events)
        assert_rows(merged_df, [("d", "ann", on("2025-03-27")), *open_ended])
        assert is_file_backed(merged_df)


def test_partial_build_restarts_when_input_changes(spark, tmp_path):
    def run_staging(scale_factor):
        return Build(spark, data_dir(scale_factor), str(tmp_path)).run(
            through_layer="staging"
        )

    assert run_staging("sf0.001") == ["staging_tests"]
    assert run_staging("sf0.001") == []
    assert run_staging("sf0.01") == ["staging_tests"]


def test_staging_tests_expose_failing_rows_as_views(spark):
    for result in staging_tests(spark, data_dir("sf0.001")).collect():
        view_name = f"{result.test_name}_stg_{result.source}_{result.column_name}"
        assert spark.table(view_name).count() == result.failures


def test_cli_runs_job_with_parameters(spark, tmp_path):
    command = ["run", "top_column_values", "--data-dir", data_dir("sf0.001")]
    assert main([*command, "--set", "count=3", "--output", str(tmp_path)]) == 0
    assert Table(spark, str(tmp_path)).read().count() == 3
    assert main([*command, "--fail-on-rows"]) == 1
    with pytest.raises(SystemExit, match="no parameter 'size'"):
        main([*command, "--set", "size=3"])


def test_cli_defaults_to_current_time(spark, tmp_path):
    job_args = ["customer_history_snapshot", "--data-dir", data_dir("sf0.001")]
    main(["run", *job_args, "--output", str(tmp_path)])
    run_time = (
        Table(spark, str(tmp_path)).read().first().valid_from.replace(tzinfo=dt.UTC)
    )
    assert dt.datetime.now(dt.UTC) - run_time < dt.timedelta(hours=1)


def test_cli_list_load_and_stream_commands(spark, tmp_path, capsys):
    landing = write_files(
        tmp_path / "in", {"a.json": ["{}"], "signups/a.csv": ["head", "1,,,,"]}
    )
    main(["list"])
    main(["load-json", "--landing", landing, "--warehouse", str(tmp_path)])
    main(["load-exports", "--landing", landing, "--warehouse", str(tmp_path)])
    main(["stream", "file-ingest", "--inbox", landing, "--folder", str(tmp_path)])
    assert "weekly_retention: The share" in capsys.readouterr().out
    for name in ("records_strict", "signups", "records"):
        assert Table(spark, f"{tmp_path}/{name}").read().count() == 1
