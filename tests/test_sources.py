"""Tests for reading landing zone files. All test data, including malformed lines, is synthetic."""

from __future__ import annotations

import dataclasses

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import to_json

from footfall.sources import csv_exports, json_files, tracker
from footfall.sources.external import (
    ExternalSource,
    profile_table,
    read_external,
    register_external_tables,
    unregister_external_table,
)
from footfall.sources.lines import read_lines, with_line_numbers
from footfall.storage.table import Table
from tests.support import (
    assert_rows,
    parse_datetime,
    on,
    get_physical_plan,
    settings,
    write_files,
)

HEADER = "event_id|app_id|domain_sessionidx|etl_tstamp|contexts"
HOUR_FILE = "events/2025/03/09/02/a.json"


def test_line_numbers_are_continuous_across_file_splits(spark, either_route, tmp_path):
    files = {
        "long.txt": ["" if i % 7 == 0 else f"line {i % 5} é" for i in range(3000)],
        "a b+c%20/ü=1.txt": ["only"],
    }
    landing_dir = write_files(tmp_path / "land ing", files)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_lines(spark, landing_dir)
        assert lines_df.select("block_start").distinct().count() > 10
        numbered_df = with_line_numbers(lines_df)
    # Restoring maxPartitionBytes changes the file splits, which must not affect the line numbers.
    expected = [
        (path, n, line) for path in files for n, line in enumerate(files[path], 1)
    ]
    assert_rows(numbered_df, expected)


def test_csv_exports_load_valid_lines_and_quarantine_invalid_lines(spark, tmp_path):
    valid_lines = [
        'd,007,"a, b",2025-01-31 08:15:00.250 Z,"""settled""",-15, e ',
        ',"",,,,,',
        "#,\\,,,,,",
    ]
    invalid_lines = [
        "too,few",
        ",,,,,,,",
        ",,,2025-02-30 08:15:00.250 Z,,,",
        ',,,,,"12,50",',
        ",,,,,2147483648,",
        ',,,,,,"open',
        ',,,,,,"a"b',
        " ",
    ]
    landing_dir = write_files(
        tmp_path / "in",
        {"payments/a.csv": ["header", *valid_lines, "", *invalid_lines]},
    )
    for _ in range(2):
        loaded_df = csv_exports.load_reseller_exports(spark, landing_dir, str(tmp_path))
    first_row = (
        "007",
        "d",
        " e ",
        parse_datetime("2025-01-31 08:15:00.25"),
        "a, b",
        '"settled"',
        -15,
        None,
    )
    assert_rows(
        loaded_df.drop("export_name"), [first_row, [None] * 8, ["\\", "#", *[None] * 6]]
    )
    payments_df = Table(spark, f"{tmp_path}/payments").read()
    assert tuple(payments_df.columns) == csv_exports.PAYMENTS.columns
    rejects_df = Table(spark, f"{tmp_path}/payments_rejects").read()
    assert_rows(
        rejects_df,
        [("payments/a.csv", n, line) for n, line in enumerate(invalid_lines, start=6)],
    )


def test_csv_events_keep_rows_with_malformed_fields(spark, tmp_path):
    lines = [
        'a| web |3|2025-03-09 02:30|"x|""y"""',
        "",
        "b|web|n/a|2025-02-30 10:00|kept|surplus",
        'c|""|99999999999',
    ]
    files = {
        "eu/year=2025/month=1/day=2/a.csv": [HEADER, *lines],
        "eu/year=2025/month=1/day=2/a.csv.bak": [HEADER, "stray"],
        "us/year=2024/month=12/day=31/a.csv": [HEADER, HEADER],
        "archive/year=2020/month=1/day=1/a.csv": [HEADER, "old"],
    }
    events_df = tracker.read_csv_events(spark, write_files(tmp_path, files))
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(
        events_df.where("year = 2024")
    )
    assert_rows(
        events_df,
        [
            ("a", " web ", 3, parse_datetime("2025-03-09 02:30"), 'x|"y"', 2025, 1, 2),
            ("b", "web", None, None, "kept", 2025, 1, 2),
            ("c", None, None, None, None, 2025, 1, 2),
            ("event_id", "app_id", None, None, "contexts", 2024, 12, 31),
        ],
    )


def test_csv_events_skip_only_empty_lines_and_first_line_of_each_file(spark, tmp_path):
    partition_dir = "eu/year=2025/month=1/day=2"
    files = {
        f"{partition_dir}/blanks.csv": [HEADER, "  ", "", "\t", "a", "  "],
        f"{partition_dir}/empty_header.csv": ["", "b", "c"],
        f"{partition_dir}/blank_header.csv": ["   ", " ", "d"],
        f"{partition_dir}/long.csv": ["", *["e", " "] * 500],
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "301"}):
        events_df = tracker.read_csv_events(spark, write_files(tmp_path, files))
        expected = ["  ", "\t", "a", "  ", "b", "c", " ", "d", *["e", " "] * 500]
        assert_rows(events_df.select("event_id"), zip(expected))


def test_registered_tables_match_direct_source_reads(spark, tmp_path):
    records = [
        '{"event_id":"a","etl_tstamp":"20250330","it\'s":[1],"N":1,"n":{}}',
        "[]",
        "{}",
    ]
    files = {
        HOUR_FILE: records,
        "eu/year=2025/month=1/day=2/a.csv": [HEADER, "a|web|3", " "],
        "us/year=2024/month=12/day=31/a.csv": ["", "b|web"],
    }
    landing_dir = write_files(tmp_path / "land ing", files)
    inferred_source = ExternalSource(
        "guessed", "csv", None, ["eu"], options=tracker.CSV_EVENTS.options
    )
    sources = [*tracker.CATALOG_TABLES, inferred_source]
    register_external_tables(spark, landing_dir, sources, full_refresh=True)
    for source, expected_count in zip(sources, (2, 3, 2, 1), strict=True):
        table_df = spark.newSession().table(source.name)
        source_df = read_external(spark, landing_dir, source)
        assert (
            table_df.dtypes == source_df.dtypes and source_df.count() == expected_count
        )
        assert sorted(table_df.toJSON().collect()) == sorted(
            source_df.toJSON().collect()
        )
    plan = get_physical_plan(spark.sql("SELECT * FROM tracker_csv WHERE year = 2024"))
    assert plan.count("PartitionFilters: [isnotnull(year") == plan.count("FileScan")
    assert_rows(
        profile_table(spark, "tracker_inferred", count_distinct=False).drop(
            "table_name"
        ),
        [
            (key, data_type, 2, 1, None)
            for key, data_type in [("N", "bigint"), ("n", "struct"), ("it's", "array")]
            + [("event_id", "string"), ("etl_tstamp", "string")]
        ],
    )


def test_inferred_view_supports_very_wide_schemas(spark, tmp_path):
    lines = [f'{{"key_{i}":{i}}}' for i in range(10_001)]
    landing_dir = write_files(tmp_path, {HOUR_FILE: lines})
    assert (
        json_files.register_inferred_view(spark, landing_dir, "wide").count() == 10_001
    )
    assert spark.sql("SELECT sum(key_10000) FROM wide").first()[0] == 10_000


def test_schema_drift_is_reported_per_file(spark, tmp_path):
    common_fields = '"event_id":"a","app_id":"b","etl_tstamp":null,"contexts":{},"domain_sessionidx":1'
    files = {
        "good.json": [
            f'{{{common_fields},"platform":"web","load_seconds":1.5}}',
            "not a record",
        ],
        "drifted.json": [
            f'{{{common_fields},"Platform":null}}',
            '{"domain_sessionidx":"2"}',
        ],
        "no_records.json": [""],
    }
    assert_rows(
        tracker.check_schema_drift(spark, write_files(tmp_path, files)),
        [
            ("drifted.json", "platform", "missing", None, 0),
            ("drifted.json", "Platform", "unexpected", "string", 0),
            ("drifted.json", "domain_sessionidx", "wrong_type", "string", 2),
            *(
                ("no_records.json", key, "missing", None, 0)
                for key in tracker.REQUIRED_KEYS
            ),
        ],
    )


def test_source_without_files_is_empty(spark, tmp_path):
    assert tracker.read_csv_events(spark, str(tmp_path)).isEmpty()
    assert tracker.read_json_events(spark, str(tmp_path / "missing")).isEmpty()


def test_reader_options_control_schema_inference_and_parse_mode(spark, tmp_path):
    landing_dir = write_files(
        tmp_path, {"clean/a.csv": ["n", "1"], "dirty/a.csv": ["n", "2", "x"]}
    )

    def read_source(location, schema, **options):
        options["header"] = "true"
        source = ExternalSource("t", "csv", schema, [location], options=options)
        return read_external(spark, landing_dir, source)

    assert_rows(read_source("clean", None, inferSchema="true"), [("clean/a.csv", 1)])
    assert_rows(
        read_source("dirty", "n int", mode="DROPMALFORMED"), [("dirty/a.csv", 2)]
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_source("dirty", "n int", mode="FAILFAST").collect()


def test_external_tables_are_created_refreshed_and_replaced(spark, tmp_path):
    def register(**options):
        sources = tracker.CATALOG_TABLES
        actions = register_external_tables(
            spark, str(tmp_path), sources, select="%CSV", **options
        )
        return actions, {row.year for row in spark.table("tracker_csv").collect()}

    unregister_external_table(spark, "tracker_csv")
    assert register() == ({"tracker_csv": "create"}, set())
    write_files(tmp_path, {"eu/year=2024/month=1/day=1/a.csv": [HEADER, "a"]})
    assert register() == ({"tracker_csv": "refresh"}, {2024})
    write_files(tmp_path, {"us/year=2025/month=1/day=1/a.csv": [HEADER, "b"]})
    write_files(tmp_path, {"eu/year=2026/month=1/day=1/a.csv.bak": [HEADER, "c"]})
    assert register() == ({"tracker_csv": "refresh"}, {2024, 2025})
    assert register(full_refresh=True) == ({"tracker_csv": "replace"}, {2024, 2025})
    assert len(list(tmp_path.rglob("a.csv*"))) == 3


def test_full_refresh_does_not_drop_managed_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("precious")
    source = dataclasses.replace(tracker.CATALOG_TABLES[0], name="precious")
    with pytest.raises(ValueError, match="not an external table"):
        register_external_tables(spark, str(tmp_path), [source], full_refresh=True)
    assert spark.table("precious").count() == 1


def test_json_events_are_cast_safely(spark, tmp_path):
    lines = [
        '{"event_id":"\\u00e9","app_id":7,"domain_sessionidx":"12","etl_tstamp":"20250330"}',
        '{"event_id":{"a":[1]},"domain_sessionidx":2.0,"etl_tstamp":"2025-03-09 02:30:00"}',
        '{"event_id":null,"app_id":"","domain_sessionidx":4294967296,"etl_tstamp":20250330}',
        '{"event_id":"late","domain_sessionidx":-3,"etl_tstamp":"2025-03-30 25:61:00"}',
        '[{"event_id":"in an array"}]',
        '{"event_id":"followed"} by text',
    ]
    files = {HOUR_FILE: lines, f"{HOUR_FILE}.tmp": lines, "other.json": ["{}"]}
    file_metadata = HOUR_FILE, parse_datetime("2025-03-09 02:00")
    assert_rows(
        tracker.read_json_events(spark, write_files(tmp_path, files)),
        [
            (*file_metadata, "é", "7", 12, None, on("2025-03-30")),
            (
                *file_metadata,
                '{"a":[1]}',
                None,
                None,
                parse_datetime("2025-03-09 02:30"),
                None,
            ),
            (*file_metadata, None, "", None, None, None),
            (*file_metadata, "late", None, -3, None, None),
            ("other.json", *[None] * 6),
        ],
    )


def test_contexts_with_wrong_type_produce_no_rows(spark, tmp_path):
    lines = [
        '{"event_id":"a","contexts":'
        '{"data":[{"schema":"s","data":"\\u00e9"},{},null],"schema":"e"}}',
        '{"event_id":"b","contexts":{"schema":"e","data":[]}}',
        '{"event_id":"c","contexts":{"schema":"e","data":{"schema":"s"}}}',
        '{"event_id":"d","contexts":"text"}',
        '{"event_id":"e","contexts":[{"schema":"e","data":[{"schema":"s"}]}]}',
        '{"event_id":"f"}',
    ]
    assert_rows(
        tracker.read_contexts(spark, write_files(tmp_path, {HOUR_FILE: lines})),
        [("a", "e", 1, "s", "é"), ("a", "e", 2, None, None), ("a", "e", 3, None, None)],
    )


def test_column_types_are_inferred_from_every_record(spark, tmp_path):
    lines = [
        '{"n":1,"N":1.0,"wide":1,"big":9223372036854775808,"mix":1,"void":null,"o":{},"t":"1"}',
        '{"n":-2,"wide":1e2,"mix":true,"o":{"k":[1]},"a.b":[],"flag":false,"t":null}',
        '{"wide":1e400,"t":"' + r"\n" * 20_000 + '"}',
        '{"broken":1',
    ]
    landing_dir = write_files(tmp_path, {HOUR_FILE: lines})
    assert_rows(
        json_files.register_inferred_view(spark, landing_dir, "drifting"),
        [
            ("n", "bigint", 2),
            ("N", "double", 1),
            ("wide", "double", 3),
            ("big", "double", 1),
            ("mix", "string", 2),
            ("void", "string", 0),
            ("o", "struct", 2),
            ("t", "string", 2),
            ("a.b", "array", 1),
            ("flag", "boolean", 1),
        ],
    )
    view_df = spark.table("drifting").select("N", "n_2", "wide", "mix", to_json("o"))
    assert_rows(
        view_df,
        [
            (1.0, 1, 1.0, "1", "{}"),
            (None, -2, 100.0, "true", '{"k":[1]}'),
            (None, None, float("inf"), None, None),
        ],
    )


def test_record_with_duplicate_keys_is_counted_once(spark, tmp_path):
    lines = [
        '{"n":1,"n":2}',
        '{"n":3,"o":{"k":1,"k":2}}',
        '{"q\\"\\\\":"{\\"looks\\":1}","":""}',
    ]
    records_df = json_files.read_records(
        spark, write_files(tmp_path, {HOUR_FILE: lines})
    )
    assert_rows(
        json_files.infer_columns(records_df),
        [
            ("n", "bigint", 2),
            ("o", "struct", 1),
            ('q"\\', "string", 1),
            ("", "string", 1),
        ],
    )


def test_malformed_line_rejects_only_its_own_file(spark, either_route, tmp_path):
    files = {
        "a.json": ["{}", "  ", "{}"],
        "b.json": ["", "{}", "[]", "\t"],
        "c.json": [""],
    }
    landing_dir = write_files(tmp_path / "in", files)
    report_df = json_files.load_with_policies(spark, landing_dir, str(tmp_path))
    assert_rows(
        report_df,
        [
            ("a.json", 2, 0, None, "loaded", 2),
            ("b.json", 1, 2, 3, "rejected", 0),
            ("c.json", 0, 0, None, "loaded", 0),
        ],
    )
    strict_rows = [("a.json", 1, "{}"), ("a.json", 3, "{}")]
    expected_by_table = {
        "records_strict": strict_rows,
        "records_continue": [*strict_rows, ("b.json", 2, "{}")],
        "quarantine": [("b.json", 3, "[]"), ("b.json", 4, "\t")],
    }
    for name, rows in expected_by_table.items():
        assert_rows(Table(spark, f"{tmp_path}/{name}").read(), rows)
