"""Tests for data quality checks and their options, using data with known violations."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from footfall.functions.clock import Clock
from footfall.functions.periods import Interval
from footfall.quality import (
    anomalies,
    comparisons,
    groups,
    keys,
    rules,
    sequences,
    suite,
    timeliness,
    value_sets,
)
from tests.support import assert_rows, parse_datetime, create_df, on


def column(spark, values, data_type="int"):
    return create_df(spark, f"x {data_type}", [(value,) for value in values])


@pytest.mark.parametrize(
    ("rule", "failing"),
    [
        (lambda: "x = 'ab'", ["", "  ", "B1", "🌿"]),
        (lambda: rules.not_blank("x"), ["", "  "]),
        (lambda: rules.not_blank("x", trim=False), [""]),
        (lambda: rules.length_between("x", 2, None), ["", "🌿"]),
        (
            lambda: rules.length_between("x", 0, 2, strictly=True),
            ["", "  ", "ab", "B1"],
        ),
        (lambda: rules.matches_patterns("x", "b", "[0-9]"), ["", "  ", "🌿"]),
        (
            lambda: rules.matches_patterns("x", "b", "[0-9]", need="all", flags="i"),
            ["", "  ", "ab", "🌿"],
        ),
        (lambda: ~rules.matches_patterns("x", "b", " "), ["  ", "ab"]),
        (lambda: rules.like("x", "_", "a%"), ["", "  ", "B1"]),
        (lambda: ~rules.like("x", "__", "%1", need="all"), ["B1"]),
    ],
)
def test_row_rules_allow_nulls(spark, rule, failing):
    df = column(spark, [None, "", "  ", "ab", "B1", "🌿"], "string")
    assert [row.x for row in rules.find_failing_rows(df, rule()).collect()] == failing


def test_multi_column_rules(spark):
    df = create_df(
        spark, "a int, b int, c int", [(1, 1, None), (1, 2, 1), (7, None, 3), ()]
    )
    rules_by_name = {
        "lenient": rules.all_different("abc", skip_if_missing="any"),
        "strict": rules.all_different("abc"),
        "pair": rules.combination_in("ab", [(1, 2), (2, 1)]),
    }
    assert_rows(
        rules.find_rule_violations(df, rules_by_name).select("check_name", "b"),
        [("strict", 1), ("pair", 1), ("strict", 2), ("lenient", 2)],
    )


@pytest.mark.parametrize(("skip", "found"), [("any", 1), ("all", 2), (None, 3)])
def test_duplicate_keys_with_nulls(spark, skip, found):
    df = create_df(
        spark, "a int, b int", [(1, 1), (1, None), (None, None)] * 2 + [(2, 2)]
    )
    assert keys.find_duplicate_keys(df, "a", "b", skip_if_missing=skip).count() == found


def test_null_parent_key_does_not_mask_orphan_rows(spark, either_route):
    child_df = column(spark, [1, 2, 2, None])
    parent_df = column(spark, [1, 1, None])
    orphans_df = keys.find_orphan_rows(child_df, "x", parent_df, "x")
    assert_rows(orphans_df, [(2,), (2,)])


def test_value_sets(spark):
    df = column(spark, [1, 1, 2, 2, 3, None, None, None])
    assert_rows(value_sets.find_unexpected_values(df, "x", [1, None]), [(2, 2), (3, 1)])
    assert_rows(value_sets.find_forbidden_values(df, "x", [3, 4]), [(3, 1)])
    assert_rows(value_sets.find_missing_values(df, "x", [3, 4, 4, None]), [(4, 0)])
    assert_rows(value_sets.find_set_differences(df, "x", [1, 2, 4]), [(3, 1), (4, 0)])
    assert_rows(value_sets.find_unexpected_top_values(df, "x", [1], top_n=1), [(2, 2)])


def test_table_level_expectations(spark):
    expectations = {
        "rows": groups.expect_equal(count("*"), 3),
        "median": groups.expect_between(groups.Quantile("x"), maximum=1, strictly=True),
        "filled": groups.expect_between(groups.non_null_ratio("x"), 0.9),
        "varied": groups.expect_between(groups.distinct_ratio("x"), 0.5, 0.7),
        "some": groups.expect_any_non_null("x"),
        "constant": groups.expect_not_constant("x"),
    }
    failures_df = groups.find_failing_groups(
        column(spark, [1, 1, 5, None]), expectations
    )
    assert_rows(failures_df, [("rows", 4.0), ("median", 1.0), ("filled", 0.75)])
    empty_input_failures_df = groups.find_failing_groups(
        column(spark, []), expectations
    )
    assert_rows(empty_input_failures_df, [("rows", 0.0), ("some", 0.0)])


def test_date_bound_violation_has_null_observed_value(spark):
    dates_df = column(spark, [on("2025-01-01")], "date")
    expectation = {
        "newest": groups.expect_between(F.max("x"), minimum=on("2025-02-01"))
    }
    assert_rows(groups.find_failing_groups(dates_df, expectation), [("newest", None)])


def test_detects_gap_in_monthly_sequence(spark):
    months_df = column(
        spark, [dt.date(2025, month, 1) for month in (1, 2, 3, 5)], "date"
    )
    violations_df = sequences.find_sequence_violations(
        months_df, "x", Interval(1, "month")
    )
    assert_rows(violations_df, [(on("2025-05-01"), on("2025-03-01"))])


def test_duplicate_max_int_violates_sequence_without_overflow(spark):
    assert (
        sequences.find_sequence_violations(column(spark, [2**31 - 1] * 2), "x").count()
        == 1
    )


@pytest.mark.parametrize(
    ("options", "failing"),
    [({}, {2, 5}), ({"strictly": False}, {5}), ({"step": 2}, {2, 4, 5})],
)
def test_monotonically_decreasing_values(spark, options, failing):
    df = create_df(spark, "id int, x int", enumerate([9, 7, 7, None, 6, 8]))
    violations_df = sequences.find_monotonicity_violations(
        df, "x", ["id"], rising=False, **options
    )
    assert {row.id for row in violations_df.collect()} == failing


@pytest.mark.parametrize(
    ("options", "failing"),
    [
        ({"gaps": "allowed"}, {4, 9}),
        ({"gaps": "not_allowed"}, {1, 4, 5, 9}),
        ({"gaps": "required", "zero_length_allowed": True}, {0, 4}),
    ],
)
def test_range_violations(spark, options, failing):
    ranges_df = create_df(
        spark, "low int, high int", [(0, 1), (1, 2), (4, 6), (5, 7), (9, 9)]
    )
    violations_df = sequences.find_range_violations(ranges_df, "low", "high", **options)
    assert {row.low for row in violations_df.collect()} == failing


def test_tables_are_compared_as_sets_and_scored(spark):
    a = create_df(
        spark, "id int, x double, note string", [(1, 0.124, "a"), (None, None, "b")] * 2
    )
    b = create_df(
        spark,
        "id int, x double, note string",
        [(1, 0.121, "c"), (), (2, 1.0), (3, 1.0)],
    )
    diff_df = comparisons.diff_rows(a, b, exclude=["NOTE"], decimals=2)
    assert_rows(diff_df, [("b_minus_a", 2, 1.0), ("b_minus_a", 3, 1.0)])
    assert diff_df.agg(comparisons.difference_score()).first()[0] == 4


def test_unmatched_group_is_flagged_but_not_scored(spark):
    a = column(spark, [1, 1, 1, 2, 3])
    b = column(spark, [1, 2])
    assert_rows(
        comparisons.compare_row_counts(a, b, ["x"]),
        [(1, 3, 1, False, 2, 2), (2, 1, 1, False, 0, 1), (3, 1, None, True, None, 0)],
    )
    assert_rows(
        comparisons.compare_row_counts(column(spark, []), b), [(0, 2, False, 2, 0)]
    )


def test_aggregate_reconciliation_supports_scale_factor_and_tolerance(spark):
    rules_by_name = {
        "twice_the_rows": comparisons.ReconciliationRule(count("*"), count("*") * 2),
        "distinct": comparisons.ReconciliationRule(count_distinct("x")),
        "near": comparisons.ReconciliationRule(
            F.sum("x"), relative_tolerance=Decimal("0.05")
        ),
        "nearer": comparisons.ReconciliationRule(F.sum("x"), tolerance=4),
    }
    mismatches_df = comparisons.find_aggregate_mismatches(
        column(spark, [100, 5]), column(spark, [100]), rules_by_name
    )
    assert_rows(mismatches_df, [("distinct", 2, 1), ("nearer", 105, 100)])


def test_freshness_check_passes_at_threshold_and_on_empty_table(spark):
    timestamps_df = column(spark, [parse_datetime("2025-03-30 08:00")], "timestamp_ntz")

    def is_stale(df, now, **options):
        stale_df = timeliness.find_stale_groups(
            df, "x", "1 day", clock=Clock(now), **options
        )
        return not stale_df.isEmpty()

    assert not is_stale(timestamps_df, "2025-03-31 08:00")
    assert is_stale(timestamps_df, "2025-03-31 08:01")
    assert not is_stale(timestamps_df, "2025-03-31 08:01", dates_only=True)
    assert not is_stale(timestamps_df.limit(0), "2030-01-01")


def test_missing_periods_with_multi_unit_interval(spark):
    dates_df = column(
        spark, map(on, ["2024-12-31", "2025-01-15", "2025-07-01"]), "date"
    )
    gaps_df = timeliness.find_missing_periods(dates_df, "x", "2 months")
    assert_rows(
        gaps_df, [(parse_datetime("2025-02-01"),), (parse_datetime("2025-04-01"),)]
    )


def test_trend_anomaly_is_scored_against_preceding_changes(spark):
    totals = [100, 104, 99, 103, 101, 105, 100, 102, 900, 890]
    rows = [
        (parse_datetime("2025-03-01") + dt.timedelta(days=n), total)
        for n, total in enumerate(totals)
    ]
    series_df = create_df(spark, "ts timestamp_ntz, x int", rows)
    clock = Clock("2025-03-12")
    changes = [math.log(later / earlier) for earlier, later in zip(totals, totals[1:])]
    z_score = (changes[7] - statistics.mean(changes[:7])) / statistics.stdev(
        changes[:7]
    )
    anomalies_df = anomalies.find_trend_anomalies(series_df, "x", "ts", clock=clock)
    assert_rows(
        anomalies_df, [(parse_datetime("2025-03-09"), 900, changes[7], z_score)]
    )
    drops_only_config = anomalies.TrendConfig(
        take_logs=False, lookback_periods=0, sigma_above=math.inf
    )
    assert anomalies.find_trend_anomalies(
        series_df, "x", "ts", clock=clock, trend=drops_only_config
    ).isEmpty()


def test_outlier_detection_requires_nonzero_variance(spark):
    outliers_df = anomalies.find_outlier_groups(
        column(spark, [1] * 20 + [50, None]), "x", []
    )
    assert_rows(outliers_df.select("total"), [(50,)])
    assert anomalies.find_outlier_groups(column(spark, [1] * 20), "x", []).isEmpty()


def test_suite_reports_every_check(spark):
    df = column(spark, [2, 3])
    checks = [
        suite.CheckResult("t", "x", "clean", df.limit(0), score=F.sum("x")),
        suite.CheckResult("t", "x", "few", df, tolerated=2),
        suite.CheckResult("t", "x", "scored", df, score=F.sum("x"), tolerated=2),
    ]
    assert_rows(
        suite.build_report(checks).select("test_name", "failures", "status"),
        [("clean", 0, "pass"), ("few", 2, "warn"), ("scored", 5, "fail")],
    )
