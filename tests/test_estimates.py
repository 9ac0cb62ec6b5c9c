"""Tests for jobs with no exact SQL equivalent.

Results are checked against brute-force implementations, error bounds or held-out outcomes.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import math
import random
from collections import Counter, defaultdict

import pandas as pd
import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode, lit, month

from footfall.functions.hashing import NULL_PLACEHOLDER
from footfall.operators import markov
from footfall.plans import attribution, customers, predictions, tables, traffic, usage
from footfall.plans.sql import load_sql
from footfall.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows,
    parse_datetime,
    data_dir,
    create_df,
    run_sql,
    settings,
    write_tables,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, tmp_path) -> str:
    if request.param == "sample":
        return data_dir("sf0.1")
    return write_tables(tmp_path, **generate_edge_case_tables(seed=3))


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def simulate_removal_effects(transitions: list[tuple[str, str]]) -> list[tuple]:
    """Compute removal effects by iterating the Markov chain with each channel removed in turn."""
    counts = Counter(transitions)
    out_counts = Counter(source for source, _ in transitions)

    def compute_conversion_prob(removed_state: str | None) -> float:
        probs = {}
        for _ in range(500):
            prev_probs = probs | {markov.WON: 1.0, removed_state: 0.0}
            probs = defaultdict(float)
            for (source, target), count in counts.items():
                probs[source] += (
                    count / out_counts[source] * prev_probs.get(target, 0.0)
                )
        return probs[markov.START]

    baseline = compute_conversion_prob(None)
    removal_probs = {
        state: compute_conversion_prob(state)
        for state in out_counts
        if state != markov.START
    }
    return [
        (
            state.partition(":")[2],
            out_counts[state],
            baseline,
            prob,
            1 - prob / baseline if baseline else None,
        )
        for state, prob in removal_probs.items()
    ]


def test_removal_effects_from_activity_log_match_reference(spark, folder):
    query = f"SELECT person, channel FROM ({load_sql('touchpoints')}) ORDER BY ts, activity_id"
    states = defaultdict(lambda: markov.START)
    transitions = []
    for person, channel in run_sql(folder, query)[1]:
        if person is not None and channel is not None:
            transitions.append((states[person], f"channel:{channel}"))
            states[person] = transitions[-1][1]
        elif person in states:
            transitions.append((states.pop(person), markov.WON))
    transitions += [(last_state, markov.LOST) for last_state in states.values()]
    assert_rows(
        attribution.attribution_removal_effects(spark, folder),
        simulate_removal_effects(transitions),
    )


@pytest.mark.parametrize("tile_channels", [5, 100], ids=["edge_by_edge", "one_tile"])
@pytest.mark.parametrize(
    "endings", [[markov.WON, markov.LOST], [markov.LOST]], ids="+".join
)
def test_removal_effects_with_cycles_and_many_rare_channels(
    spark, tile_channels, endings
):
    rng, transitions = random.Random(4), []
    channels = [f"channel:{name}" for name in [*"abc" * 20, *range(30)]]
    for _ in range(40):
        states = [
            markov.START,
            *rng.choices(channels, k=rng.randint(1, 6)),
            rng.choice(endings),
        ]
        transitions += itertools.pairwise(states)
    transitions_df = create_df(spark, "source string, target string", transitions)
    assert_rows(
        markov.compute_removal_effects(transitions_df, tile_channels),
        simulate_removal_effects(transitions),
    )


def test_removal_effects_scale_to_thousands_of_connected_channels(spark):
    num_channels, fan_out = 2_100, 20
    channel = col("id") % num_channels
    next_states = [
        markov.channel_state(((channel + n**2) % num_channels).cast("string"))
        for n in range(fan_out)
    ]
    state = markov.channel_state(channel.cast("string"))
    targets = explode(array(*next_states, lit(markov.WON), lit(markov.LOST)))
    transitions_df = (
        spark.range(num_channels).select(state, targets).toDF("source", "target")
    )
    effects_df = markov.compute_removal_effects(
        transitions_df.union(spark.range(num_channels).select(lit("start"), state))
    )

    # The channels are symmetric, so it is enough to iterate the chain with the first one removed.
    probs = np.zeros(num_channels)
    for _ in range(500):
        probs = (1 + sum(np.roll(probs, -(n**2)) for n in range(fan_out))) / (
            fan_out + 2
        )
        probs[0] = 0
    expected = (fan_out + 2, 0.5, probs.mean(), 1 - probs.mean() / 0.5)
    assert_rows(effects_df.drop("channel"), [expected] * num_channels)


def test_active_customer_estimates_are_within_five_percent(spark, folder):
    ids_by_day = defaultdict(set)
    query = "SELECT DISTINCT ts::DATE, coalesce(customer, anonymous_customer_id) FROM activity_log"
    for day, customer_id in run_sql(folder, query)[1]:
        ids_by_day[day] |= {customer_id} - {None}
    rows = customers.approx_active_customers(spark, folder).collect()
    assert sorted(row.date_day for row in rows) == sorted(ids_by_day)
    for day, *estimates in rows:
        for estimate, window_days in zip(estimates, (1, 7, 30), strict=True):
            active_ids = set().union(
                *(
                    ids_by_day[d]
                    for d in ids_by_day
                    if 0 <= (day - d).days < window_days
                )
            )
            assert is_within_tolerance(estimate, len(active_ids))


def test_column_profile_is_within_error_bounds(spark, folder):
    query = """
        SELECT model, count(*), count(DISTINCT email),
               coalesce(list(prompt_token) FILTER (prompt_token IS NOT NULL), [])
        FROM model_usage GROUP BY model
    """
    exact_stats = {model: stats for model, *stats in run_sql(folder, query)[1]}
    rows = usage.approx_column_profile(spark, folder).collect()
    assert len(rows) == len(exact_stats)
    for row in rows:
        call_count, customer_count, tokens = exact_stats[row.model]
        assert (row.row_count, row.token_count) == (call_count, len(tokens))
        assert is_within_tolerance(row.customer_estimate, customer_count)
        for name, quantile in usage.PROFILE_QUANTILES.items():
            assert row[name] in tokens
            assert (
                sum(size < row[name] for size in tokens)
                <= (quantile + 0.005) * len(tokens) + 1
            )
            assert (
                sum(size <= row[name] for size in tokens)
                >= (quantile - 0.005) * len(tokens) - 1
            )


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    folder = data_dir("sf0.1")
    sample_df = tables.random_activity_sample(spark, folder)
    for stratum in ("activity", month("ts")):
        sample_counts = dict(sample_df.groupBy(stratum).count().collect())
        stratum_sizes_df = (
            read_table(spark, folder, "activity_log").groupBy(stratum).count()
        )
        for key, size in stratum_sizes_df.collect():
            assert abs(sample_counts[key] - size / 10) <= 1.5 * math.sqrt(size) + 2
    rows = sample_df.collect()
    assert sum(row.draw for row in rows) / len(rows) == pytest.approx(0.05, abs=0.002)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        assert_rows(tables.random_activity_sample(spark, folder), rows)
    reseeded_df = tables.random_activity_sample(spark, folder, seed=2)
    assert reseeded_df.join(sample_df, "activity_id").count() < len(rows) / 5


def test_pivot_creates_one_column_per_event_name(spark, tmp_path):
    events = [("a", "$view"), ("a", "$view"), ("a", "$View"), (None, ""), ("b", None)]
    rows = [{"distinct_id": device, "event": name} for device, name in events]
    pivoted_df = traffic.pivot_discovered_values(
        spark, write_tables(tmp_path, event_data=rows)
    )
    assert pivoted_df.columns == ["distinct_id", "event_view", "event_", "event_view_2"]
    assert_rows(pivoted_df, [("a", 2, 0, 1), (None, 0, 1, 0), ("b", 0, 0, 0)])


def test_web_hits_are_keyed_by_device_time_and_type(spark, folder):
    query = "SELECT user_id, ts, event_type, count(*) FROM web_events GROUP BY ALL"

    def make_surrogate_key(device, ts, event_type, _):
        text = f"{NULL_PLACEHOLDER if device is None else device}-{ts:%Y-%m-%d %H:%M:%S.%f}-{event_type}"
        return hashlib.md5(text.encode()).hexdigest()

    hits = run_sql(folder, query)[1]
    assert_rows(
        tables.keyed_web_hits(spark, folder),
        [(make_surrogate_key(*hit), *hit) for hit in hits],
    )


@pytest.mark.parametrize(
    ("job", "table", "least_area", "outcomes"),
    [
        (
            predictions.purchase_propensity_model,
            "activity_log",
            0.72,
            "purchase_outcomes",
        ),
        (predictions.churn_risk_model, "model_usage", 0.64, "churn_outcomes"),
    ],
)
def test_models_predict_held_out_outcomes_without_data_leakage(
    spark, tmp_path, job, table, least_area, outcomes
):
    folder = data_dir("sf0.1")
    scored_df = job(spark, folder, model_dir=str(tmp_path))
    assert_rows(scored_df.drop("score"), run_sql(folder, load_sql(outcomes))[1])

    scored_pdf = pd.DataFrame(scored_df.collect(), columns=["key", "label", "score"])
    positives = scored_pdf.label.sum()
    negatives = (1 - scored_pdf.label).sum()
    auc = (
        scored_pdf.score.rank()[scored_pdf.label == 1].mean() - (positives + 1) / 2
    ) / negatives
    assert auc >= least_area
    assert scored_pdf.score.mean() == pytest.approx(scored_pdf.label.mean(), rel=0.25)
    metrics = json.loads((tmp_path / "metrics.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)

    pre_cutoff_df = read_table(spark, folder, table).where(
        "ts < TIMESTAMP_NTZ '2025-03-01'"
    )
    pre_cutoff_df.write.parquet(f"{tmp_path}/{table}.parquet")
    rescored_df = job(spark, str(tmp_path))
    assert_rows(
        rescored_df.drop(rescored_df.columns[1]),
        zip(scored_pdf.key, scored_pdf.score.tolist()),
    )


def test_model_returns_default_score_without_training_history(spark, tmp_path):
    calls = [
        {"email": "new", "ts": parse_datetime("2025-02-20")},
        {"email": None, "ts": parse_datetime("2025-02-20")},
    ]
    scored_df = predictions.churn_risk_model(
        spark, write_tables(tmp_path, model_usage=calls)
    )
    assert_rows(scored_df, [("new", 1, 0.5)])
