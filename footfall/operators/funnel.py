"""Ordered funnels, computed as chained forward as-of lookups on each person's timeline."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_prepend,
    coalesce,
    col,
    isnotnull,
    lit,
    when,
)

from footfall.operators import ordered
from footfall.operators.skew import HotGroups, transform_with_skew_isolation
from footfall.operators.streams import JOIN_KEY, filter_activities, with_join_key
from footfall.storage.scratch import materialize


def match_funnel_steps(stream: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Return each first-step event's `ts`, with the subsequent steps' timestamps in `later`.

    Each step matches the person's earliest event of that activity strictly after the previous step.
    Steps are processed in reverse, with each row inheriting the path of the next step's first row.
    The row order therefore never changes, and all steps share one shuffle and one sort.
    """
    if len(steps) < 2 or len(set(steps)) < len(steps):
        raise ValueError("A funnel needs two or more different activities")
    steps_left = len(steps) - array_position(lit(list(steps)), col("activity"))
    rows = (
        with_join_key(filter_activities(stream, *steps))
        .where(isnotnull(JOIN_KEY) | (col("activity") == steps[0]))
        .select(JOIN_KEY, "ts", steps_left.alias("_steps_left"))
        .withColumn("later", lit(None).cast("array<timestamp_ntz>"))
    )
    return transform_with_skew_isolation(
        rows, [JOIN_KEY], partial(_match_next_steps, step_count=len(steps))
    )


def _match_next_steps(rows: DataFrame, hot: HotGroups, step_count: int) -> DataFrame:
    steps_left = col("_steps_left")
    path = coalesce(array_prepend("later", col("ts")), array("ts"))
    for steps_from_end in range(step_count - 1):
        if hot and steps_from_end > 0:
            rows = materialize(rows)
        measures = {
            "_onward": ordered.following(when(steps_left == steps_from_end, path))
        }
        # Later steps sort first on timestamp ties, so that only strictly later events match.
        with_next_path = ordered.with_window_measures(
            rows, [JOIN_KEY], ["ts", "_steps_left"], measures, hot=hot
        )
        rows = (
            with_next_path.where(steps_left > steps_from_end)
            .withColumn("later", when(steps_left == steps_from_end + 1, col("_onward")))
            .drop("_onward")
        )
    return rows.drop("_steps_left")
