"""Evaluate running measures of a person's activities at timestamps relative to each cohort row.

Joining every cohort row to every target row of the same person is quadratic. Instead, each cohort
row emits a probe row for each timestamp it needs. Probes and targets are sorted into one timeline
per person, and a single pass computes the measures at every probe. If no target measure depends on
a timestamp, the targets are aggregated per person instead of sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    first,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from footfall.functions.columns import quoted
from footfall.operators import ordered
from footfall.operators.skew import HotGroups, find_hot_groups, lookup_join
from footfall.operators.streams import JOIN_KEY
from footfall.storage.scratch import materialize_if_large

IS_COHORT = "_is_cohort"

_BEFORE_TARGETS, _TARGET, _AFTER_TARGETS = range(3)


@dataclass(frozen=True)
class Probe:
    """A point on a person's timeline at which measures are evaluated for a cohort row.

    Attributes:
        label: Identifies the timestamp, so that measures at the same point share one probe.
        after_ties: Whether the probe sorts after targets with the same timestamp.
        time: Timestamp expression evaluated on the cohort row.
    """

    label: str
    after_ties: bool
    time: Column = field(compare=False)

    @classmethod
    def at_own_time(cls, *, after_ties: bool) -> Probe:
        """Create a probe just before or just after the cohort row's timestamp."""
        return cls("", after_ties, col("ts"))

    def precedes(self, timestamp: Column) -> Column:
        """Return a predicate that is true if this probe sorts before a target at `timestamp`."""
        return self.time < timestamp if self.after_ties else self.time <= timestamp


class Timeline:
    """Registers value columns and window measures, then evaluates them together."""

    def __init__(self) -> None:
        self._target_activities: list[str] = []
        self._values: dict[str, Column] = {}
        self._readings: dict[str, tuple[ordered.WindowMeasure, Probe | None]] = {}

    def target_value(self, activity: str, label: str, value: Column) -> str:
        """Register a column holding `value` on target rows of `activity` and return its name."""
        if activity not in self._target_activities:
            self._target_activities.append(activity)
        name = f"_target_{self._target_activities.index(activity)}_{label}"
        if name not in self._values:
            is_target = (col("_phase") == _TARGET) & (col("activity") == activity)
            self._values[name] = when(is_target, value)
        return name

    def cohort_value(self, label: str, value: Column) -> str:
        """Register a column holding `value` once per cohort row, at its `ts`; return the name."""
        self._values[f"_cohort_{label}"] = when(col("_probe") == 0, value)
        return f"_cohort_{label}"

    def read(
        self, measure: ordered.WindowMeasure, probe: Probe | None = None
    ) -> Column:
        """Register a measure at `probe` (default: the cohort row); return its column in `run`."""
        name = f"_reading_{len(self._readings)}"
        self._readings[name] = (measure, probe)
        return col(name)

    def run(
        self,
        stream_df: DataFrame,
        columns: Sequence[str],
        tie_breakers: Sequence[str],
        hot: HotGroups | None = None,
    ) -> DataFrame:
        """Return the given columns and all registered measures for rows flagged `IS_COHORT`.

        Args:
            tie_breakers: Columns that order a person's rows with equal timestamps. Together with
                `ts`, they must uniquely determine a row's probe timestamps.
        """
        target_measures = {
            name: (measure, probe)
            for name, (measure, probe) in self._readings.items()
            if probe is not None or measure.value.startswith("_target_")
        }
        if any(probe for _, probe in target_measures.values()):
            return self._scan(stream_df, columns, tie_breakers, self._readings, hot)
        # No target measure depends on the cohort timestamp, so aggregate to one row per person.
        sort_key = struct("ts", *tie_breakers)
        aggregates = (
            m.summary(m.value, sort_key).alias(name)
            for name, (m, _) in target_measures.items()
        )
        values = {m.value: self._values[m.value] for m, _ in target_measures.values()}
        targets_df = stream_df.where(self._is_target()).withColumn(
            "_phase", lit(_TARGET)
        )
        aggregated_df = materialize_if_large(
            targets_df.withColumns(values).groupBy(JOIN_KEY).agg(*aggregates)
        )
        cohort_df = stream_df.where(IS_COHORT)
        hot = find_hot_groups(cohort_df, [JOIN_KEY])
        joined_df = lookup_join(cohort_df, aggregated_df, [JOIN_KEY], "left", hot)
        cohort_measures = {
            name: spec
            for name, spec in self._readings.items()
            if name not in target_measures
        }
        return self._scan(
            joined_df, [*columns, *target_measures], tie_breakers, cohort_measures, hot
        )

    def _scan(
        self,
        stream_df: DataFrame,
        columns: Sequence[str],
        tie_breakers: Sequence[str],
        measure_specs: dict[str, tuple[ordered.WindowMeasure, Probe | None]],
        hot: HotGroups | None,
    ) -> DataFrame:
        probes = self._probes()
        points_df = stream_df.select("*", inline(self._points(probes))).withColumns(
            {
                **self._values,
                "_row": when(col("_probe") == 0, struct(*map(quoted, columns))),
            }
        )
        measures = {name: measure for name, (measure, _) in measure_specs.items()}
        windowed_df = ordered.with_window_measures(
            points_df, [JOIN_KEY], ["_at", "_phase", *tie_breakers], measures, hot=hot
        )
        # The first probe holds the cohort row and collects the measures from its other probes.
        cohort_row_window = Window.partitionBy(JOIN_KEY, "ts", *tie_breakers)
        probe_values = {
            name: first(when(col("_probe") == probes.index(probe), col(name)), True)
            for name, (_, probe) in measure_specs.items()
            if probe in probes[1:]
        }
        return (
            windowed_df.where(isnotnull("_probe"))
            .withColumns(
                {
                    name: value.over(cohort_row_window)
                    for name, value in probe_values.items()
                }
            )
            .where(col("_probe") == 0)
            .select("_row.*", *measure_specs)
        )

    def _is_target(self) -> Column:
        has_key_and_ts = isnotnull(JOIN_KEY) & isnotnull("ts")
        return col("activity").isin(self._target_activities) & has_key_and_ts

    def _probes(self) -> list[Probe]:
        """Return the distinct probes, starting with one at the cohort row's timestamp."""
        requested = [probe for _, probe in self._readings.values() if probe is not None]
        at_cohort_ts = [probe for probe in requested if not probe.label] or [
            Probe.at_own_time(after_ties=False)
        ]
        return list(dict.fromkeys(at_cohort_ts + requested))

    def _points(self, probes: list[Probe]) -> Column:
        """Build a row's array of timeline points: its probes, a target point, both, or null."""
        probe_points = [
            _timeline_point(
                probe.time,
                _AFTER_TARGETS if probe.after_ties else _BEFORE_TARGETS,
                index,
            )
            for index, probe in enumerate(probes)
        ]
        target_point = _timeline_point(col("ts"), _TARGET, None)
        is_target = self._is_target()
        return (
            when(col(IS_COHORT) & is_target, array(*probe_points, target_point))
            .when(col(IS_COHORT), array(*probe_points))
            .when(is_target, array(target_point))
        )


def _timeline_point(timestamp: Column, phase: int, probe_index: int | None) -> Column:
    return struct(
        timestamp.alias("_at"),
        lit(phase).alias("_phase"),
        lit(probe_index).alias("_probe"),
    )
