"""Temporal joins between a cohort activity and the same person's target activities.

A join type combines a selector (first, last or aggregate) with a scope (ever, before, after, or in
between this cohort row and the person's next). Rows are matched on a non-null `join_key` (the
customer ID, falling back to the device ID) and ordered by `ts`, then `activity_id`. As in a left
join, every cohort row is kept whether or not it matches a target.

A target with the same timestamp as the cohort row is neither before nor after it, while the outer
bound of a window is inclusive. Cost scales with the number of rows, not the number of matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, StructType

from footfall.functions.numbers import or_zero
from footfall.functions.periods import Interval, to_timestamp_ntz
from footfall.operators import ordered
from footfall.operators.relations import columns_except
from footfall.operators.skew import HotGroups, transform_with_skew_isolation
from footfall.operators.streams import (
    JOIN_KEY,
    OCCURRENCE_COLUMN,
    REPEATED_AT_COLUMN,
    filter_activities,
    with_join_key,
)
from footfall.operators.timeline import IS_COHORT, Probe, Timeline
from footfall.storage.scratch import materialize

# Maps each join type to its (selector, scope) pair.
JOIN_TYPES = {
    "first_ever": ("first", "ever"),
    "last_ever": ("last", "ever"),
    "aggregate_all_ever": ("aggregate", "ever"),
    "first_before": ("first", "before"),
    "last_before": ("last", "before"),
    "aggregate_before": ("aggregate", "before"),
    "first_after": ("first", "after"),
    "last_after": ("last", "after"),
    "aggregate_after": ("aggregate", "after"),
    "first_in_between": ("first", "in_between"),
    "last_in_between": ("last", "in_between"),
    "aggregate_in_between": ("aggregate", "in_between"),
}
NEXT_COHORT_TS = "next_cohort_ts"

# Maps `temporal_join` output columns to their `multi_temporal_join` names, in output order.
_OUTPUT_NAME_TEMPLATES = {
    "target_activity_id": "{}_activity_id",
    "target_timestamp": "{}_timestamp",
    "target_features": "{}_features",
    "target_occurrence": "{}_occurrence",
    "target_count": "{}_count",
    "first_target_timestamp": "{}_first_timestamp",
    "last_target_timestamp": "{}_last_timestamp",
    "total_target_revenue": "{}_total_revenue",
    "target_occurred": "{}_occurred",
    "max_target_occurrence": "{}_max_occurrence",
    "days_since_target": "days_since_{}",
    "days_to_target": "days_to_{}",
    "days_since_cohort_start": "{}_days_since_start",
    "days_to_cohort_end": "{}_days_to_end",
}
_UNBOUNDED_WINDOW_VALUES = (None, "all", "unlimited")
_MAX_TIMESTAMP = "+99999-12-31"
_LATEST_COHORT_TS = "_latest_cohort_ts"
_RANGE_END = "_range_end"
# Revenue over a range is a difference of running sums, which is only exact with decimals.
_EXACT_REVENUE_TYPE = DecimalType(24, 6)


@dataclass(frozen=True)
class TemporalJoin:
    """Specification of a single temporal join against a cohort.

    Attributes:
        name: Label used in the output column names.
        target_activity: Activity to match.
        join_type: One of `JOIN_TYPES`. 'first_before' considers only the person's first target
            ever and has no match if that target falls outside the window.
        window: Time limit for a before or after join, e.g. '7 days'. Ignored by other scopes.
    """

    name: str
    target_activity: str
    join_type: str
    window: Interval | str | None = None

    def __post_init__(self) -> None:
        if self.join_type not in JOIN_TYPES:
            choices = ", ".join(JOIN_TYPES)
            raise ValueError(
                f"Unknown join type {self.join_type!r}; choose from {choices}"
            )

    @property
    def pick(self) -> str:
        """The selector: 'first', 'last' or 'aggregate'."""
        return JOIN_TYPES[self.join_type][0]

    @property
    def scope(self) -> str:
        """The time scope: 'ever', 'before', 'after' or 'in_between'."""
        return JOIN_TYPES[self.join_type][1]

    @property
    def span(self) -> Interval | None:
        """The window as an `Interval`, or None if it is unbounded or the scope ignores it."""
        if self.window in _UNBOUNDED_WINDOW_VALUES or self.scope not in (
            "before",
            "after",
        ):
            return None
        return Interval.of(self.window)


def temporal_join(
    stream_df: DataFrame,
    cohort_activity: str,
    target_activity: str,
    join_type: str,
    *,
    window: Interval | str | None = None,
    cohort_filter: str = "all",
    nth: int = 1,
) -> DataFrame:
    """Return each cohort row with its `join_key` and the results of one join; see `TemporalJoin`.

    Args:
        stream_df: An activity stream or a union of streams. If `activity_occurrence` is missing,
            each person's activities are numbered in the same pass.
        cohort_filter: Keep 'all' cohort rows, or only each person's 'first', 'last' or 'nth'.
            In-between joins end at the next retained cohort row, returned as `next_cohort_ts`.
    """
    join = TemporalJoin("target", target_activity, join_type, window)
    cohort = _Cohort(stream_df, cohort_activity, cohort_filter, nth)
    result_columns = [value.alias(name) for name, value in cohort.ask(join).items()]
    extra_columns = (
        [JOIN_KEY, NEXT_COHORT_TS] if join.scope == "in_between" else [JOIN_KEY]
    )
    return cohort.answers().select(*cohort.columns, *extra_columns, *result_columns)


def multi_temporal_join(
    stream_df: DataFrame,
    cohort_activity: str,
    joins: Sequence[TemporalJoin],
    *,
    cohort_filter: str = "first",
    nth: int = 1,
) -> DataFrame:
    """Return each cohort row with the results of several independent joins, run in one pass."""
    if not joins or len({join.name.lower() for join in joins}) < len(joins):
        raise ValueError("Give one or more joins, each with a name of its own")
    cohort = _Cohort(stream_df, cohort_activity, cohort_filter, nth)
    columns_by_join = {join.name: cohort.ask(join) for join in joins}
    result_columns = (
        join_columns[name].alias(template.format(join_name))
        for join_name, join_columns in columns_by_join.items()
        for name, template in _OUTPUT_NAME_TEMPLATES.items()
        if name in join_columns
    )
    return cohort.answers().select(*cohort.columns, *result_columns)


class _Cohort:
    """Selects the cohort rows and evaluates all joins registered on them in a single pass."""

    def __init__(
        self, stream_df: DataFrame, activity: str, cohort_filter: str, nth: int
    ) -> None:
        self._stream = stream_df
        self._activity = activity
        self._is_kept = _cohort_condition(cohort_filter, nth)
        self._came_numbered = OCCURRENCE_COLUMN in stream_df.columns
        # If rows are numbered here, the cohort filter can only run afterwards. Any filter but 'all'
        # keeps one row per person, which must not treat a filtered-out row as its next cohort row.
        self._may_repeat = lit(self._came_numbered or cohort_filter == "all")
        self._tie_break = (
            ["activity_id", OCCURRENCE_COLUMN]
            if self._came_numbered
            else ["activity_id"]
        )
        self._carried = [*columns_except(stream_df, [JOIN_KEY]), JOIN_KEY]
        self._timeline = Timeline()
        self._joins: list[TemporalJoin] = []

    @property
    def columns(self) -> list[str]:
        """The stream's column names, including the occurrence and repeated-at columns."""
        names = [
            *columns_except(self._stream, [JOIN_KEY]),
            OCCURRENCE_COLUMN,
            REPEATED_AT_COLUMN,
        ]
        return list(dict.fromkeys(names))

    def ask(self, join: TemporalJoin) -> dict[str, Column]:
        """Register a join and return its output columns as expressions over `answers`."""
        self._joins.append(join)
        return _JoinResultBuilder(join, self._timeline, self._stream.schema).columns()

    def answers(self) -> DataFrame:
        """Return the numbered, filtered cohort rows with the measures that the joins need."""
        timeline = self._timeline
        is_cohort = col("activity") == self._activity
        next_ts = timeline.read(
            ordered.following(timeline.cohort_value("ts", col("ts")))
        )
        derived_columns = {NEXT_COHORT_TS: when(self._may_repeat, next_ts)}
        if self._came_numbered:
            is_cohort &= self._is_kept
        else:
            prior_count = timeline.read(
                ordered.sum_before(timeline.cohort_value("one", lit(1)))
            )
            derived_columns |= {
                OCCURRENCE_COLUMN: (prior_count + 1).cast("int"),
                REPEATED_AT_COLUMN: next_ts,
            }

        targets = (join.target_activity for join in self._joins)
        df = with_join_key(filter_activities(self._stream, self._activity, *targets))
        df = df.withColumn(IS_COHORT, is_cohort)
        if any(
            join.scope == "in_between" and join.pick != "first" for join in self._joins
        ):
            cohort_df = transform_with_skew_isolation(
                df, [JOIN_KEY], self._run_with_neighbours
            )
        else:
            cohort_df = timeline.run(df, self._carried, self._tie_break)
        return cohort_df.withColumns(derived_columns).where(self._is_kept)

    def _run_with_neighbours(self, df: DataFrame, hot: HotGroups) -> DataFrame:
        """Add adjacent cohort timestamps before the scan, for joins that probe at the next one."""
        cohort_ts = when(col(IS_COHORT), col("ts"))
        measures = {
            NEXT_COHORT_TS: ordered.following(when(self._may_repeat, cohort_ts)),
            _LATEST_COHORT_TS: ordered.previous(cohort_ts),
        }
        windowed_df = ordered.with_window_measures(
            df, [JOIN_KEY], ["ts", *self._tie_break], measures, hot=hot
        )
        if hot:
            windowed_df = materialize(windowed_df)
        # Break ties on the range end so the duplicate row that sorted last above sorts last again.
        bounded_df = windowed_df.withColumn(_RANGE_END, _in_between_upper_bound())
        return self._timeline.run(
            bounded_df, self._carried, [*self._tie_break, _RANGE_END], hot
        )


def _cohort_condition(cohort_filter: str, nth: int) -> Column:
    conditions = {
        "all": lit(True),
        "first": col(OCCURRENCE_COLUMN) == 1,
        "last": isnull(REPEATED_AT_COLUMN),
        "nth": col(OCCURRENCE_COLUMN) == nth,
    }
    if cohort_filter not in conditions:
        choices = ", ".join(conditions)
        raise ValueError(
            f"Unknown cohort filter {cohort_filter!r}; choose from {choices}"
        )
    return conditions[cohort_filter]


def _in_between_upper_bound() -> Column:
    return coalesce(NEXT_COHORT_TS, to_timestamp_ntz(_MAX_TIMESTAMP))


def _get_range_bounds(join: TemporalJoin) -> tuple[Probe | None, Probe | None]:
    """Return the start and end probes of a cohort row's target range; None means unbounded."""
    span = join.span
    if join.scope == "before":
        start = span and Probe(f"{span} before", False, span.before("ts"))
        return start, Probe.at_own_time(after_ties=False)
    if join.scope == "after":
        end = span and Probe(f"{span} after", True, span.after("ts"))
        return Probe.at_own_time(after_ties=True), end
    if join.scope == "in_between":
        return Probe.at_own_time(after_ties=True), Probe(
            "next", False, _in_between_upper_bound()
        )
    return None, None


class _JoinResultBuilder:
    """Builds a join's output columns from window measures at the start and end of its range."""

    def __init__(
        self, join: TemporalJoin, timeline: Timeline, schema: StructType
    ) -> None:
        self._join = join
        self._timeline = timeline
        self._start, self._end = _get_range_bounds(join)
        self._came_numbered = OCCURRENCE_COLUMN in schema.names
        input_type = schema["revenue_impact"].dataType
        self._revenue_type = (
            input_type if isinstance(input_type, DecimalType) else _EXACT_REVENUE_TYPE
        )

    def columns(self) -> dict[str, Column]:
        return (
            self._aggregate_columns()
            if self._join.pick == "aggregate"
            else self._pick_columns()
        )

    def _pick_columns(self) -> dict[str, Column]:
        occurrence_columns = [OCCURRENCE_COLUMN] if self._came_numbered else []
        row_column = self._value(
            "row", struct("activity_id", "ts", "feature_json", *occurrence_columns)
        )
        count_column = self._value("one", lit(1))
        if self._join.pick == "first":
            start = None if self._join.scope == "before" else self._start
            row = self._first_from(start, row_column)
            occurrence = self._sum_until(start, count_column) + 1
        else:
            row = self._last(row_column)
            occurrence = self._sum_through_end(count_column)
        has_match = self._contains(row["ts"])
        target_columns = {
            "target_activity_id": row["activity_id"],
            "target_timestamp": row["ts"],
            "target_features": row["feature_json"],
            "target_occurrence": (
                row[OCCURRENCE_COLUMN]
                if self._came_numbered
                else occurrence.cast("int")
            ),
            **self._day_counts(row["ts"]),
        }
        matched_columns = {
            name: when(has_match, value) for name, value in target_columns.items()
        }
        return {**matched_columns, "target_occurred": has_match.cast("int")}

    def _day_counts(self, target_ts: Column) -> dict[str, Column]:
        if self._join.scope == "before":
            return {"days_since_target": datediff("ts", target_ts)}
        if self._join.scope == "after":
            return {"days_to_target": datediff(target_ts, "ts")}
        if self._join.scope == "in_between":
            return {
                "days_since_cohort_start": datediff(target_ts, "ts"),
                "days_to_cohort_end": datediff(NEXT_COHORT_TS, target_ts),
            }
        return {}

    def _aggregate_columns(self) -> dict[str, Column]:
        ts_column = self._value("ts", col("ts"))
        count_column = self._value("one", lit(1))
        revenue_column = self._value(
            "revenue", col("revenue_impact").cast(self._revenue_type)
        )
        first_ts = self._first_from(self._start, ts_column)
        has_match = self._contains(first_ts)
        last_occurrence = self._sum_through_end(count_column)
        count = last_occurrence - self._sum_until(self._start, count_column)
        revenue = self._sum_through_end(revenue_column) - self._sum_until(
            self._start, revenue_column
        )
        total_type = DecimalType(38, self._revenue_type.scale)
        max_occurrence = (
            self._highest_stored_number()
            if self._came_numbered
            else last_occurrence.cast("int")
        )
        return {
            "target_count": when(has_match, count).otherwise(0),
            "first_target_timestamp": when(has_match, first_ts),
            "last_target_timestamp": when(has_match, self._last(ts_column)),
            "max_target_occurrence": when(has_match, max_occurrence),
            "total_target_revenue": when(has_match, revenue)
            .otherwise(0)
            .cast(total_type),
            "target_occurred": has_match.cast("int"),
        }

    def _highest_stored_number(self) -> Column:
        """Return the maximum `activity_occurrence` in the range.

        Occurrences numbered per device are not monotonic along a person's timeline, and running
        maxima cannot be subtracted. For ranges bounded on both sides, time is split into blocks so
        that each range is a suffix of one block plus a prefix of the next. The start probe reads
        the suffix maximum and the end probe reads the prefix maximum.
        """
        start = self._start
        end = self._end
        span = self._join.span
        read = self._timeline.read
        occurrence_column = self._value("occurrence", col(OCCURRENCE_COLUMN))

        def max_in_block(
            block: Column, probe_block: Column, max_measure: Callable, probe: Probe
        ) -> Column:
            entry = struct(block.alias("block"), col(occurrence_column).alias("number"))
            max_entry = read(
                max_measure(when(isnotnull(occurrence_column), entry)), probe
            )
            return when(max_entry["block"] == probe_block, max_entry["number"])

        if span is not None:
            prefix_max = max_in_block(
                span.block("ts"), span.block(end.time), ordered.max_before, end
            )
            suffix_max = max_in_block(
                -span.block("ts"), -span.block(start.time), ordered.max_after, start
            )
            return greatest(prefix_max, suffix_max)
        if self._join.scope == "in_between":
            return max_in_block(
                nullif(_LATEST_COHORT_TS, "ts"), col("ts"), ordered.max_before, end
            )
        if self._join.scope == "before":
            return read(ordered.max_before(occurrence_column), end)
        if self._join.scope == "after":
            return read(ordered.max_after(occurrence_column), start)
        return read(ordered.group_max(occurrence_column))

    def _value(self, label: str, value: Column) -> str:
        return self._timeline.target_value(self._join.target_activity, label, value)

    def _first_from(self, start: Probe | None, column: str) -> Column:
        measure = ordered.following if start else ordered.group_first
        return self._timeline.read(measure(column), start)

    def _last(self, column: str) -> Column:
        measure = ordered.previous if self._end else ordered.group_last
        return self._timeline.read(measure(column), self._end)

    def _sum_until(self, start: Probe | None, column: str) -> Column:
        return (
            self._timeline.read(ordered.sum_before(column), start) if start else lit(0)
        )

    def _sum_through_end(self, column: str) -> Column:
        measure = ordered.sum_before if self._end else ordered.group_sum
        return or_zero(self._timeline.read(measure(column), self._end))

    def _contains(self, timestamp: Column) -> Column:
        in_range = timestamp.isNotNull()
        if self._start:
            in_range &= self._start.precedes(timestamp)
        if self._end:
            in_range &= ~self._end.precedes(timestamp)
        return in_range.eqNullSafe(True)
