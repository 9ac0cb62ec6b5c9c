"""Identity stitching: linking anonymous devices to the customers who use them.

An identity event, such as a login or a payment, links a device to a customer. A device belongs to
a customer from shortly before their first such event until the next customer's window starts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from footfall.functions.columns import quoted
from footfall.functions.periods import Interval, to_timestamp_ntz
from footfall.operators import ordered
from footfall.operators.bloom import BloomFilter
from footfall.operators.relations import deduplicate, union_all
from footfall.operators.skew import (
    SAMPLED_COLUMN,
    SLICE_COLUMN,
    slice_hot_groups,
    find_hot_groups,
    with_sample_flag,
    with_materialized_sample,
)
from footfall.operators.streams import (
    ACTIVITY_COLUMNS,
    ID_COLUMNS,
    OCCURRENCE_COLUMN,
    REPEATED_AT_COLUMN,
    TIME_ORDER,
    number_occurrences,
    with_join_key,
)
from footfall.storage.scratch import is_small, materialize, materialize_if_large

DEVICE_COLUMN = "anonymous_customer_id"
DEVICE_CUSTOMER_KEY = (DEVICE_COLUMN, "customer")
# Flags rows that have a device and a timestamp but no customer; see `materialize_for_resolution`.
UNRESOLVED_COLUMN = "_open"

# People browse before they log in, so ownership starts this long before their first identity event.
OWNERSHIP_LOOKBACK = Interval(30, "minute")
# Sentinel bounds for each device's first and last window.
FIRST_WINDOW_START = "1970-01-01"
LAST_WINDOW_END = "2200-01-01"
CUSTOMER_SEPARATOR = ", "


def collect_identity_events(sources: Iterable[DataFrame]) -> DataFrame:
    """Union the identity sources, keeping rows with a non-null device, customer and timestamp."""
    columns = ("activity", *DEVICE_CUSTOMER_KEY, "activity_id", "ts")
    events = union_all(source.select(*columns) for source in sources)
    return events.where(
        isnotnull(DEVICE_COLUMN) & isnotnull("customer") & isnotnull("ts")
    )


def number_identity_events(events: DataFrame) -> DataFrame:
    """Add `identity_sequence`, the 1-based event number within each device-customer pair."""
    # The events are a small subset of their sources, which hot key detection would otherwise rescan.
    events = materialize_if_large(events)
    measures = {"identity_sequence": ordered.row_number()}
    numbered = ordered.with_window_measures(
        events, DEVICE_CUSTOMER_KEY, [*TIME_ORDER, "activity"], measures, ids=ID_COLUMNS
    )
    return numbered.withColumn(
        "identity_sequence", col("identity_sequence").cast("int")
    )


def aggregate_pair_stats(events: DataFrame) -> DataFrame:
    """Return the latest timestamp and the identity event count for each device-customer pair."""
    return events.groupBy(*DEVICE_CUSTOMER_KEY).agg(
        F.max("ts").alias("last_identity_event"),
        count("*").alias("total_identity_events"),
    )


def merge_pair_stats(pair_stats: DataFrame) -> DataFrame:
    """Merge `aggregate_pair_stats` results computed over disjoint sets of events."""
    return pair_stats.groupBy(*DEVICE_CUSTOMER_KEY).agg(
        F.max("last_identity_event").alias("last_identity_event"),
        F.sum("total_identity_events").alias("total_identity_events"),
    )


def summarize_devices(pair_stats: DataFrame) -> DataFrame:
    """Roll up `aggregate_pair_stats` to each device's latest event, counts and customer list.

    For hot devices, customers are sorted and concatenated per slice first, so that the task that
    writes the device's row only has to concatenate the partial lists.
    """
    pair_stats = materialize_if_large(pair_stats)
    partials = pair_stats.withColumns(
        {"customers": col("customer"), "customer_count": lit(1)}
    )
    if hot := find_hot_groups(pair_stats, [DEVICE_COLUMN]):
        sliced = slice_hot_groups(partials.where(hot.include()), hot, ["customer"]).rows
        slice_partials = _concat_customer_lists(
            sliced, DEVICE_COLUMN, SLICE_COLUMN
        ).drop(SLICE_COLUMN)
        partials = partials.where(~hot.include()).unionByName(slice_partials)
    return _concat_customer_lists(partials, DEVICE_COLUMN).drop("customer")


def get_first_identity_events(events: DataFrame) -> DataFrame:
    """Return the timestamp and id of the first identity event for each device-customer pair."""
    return deduplicate(
        events.select(*DEVICE_CUSTOMER_KEY, *TIME_ORDER),
        DEVICE_CUSTOMER_KEY,
        TIME_ORDER,
    )


def with_window_bounds(first_events: DataFrame) -> DataFrame:
    """Add `window_start` (exclusive) and `window_end` (inclusive) to the first identity events.

    Args:
        first_events: The output of `get_first_identity_events`.
    """
    measures = {"_earlier": ordered.previous("ts"), "_later": ordered.following("ts")}
    order_by = [*TIME_ORDER, "customer"]
    with_adjacent_ts = ordered.with_window_measures(
        materialize_if_large(first_events), [DEVICE_COLUMN], order_by, measures
    )
    start = when(isnotnull("_earlier"), OWNERSHIP_LOOKBACK.before("ts"))
    return with_adjacent_ts.select(
        *first_events.columns,
        coalesce(start, to_timestamp_ntz(FIRST_WINDOW_START)).alias("window_start"),
        coalesce(
            OWNERSHIP_LOOKBACK.before("_later"), to_timestamp_ntz(LAST_WINDOW_END)
        ).alias("window_end"),
    )


def build_ownership_windows(events: DataFrame) -> DataFrame:
    """Build the time window in which each device belongs to each of its customers.

    A device's windows are contiguous and non-overlapping. Only a customer's first event on a
    device counts, so a device that goes from A to B and back to A stays with B.
    """
    return with_window_bounds(get_first_identity_events(events)).select(
        *DEVICE_CUSTOMER_KEY,
        col("ts").alias("identity_timestamp"),
        "window_start",
        "window_end",
    )


def materialize_for_resolution(df: DataFrame, *flag_cols: str) -> DataFrame:
    """Materialize rows, partitioned so that `resolve_customers` reads them only once.

    Adds `UNRESOLVED_COLUMN` and `SAMPLED_COLUMN`, and partitions by both and by the boolean
    `flag_cols`.
    """
    return materialize(
        with_sample_flag(df.withColumn(UNRESOLVED_COLUMN, _needs_resolution())),
        *flag_cols,
        UNRESOLVED_COLUMN,
        SAMPLED_COLUMN,
    )


def resolve_customers(df: DataFrame, windows: DataFrame) -> DataFrame:
    """Fill each null `customer` with the device's owner as of the row's timestamp, if any.

    Joining on the device would pair every row of a shared device with every one of its windows.
    Instead, rows and window starts are sorted into one timeline per device, and each row takes the
    latest preceding start. Rows that need no resolution are not shuffled.
    """
    is_unresolved = (
        col(UNRESOLVED_COLUMN)
        if UNRESOLVED_COLUMN in df.columns
        else _needs_resolution()
    )
    resolved = _with_device_owners(df.where(is_unresolved), windows)
    return resolved.unionByName(df.where(~is_unresolved))


def build_activity_stream(
    df: DataFrame,
    windows: DataFrame | Callable[[DataFrame], DataFrame],
    order_by: Sequence[str] = TIME_ORDER,
    *,
    store_input: bool = True,
) -> DataFrame:
    """Build a resolved, numbered stream from any DataFrame with the standard activity columns.

    Anonymous rows get the customer who owned their device at the time. `activity_occurrence` and
    `activity_repeated_at` are then computed per person and activity. No rows are added or dropped,
    and extra columns are preserved.

    Large input is materialized once, partitioned by the unresolved and sample flags. One sample is
    used to detect hot devices and hot persons and to choose slice boundaries for both. A Bloom
    filter lets rows whose device has no window skip the shuffle for the owner lookup.

    Args:
        windows: The output of `build_ownership_windows`. If the windows derive from `df`, pass a
            function that builds them from the rows with a customer, so sources are read only once.
        order_by: `ts`, followed by tie-breaker columns.
        store_input: If False, materialize only the sample. Suitable for deterministic input that
            requires no shuffle to compute.

    Raises:
        ValueError: A standard column is missing.
    """
    if missing := [name for name in ACTIVITY_COLUMNS if name not in df.columns]:
        raise ValueError(f"An activity stream needs the columns {', '.join(missing)}")
    df = df.drop(OCCURRENCE_COLUMN, REPEATED_AT_COLUMN)
    flagged = df.withColumn(UNRESOLVED_COLUMN, _needs_resolution())
    is_large = not is_small(df)
    if is_large and store_input:
        flagged = materialize(
            with_sample_flag(flagged), UNRESOLVED_COLUMN, SAMPLED_COLUMN, dense=True
        )
    elif is_large:
        flagged = with_materialized_sample(flagged, order_by)
    unresolved = flagged.where(UNRESOLVED_COLUMN)
    passthrough = flagged.where(~col(UNRESOLVED_COLUMN))
    windows = windows(passthrough) if callable(windows) else windows
    if (
        is_large
        and df.schema[DEVICE_COLUMN].dataType
        == windows.schema[DEVICE_COLUMN].dataType
        == StringType()
    ):
        device_hash = xxhash64(DEVICE_COLUMN)
        known_devices = BloomFilter.of(windows, device_hash)
        # A null hash never matches, so one scan finds all the rows that need no owner lookup.
        candidates, passthrough = known_devices.split(
            flagged, when(col(UNRESOLVED_COLUMN), device_hash)
        )
        # Filter on the flag explicitly so that the other scan can prune rows that need no resolution.
        unresolved = candidates.where(UNRESOLVED_COLUMN)
    resolved = _with_device_owners(unresolved, windows)
    if is_large:
        resolved = materialize(resolved, SAMPLED_COLUMN, dense=True)
    numbered = number_occurrences(
        with_join_key(resolved.unionByName(passthrough)), order=order_by
    )
    return numbered.select(
        *map(quoted, df.columns), OCCURRENCE_COLUMN, REPEATED_AT_COLUMN
    )


def _needs_resolution() -> Column:
    return isnull("customer") & isnotnull(DEVICE_COLUMN) & isnotnull("ts")


def _with_device_owners(unresolved: DataFrame, windows: DataFrame) -> DataFrame:
    window_starts = windows.where(col("window_start") < col("window_end")).select(
        DEVICE_COLUMN,
        col("window_start").alias("ts"),
        struct("customer", "window_end").alias("_window"),
    )
    if SAMPLED_COLUMN in unresolved.columns:
        window_starts = with_sample_flag(window_starts)
    # Window starts are exclusive, so on timestamp ties the row sorts before the window.
    timeline = union_all([unresolved, window_starts]).withColumn(
        "_is_start", isnotnull("_window")
    )
    measures = {"_owner": ordered.previous("_window")}
    with_owner = ordered.with_window_measures(
        timeline, [DEVICE_COLUMN], ["ts", "_is_start"], measures, ids=ID_COLUMNS
    )
    owner = when(col("ts") <= col("_owner.window_end"), col("_owner.customer"))
    resolved = with_owner.where(~col("_is_start")).withColumn("customer", owner)
    return resolved.drop("_window", "_is_start", "_owner")


def _concat_customer_lists(partials: DataFrame, *keys: str) -> DataFrame:
    """Concatenate partial customer lists, ordered by `customer`, the minimum value in each list."""
    sorted_lists = sort_array(collect_list(struct("customer", "customers")))
    return partials.groupBy(*keys).agg(
        F.min("customer").alias("customer"),
        F.max("last_identity_event").alias("last_identity_event"),
        F.sum("customer_count").alias("customer_count"),
        array_join(sorted_lists["customers"], CUSTOMER_SEPARATOR).alias("customers"),
        F.sum("total_identity_events").alias("total_identity_events"),
    )
