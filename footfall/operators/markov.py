"""Removal effects in a first-order Markov chain of customer journeys.

Let N be the fundamental matrix: N(i, j) is the expected number of visits to state j from state i.
A walk from the start reaches channel c with probability N(start, c) / N(c, c), and then converts
with probability N(c, won). Their product is the conversion probability lost by removing c, so a few
entries of N give the removal effects of all channels at once.

Those entries are computed by Gaussian elimination, entirely in Spark. Channels are free text, so
the number of rare ones is unbounded. They have low degree and are removed by sparse elimination,
the remaining matrix is inverted in dense tiles, and back substitution recovers the entries of the
rare channels. This is selected inversion (Erisman and Tinney, CACM 1975), and it is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    stack,
    struct,
    substr,
    when,
    xxhash64,
)

from footfall.functions.columns import ColumnOrName
from footfall.functions.numbers import safe_divide
from footfall.operators.matrices import inverse_at_transposed_entries
from footfall.operators.skew import lookup_join
from footfall.storage.scratch import materialize

START, WON, LOST = "start", "won", "lost"
# A tile of this many channels takes 8 MB.
TILE_CHANNELS = 1_000

# Eliminating a channel with more edges than this could add more edges than it removes (fill-in).
_RARE_CHANNEL_EDGE_THRESHOLD = 16
# A pass over the edges must eliminate at least this fraction of the channels to justify its cost.
_MIN_ELIMINATION_FRACTION = 0.1
_CHANNEL_PREFIX = "channel:"
_EDGE_KEYS = ["source", "target"]


def channel_state(channel: ColumnOrName) -> Column:
    """Return a channel's state name, prefixed to avoid colliding with `START`, `WON` or `LOST`."""
    return concat(lit(_CHANNEL_PREFIX), channel)


def compute_removal_effects(
    transitions: DataFrame, tile_size: int = TILE_CHANNELS
) -> DataFrame:
    """Compute the fraction of conversion probability lost by redirecting each channel to `LOST`.

    Args:
        transitions: One row per step of each journey, with `source` and `target` states. Every
            journey runs from `START` through channels to `WON` or `LOST`.
    """
    counts = materialize(transitions.groupBy(*_EDGE_KEYS).count())
    source_totals = counts.groupBy("source").agg(F.sum("count").alias("click_count"))
    source = col("source")
    target = col("target")
    start = lit(START)
    won = lit(WON)
    # Zero-probability edges leave the chain unchanged but force their entries of N to be computed.
    chain = _explode_and_sum_edges(
        lookup_join(counts, source_totals, ["source"], "inner"),
        (source, target, col("count") / col("click_count")),
        (source, source, lit(0.0)),
        (target, target, lit(0.0)),
        (won, won, lit(0.0)),
        (source, start, lit(0.0)),
        (won, source, lit(0.0)),
    )
    visits = _compute_reverse_edge_visits(materialize(chain), tile_size)

    def get_entry(condition: Column) -> Column:
        return F.max(when(condition, col("value")))

    through_prob = (
        get_entry(target == start)
        / get_entry(target == source)
        * get_entry(source == won)
    )
    by_state = visits.groupBy(
        when(source == won, target).otherwise(source).alias("source")
    )
    base_prob = visits.agg(get_entry((source == won) & (target == start))).scalar()
    removed_prob = least("through", base_prob)
    return (
        source_totals.where(_is_channel("source"))
        .join(by_state.agg(through_prob.alias("through")), "source")
        .select(
            substr(source, lit(len(_CHANNEL_PREFIX) + 1)).alias("channel"),
            "click_count",
            base_prob.alias("base_probability"),
            (base_prob - removed_prob).alias("probability_without"),
            safe_divide(removed_prob, base_prob).alias("removal_effect"),
        )
    )


def _compute_reverse_edge_visits(chain: DataFrame, tile_size: int) -> DataFrame:
    """Return each edge of the chain with N(target, source) as its `value`."""
    bypass_paths_by_pass = []
    while (state_count := chain.where("source = target").count()) > tile_size:
        rare_channels = materialize(_find_low_degree_channels(chain))
        if rare_channels.count() < _MIN_ELIMINATION_FRACTION * state_count:
            break
        chain, bypass_paths = _eliminate_channels(chain, rare_channels)
        bypass_paths_by_pass.append(bypass_paths)
    matrix = chain.selectExpr(*_EDGE_KEYS, "int(source = target) - value")
    inverse = inverse_at_transposed_entries(
        matrix.toDF("row", "column", "value"), tile_size
    )
    visits = materialize(inverse.toDF(*_EDGE_KEYS, "value"))
    source = col("source")
    via = col("via")
    target = col("target")
    in_weight = col("inward") * col("stay")
    out_weight = col("onward") * col("stay")
    for bypass_paths in reversed(bypass_paths_by_pass):
        # Count the first visit exactly once, on the WON -> START path that every channel has.
        first_visit = when((source == WON) & (target == START), col("stay")).otherwise(
            0
        )
        restored = _explode_and_sum_edges(
            lookup_join(bypass_paths, visits, _EDGE_KEYS, "inner"),
            (source, via, col("value") * out_weight),
            (via, target, col("value") * in_weight),
            (via, via, col("value") * in_weight * out_weight + first_visit),
        )
        visits = materialize(visits.unionByName(restored))
    return visits


def _eliminate_channels(
    chain: DataFrame, channels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Eliminate `channels`, returning the reduced chain and the two-hop paths through them."""
    self_loops = chain.where("source = target").selectExpr("source AS via", "value")
    loop_factors = channels.join(self_loops, "via").selectExpr(
        "via", "1 / (1 - value) AS stay"
    )
    edges = chain.where("source != target")
    in_edges = edges.toDF("source", "via", "inward").join(loop_factors, "via")
    bypass_paths = materialize(
        in_edges.join(edges.toDF("via", "target", "onward"), "via")
    )
    remaining = chain
    for endpoint in _EDGE_KEYS:
        remaining = lookup_join(
            remaining, channels.toDF(endpoint), [endpoint], "left_anti"
        )
    combined = remaining.unionByName(
        bypass_paths.selectExpr(*_EDGE_KEYS, "inward * stay * onward AS value")
    )
    return (
        materialize(combined.groupBy(*_EDGE_KEYS).agg(F.sum("value").alias("value"))),
        bypass_paths,
    )


def _find_low_degree_channels(chain: DataFrame) -> DataFrame:
    """Return, as `via`, the rare channels that rank below every adjacent channel by degree."""
    endpoints = chain.select(explode(array(*_EDGE_KEYS)).alias("via")).where(
        _is_channel("via")
    )
    ranks = materialize(
        endpoints.groupBy("via")
        .count()
        .select("via", struct("count", xxhash64("via"), "via"))
    )
    edges = chain.where(_is_channel("source") & _is_channel("target")).where(
        "source != target"
    )
    for endpoint in _EDGE_KEYS:
        edges = lookup_join(
            edges, ranks.toDF(endpoint, f"{endpoint}_rank"), [endpoint], "inner"
        )
    excluded = edges.select(
        greatest("source_rank", "target_rank")["via"].alias("via")
    ).distinct()
    candidates = ranks.toDF("via", "rank").where(
        col("rank.count") <= _RARE_CHANNEL_EDGE_THRESHOLD
    )
    return candidates.select("via").join(excluded, "via", "left_anti")


def _explode_and_sum_edges(
    df: DataFrame, *edges: tuple[Column, Column, Column]
) -> DataFrame:
    """Explode each row into (source, target, value) edges and sum the values per edge."""
    stacked = stack(lit(len(edges)), *(part for edge in edges for part in edge))
    exploded = df.select(stacked.alias(*_EDGE_KEYS, "value"))
    return exploded.groupBy(*_EDGE_KEYS).agg(F.sum("value").alias("value"))


def _is_channel(state_column: str) -> Column:
    return col(state_column).startswith(_CHANNEL_PREFIX)
