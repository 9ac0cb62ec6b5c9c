"""Near-duplicate detection with HyperMinHash locality-sensitive hashing and exact verification.

Exact duplicates collapse into one node. Nodes that match on a band of registers share an LSH
bucket. Every pair in a bucket is a candidate, resolved in two passes without listing all pairs:

1. Compare each node with the hub of each of its buckets: the member whose buckets have the largest
   total load across all bands. This is linear and connects a near-duplicate group of any size.
2. Compare bucket members that are still in different components, so no candidate edge is missed.
   Only this pass can be quadratic in bucket size, and it is distributed across tasks. Texts that
   share one long passage can form a hot bucket without being near duplicates, so hot buckets are
   first pruned by counting each text's exclusive shingles, which needs no pairwise comparison.

Both passes operate on panels: batches of nodes to compare, sized to fit one task. Each panel first
filters pairs by their sketch-estimated similarity. Only the remaining nodes are joined to their
texts and verified on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftleft,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from footfall.llm import hyperminhash
from footfall.llm.arrays import (
    factorize,
    to_list_array,
    unpack_list_array,
    split_by_size,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from footfall.llm.hyperminhash import REGISTER_TYPE, REGISTERS, ShingleSets
from footfall.llm.tasks import (
    MEGABYTE,
    Batches,
    Columns,
    materialize_if_derived,
    map_chunks,
    map_partitions,
    materialize_with_cleanup,
    align_chunks_to_groups,
)
from footfall.llm.texts import text_bytes
from footfall.operators.components import connected_components
from footfall.operators.skew import lookup_join, prefiltered_lookup_join
from footfall.storage.scratch import materialize

_ROW_KEY = ["doc_id", "digest"]
_BAND_BITS = 8
_MAX_BLOCK_NODES = 256
# At this many blocks or more, counting a bucket's shingles is cheaper than comparing its pairs.
_HOT_BUCKET_BLOCKS = 5
# The `party` of nodes known to be mutually dissimilar; other nodes use their component id.
# Nodes with the same `party` need not be compared.
_DISSIMILAR_GROUP = -1
# A pair is verified unless its estimate is this many standard errors below the threshold.
_SAFETY_MARGIN = 5
# A panel compares either _LEFT nodes with _RIGHT nodes, or all pairs of _EITHER nodes.
_LEFT, _RIGHT, _EITHER = range(3)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity between the shingle sets of near duplicates.
        band_registers: Registers per band. A value of 6 gives 42 bands and a false negative rate
            of about three per million at similarity 0.8. Use fewer for a lower threshold.
        block_bytes: Approximate limit on the text size of each side of a panel.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_registers: int = 6
    block_bytes: int = MEGABYTE

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be in (0, 1]."
            )
        if not 1 <= self.band_registers <= REGISTERS:
            raise ValueError(f"A band has 1 to {REGISTERS} registers.")

    @property
    def bands(self) -> int:
        """The number of LSH bands per sketch."""
        return REGISTERS // self.band_registers

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6)


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of `docs` to its connected component of near duplicates.

    Returns `doc_id`, `digest` (SHA-256 of the text), `n_shingles`, `component_id` (the smallest id
    in the group) and `kept` (whether the row has that id). Other input columns are not read. The
    similarity threshold is inclusive.

    Texts are never truncated. A text that is null or has no words has no shingles and forms a
    singleton group. Duplicate rows get the same result, and a shared id does not link different
    texts. A row with a null id is matched normally, but is kept only if every id in its group is
    null. Empty input returns no rows.
    """
    keyed = _with_digest(materialize_if_derived(docs.select("doc_id", "text")))
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _compute_groups(keyed, config)
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as `kept`, with all input columns.

    Rows with the same id and text are deduplicated.
    """
    docs = materialize_if_derived(docs)
    groups = near_duplicate_groups(docs, config)
    key_counts = groups.groupBy(*_ROW_KEY, "kept").count()
    duplicates = materialize(key_counts.where(~col("kept") | (col("count") > 1)))
    keyed = _with_digest(docs.select("doc_id", "text", struct("*").alias("row"))).drop(
        "text"
    )
    unique_rows = lookup_join(
        keyed, duplicates.select(*_ROW_KEY), _ROW_KEY, "left_anti"
    )
    repeated = prefiltered_lookup_join(
        keyed, duplicates.where("kept").select(*_ROW_KEY), _ROW_KEY
    )
    return unique_rows.unionByName(repeated.dropDuplicates(_ROW_KEY)).select("row.*")


def _with_digest(docs: DataFrame) -> DataFrame:
    return docs.withColumn("digest", unhex(sha2(coalesce("text", lit("")), 256)))


def _compute_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketched = materialize(_compute_sketches(docs, config))
    agg_exprs = (first(name).alias(name) for name in ("n_shingles", "load", "sketch"))
    digest_groups = sketched.where(col("n_shingles") > 0).groupBy("digest")
    nodes = materialize(
        digest_groups.agg(F.min("doc_id").alias("doc_id"), *agg_exprs).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    members = materialize(_find_candidate_buckets(nodes, config))
    candidates = nodes.join(members, "node", "left_semi")
    sketches = materialize(candidates.select("node", *_ROW_KEY, "n_shingles", "sketch"))
    node_keys = materialize(sketches.select("node", *_ROW_KEY))
    texts = (
        prefiltered_lookup_join(docs, node_keys, _ROW_KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    mappings = _link_in_two_passes(
        members, sketches.drop(*_ROW_KEY), materialize(texts), config
    )

    grouped = materialize(_with_components(node_keys, mappings))
    canonical_ids = materialize(
        grouped.groupBy("component").agg(F.min("doc_id").alias("leader"))
    )
    by_digest = nodes.join(
        grouped.join(canonical_ids, "component").drop("doc_id"), "digest", "left"
    )
    by_digest = by_digest.select("digest", coalesce("leader", "doc_id").alias("leader"))
    component_id = coalesce("leader", "doc_id")
    # Materialize both sides so AQE can split partitions skewed by heavily duplicated texts.
    return sketched.join(materialize(by_digest), "digest", "left").select(
        *_ROW_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's sketch and `load`, its text size as a fraction of a block."""

    def sketch_chunk(chunk: pa.RecordBatch) -> Columns:
        sizes, registers = hyperminhash.sketch(chunk["text"], config.shingle_words)
        loads = chunk["n_bytes"].fill_null(0).to_numpy() / config.block_bytes
        loads = np.ceil(loads * _MAX_BLOCK_NODES) / _MAX_BLOCK_NODES
        return (
            chunk["doc_id"],
            chunk["digest"],
            sizes,
            loads,
            [row.tobytes() for row in registers],
        )

    schema = "doc_id long, digest binary, n_shingles long, load double, sketch binary"
    return map_chunks(
        docs.withColumn("n_bytes", octet_length("text")), sketch_chunk, schema
    )


def _find_candidate_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of multi-node buckets. `company` is the total load of a node's buckets."""
    band_bytes = config.band_registers * REGISTER_TYPE.itemsize
    registers = substring("sketch", col("band") * band_bytes + 1, band_bytes)
    bucket = shiftleft(xxhash64(registers), _BAND_BITS).bitwiseOR(col("band"))
    bands = explode(sequence(lit(0), lit(config.bands - 1)))
    banded = nodes.withColumn("band", bands).select(
        bucket.alias("bucket"), "node", "load"
    )
    sizes = banded.groupBy("bucket").agg(
        count("*").alias("size"), F.sum("load").alias("total")
    )
    candidate_buckets = materialize(sizes.where(col("size") > 1).drop("size"))
    total_load = F.sum("total").over(Window.partitionBy("node"))
    members = prefiltered_lookup_join(banded, candidate_buckets, ["bucket"])
    return members.select("bucket", "node", "load", total_load.alias("company"))


def _link_in_two_passes(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> list[DataFrame]:
    """Return one mapping per pass: node to component, then component to merged component."""
    hub = F.max(struct("company", "node")).alias("hub")
    with_hubs = members.join(materialize(members.groupBy("bucket").agg(hub)), "bucket")
    spokes = materialize(with_hubs.where(col("node") != col("hub.node")))

    first_pass = connected_components(
        _find_verified_edges(_build_hub_comparisons(spokes), sketches, texts, config)
    )
    unresolved = materialize(
        _with_components(_merge_overlapping_buckets(spokes), [first_pass])
    )
    candidates = unresolved.withColumn("party", col("component"))
    layout = _plan_bucket_blocks(candidates)
    hot_buckets = layout.where(col("mixed_blocks") >= _HOT_BUCKET_BLOCKS).select(
        "bucket", "main"
    )
    if not hot_buckets.isEmpty():
        candidates = materialize(
            _prune_hot_buckets(candidates, hot_buckets, sketches, texts, config)
        )
        layout = _plan_bucket_blocks(candidates)
    edges = _find_verified_edges(
        _bucket_panels(candidates, layout), sketches, texts, config
    )
    return [first_pass, connected_components(edges)]


def _with_components(rows: DataFrame, mappings: list[DataFrame]) -> DataFrame:
    """Add each node's `component` by applying the component mappings in order."""
    rows = rows.withColumn("component", col("node"))
    for mapping in mappings:
        rows = rows.join(mapping.toDF("component", "larger"), "component", "left")
        rows = rows.withColumn("component", coalesce("larger", "component")).drop(
            "larger"
        )
    return rows


def _build_hub_comparisons(spokes: DataFrame) -> DataFrame:
    """Build panels that compare each hub once with every other member of its buckets."""
    block = _block_id(ceil("hub.company"))
    pairs = spokes.select(col("hub.node").alias("hub"), block.alias("block"), "node")
    assignments = pairs.select(
        "hub", "block", posexplode(array("hub", "node")).alias("side", "node")
    )
    return assignments.distinct().select(
        concat_ws(" ", "hub", "block").alias("panel"),
        lit(-1).alias("band"),
        "side",
        "node",
        col("node").alias("component"),
    )


def _merge_overlapping_buckets(spokes: DataFrame) -> DataFrame:
    """Merge buckets with the same hub when they overlap enough for this to reduce the pair count.

    A near-duplicate group shares a bucket in almost every band and would be compared in each.
    """
    spokes = spokes.withColumn("hub", col("hub.node"))
    n_buckets, n_nodes = (
        approx_count_distinct(name, 0.2) for name in ("bucket", "node")
    )
    should_merge = (n_nodes**2 * n_buckets < count("*") ** 2).alias("overlap")
    hubs = materialize(spokes.groupBy("hub").agg(should_merge))
    # Merged buckets use band 0, so none of their pairs is skipped in favour of an earlier band.
    merged_bucket = when(col("overlap"), shiftleft(xxhash64("hub"), _BAND_BITS))
    bucket = coalesce(merged_bucket, "bucket").alias("bucket")
    return spokes.join(hubs, "hub").select(bucket, "node", "load").distinct()


def _prune_hot_buckets(
    members: DataFrame,
    hot_buckets: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Prune comparisons in `hot_buckets` that cannot meet the similarity threshold.

    At threshold t, both sets of a matching pair share at least a fraction t of their shingles, and
    the smaller at least 2t / (1 + t). Nodes sharing less than t with all other hot-bucket nodes
    combined are dropped from those buckets. Nodes sharing less than 2t / (1 + t) cannot match each
    other, so they get the same `party`. A bucket's `main` component keeps its own `party`.
    """
    hot_nodes = (
        lookup_join(members, hot_buckets, ["bucket"], "left_semi")
        .select("node")
        .distinct()
    )
    exclusive = _count_exclusive_shingles(
        texts.join(hot_nodes, "node"), config.shingle_words
    )
    size = col("n_shingles")
    n_shared = col("n_shingles") - col("n_private")
    num, denom = config.ratio.as_integer_ratio()
    dissimilar = exclusive.join(sketches, "node").where(
        n_shared * (num + denom) < size * 2 * num
    )
    dissimilar = materialize(
        dissimilar.select("node", (n_shared * denom < size * num).alias("is_alone"))
    )

    flagged = lookup_join(members, hot_buckets, ["bucket"], "left").join(
        dissimilar, "node", "left"
    )
    is_dissimilar = (
        isnotnull("main") & isnotnull("is_alone") & (col("party") != col("main"))
    )
    retained = flagged.where(~(is_dissimilar & col("is_alone")))
    group_id = when(is_dissimilar, _DISSIMILAR_GROUP).otherwise(col("party"))
    return retained.withColumn("party", group_id).select(*members.columns)


def _count_exclusive_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles exclusive to each node. Hash collisions can only lower the count."""

    def aggregate_chunk(chunk: pa.RecordBatch) -> Columns:
        hashes, row_ids = hyperminhash.shingle_hashes(chunk["text"], shingle_words)
        postings = pa.table(
            {"shingle": hashes.view(np.int64), "node": chunk["node"].take(row_ids)}
        )
        by_shingle = postings.group_by("shingle", use_threads=False)
        node_ranges = by_shingle.aggregate([("node", "min"), ("node", "max")])
        return [
            node_ranges[name].combine_chunks()
            for name in ("shingle", "node_min", "node_max")
        ]

    partial = map_chunks(texts, aggregate_chunk, "shingle long, node long, last long")
    node_ranges = partial.groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("last").alias("last")
    )
    exclusive = node_ranges.where(col("node") == col("last"))
    return exclusive.groupBy("node").agg(count("*").alias("n_private"))


def _plan_bucket_blocks(members: DataFrame) -> DataFrame:
    """Compute the block layout of each bucket with more than one `party`.

    In a large bucket the largest group (`main`) gets dedicated trailing blocks, which need not be
    compared with each other.
    """
    group_loads = members.groupBy("bucket", "party").agg(F.sum("load").alias("load"))
    buckets = group_loads.groupBy("bucket").agg(
        F.sum("load").alias("total"), F.max(struct("load", "party")).alias("main")
    )
    main_load = when(col("total") > 1, col("main.load")).otherwise(0)
    layout = buckets.where(col("total") > col("main.load")).select(
        "bucket",
        when(main_load > 0, col("main.party")).alias("main"),
        ceil(col("total") - main_load).alias("mixed_blocks"),
        ceil(main_load).alias("main_blocks"),
    )
    return materialize(layout)


def _bucket_panels(members: DataFrame, layout: DataFrame) -> DataFrame:
    """Build panels of one or two blocks to compare bucket members with different `party` values."""
    n_mixed = col("mixed_blocks")
    n_main = col("main_blocks")
    is_main = col("party") == col("main")
    last_block = when(is_main, n_mixed).otherwise(n_mixed + n_main) - 1
    assignments = (
        members.join(layout, "bucket")
        .withColumn(
            "own",
            when(is_main, n_mixed + _block_id(n_main)).otherwise(_block_id(n_mixed)),
        )
        .withColumn("other", explode(sequence(lit(0), last_block)))
    )
    own, other = col("own"), col("other")
    return assignments.select(
        concat_ws(" ", "bucket", least(own, other), greatest(own, other)).alias(
            "panel"
        ),
        col("bucket").bitwiseAND(2**_BAND_BITS - 1).cast("int").alias("band"),
        when(own < other, _LEFT)
        .when(own > other, _RIGHT)
        .otherwise(_EITHER)
        .alias("side"),
        "node",
        "component",
    )


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _find_verified_edges(
    seats: DataFrame, sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges between components to connect every match in the panels."""

    def filter_partition(chunks: Batches) -> Iterator[Columns]:
        return (
            _filter_candidate_pairs(batch, config)
            for batch in align_chunks_to_groups(chunks, "panel")
        )

    def verify_partition(chunks: Batches) -> Iterator[Columns]:
        return (
            _verify_candidate_pairs(batch, config)
            for batch in align_chunks_to_groups(chunks, "panel")
        )

    with_sketches = (
        seats.join(sketches, "node")
        .repartition("panel")
        .sortWithinPartitions("panel", "side")
    )
    schema = "panel string, node long, component long, partners array<long>"
    candidates = map_partitions(with_sketches, filter_partition, schema).join(
        texts, "node"
    )
    by_panel = candidates.repartition("panel").sortWithinPartitions("panel")
    return map_partitions(by_panel, verify_partition, "a long, b long")


def _filter_candidate_pairs(batch: pa.RecordBatch, config: SimilarityConfig) -> Columns:
    """Return the rows of pairs that pass the sketch filter; left rows list their `partners`."""
    sides = batch["side"].to_numpy()
    components = batch["component"].to_numpy()
    bounds = run_offsets(factorize(batch["panel"])[0])
    sizes = np.diff(bounds)
    row_ids = np.arange(len(batch))
    ends = np.repeat(bounds[1:], sizes)
    right_starts = ends - np.repeat(segment_sums(sides == _RIGHT, bounds), sizes)
    starts = np.select(
        [sides == _LEFT, sides == _EITHER], [right_starts, row_ids + 1], ends
    )
    counts = ends - starts
    registers = (
        text_bytes(batch["sketch"])[0].view(REGISTER_TYPE).reshape(-1, REGISTERS)
    )
    bands = batch["band"].to_numpy()
    n_shingles = batch["n_shingles"].to_numpy()

    candidate_pairs = []
    for part in split_by_size(counts, 2**13):
        pairs = np.stack(
            [
                np.repeat(row_ids[part], counts[part]),
                concat_ranges(starts[part], counts[part]),
            ]
        )
        pairs = pairs[:, np.not_equal(*components[pairs])]
        pairs = pairs[
            :,
            _may_meet_threshold(registers[pairs], n_shingles[pairs], config.threshold),
        ]
        # Deduplicate pairs across buckets by comparing them only in their first shared band.
        first_bands = _first_shared_band(registers[pairs], config)
        candidate_pairs.append(pairs[:, first_bands >= bands[pairs[0]]])
    left, right = np.concatenate(candidate_pairs, axis=1)
    candidate_rows = np.union1d(left, right)
    offsets = np.append(np.searchsorted(left, candidate_rows), len(left))
    partners = to_list_array(offsets, batch["node"].take(right))
    return (
        *batch.select(["panel", "node", "component"]).take(candidate_rows).columns,
        partners,
    )


def _may_meet_threshold(
    registers: np.ndarray, sizes: np.ndarray, threshold: float
) -> np.ndarray:
    estimates, n_buckets = hyperminhash.estimate_jaccard(*registers, *sizes)
    margins = (
        _SAFETY_MARGIN * np.sqrt(threshold * (1 - threshold) / n_buckets)
        + 1 / n_buckets
    )
    passes_size_filter = sizes.min(axis=0) + 1 > threshold * sizes.max(axis=0)
    return passes_size_filter & (estimates + margins >= threshold)


def _first_shared_band(registers: np.ndarray, config: SimilarityConfig) -> np.ndarray:
    shape = config.bands, config.band_registers
    matches = np.equal(*registers)[:, : shape[0] * shape[1]]
    return matches.reshape(-1, *shape).all(axis=2).argmax(axis=1)


def _verify_candidate_pairs(batch: pa.RecordBatch, config: SimilarityConfig) -> Columns:
    """Verify pairs by exact Jaccard similarity, skipping those already connected in this batch."""
    threshold = config.ratio
    nodes, node_to_row, row_to_node = np.unique(
        batch["node"].to_numpy(), return_index=True, return_inverse=True
    )
    shingle_sets = ShingleSets(batch["text"].take(node_to_row), config.shingle_words)
    components = batch["component"].to_numpy()[node_to_row]
    offsets, partners = unpack_list_array(batch["partners"])
    partners = np.searchsorted(nodes, partners.to_numpy())

    sources, targets = [], []
    for row in np.flatnonzero(np.diff(offsets)):
        node = row_to_node[row]
        candidates = partners[offsets[row] : offsets[row + 1]]
        candidates = candidates[components[candidates] != components[node]]
        intersection = shingle_sets.overlaps(node, candidates)
        union = shingle_sets.sizes[node] + shingle_sets.sizes[candidates] - intersection
        matches = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        for component in set(components[matches].tolist()):
            sources.append(components[node])
            targets.append(component)
            components[components == component] = components[node]
    return sources, targets
