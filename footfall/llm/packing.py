"""Pack tokenized documents into fixed-capacity training sequences.

Spark counts the pieces of each length, `patterns.plan_bins` builds a packing plan from that
histogram, and Spark assigns each piece to a slot by its rank among pieces of the same length.
Packing is therefore global across the corpus, while the driver holds only the histogram and plan.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    from_json,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from footfall.llm.patterns import PackingPlan, plan_bins
from footfall.llm.tasks import Columns, map_chunks, get_num_shuffle_partitions
from footfall.llm.texts import byte_slices
from footfall.llm.tokens import CachedTokenizer, BroadcastFile
from footfall.storage.scratch import materialize

_ID_TYPE = np.dtype("<u4")
_MAX_PLANNED_SIZES = 1024
_MAX_ROWS_PER_SALT = 1_000_000


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split into pieces of at most `capacity` ids.

    Only a document's first piece can be shorter than `capacity`. The output columns are `doc_id`,
    `piece` (zero-based), `start` (token offset in the document), `length`, and `ids` encoded as
    little-endian uint32. Other input columns are not read.

    A null or empty text produces one piece containing only the end id. Duplicate rows and rows
    with a null id are processed normally. Empty input returns no rows.
    """
    tokenizer_file = BroadcastFile.read(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(chunk: pa.RecordBatch) -> Columns:
        lengths, ids = tokenizer_file.opened(CachedTokenizer).encode(chunk["text"])
        data = (
            np.insert(ids, np.cumsum(lengths), end_id).astype(_ID_TYPE).view(np.uint8)
        )
        counts = lengths // capacity + 1
        rows = lengths_to_segment_ids(counts)
        piece_indices = concat_ranges(0, counts)
        ends = lengths[rows] % capacity + 1 + piece_indices * capacity
        starts = np.maximum(ends - capacity, 0)
        bounds = (
            lengths_to_offsets(lengths + 1)[rows] + [starts, ends]
        ) * _ID_TYPE.itemsize
        return (
            chunk["doc_id"].take(rows),
            piece_indices,
            starts,
            ends - starts,
            byte_slices(data, *bounds),
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(docs.select("doc_id", "text"), tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset`, contiguous from 0.

    Existing columns with these names are replaced. Every row, including duplicates, is assigned
    exactly once, and pieces of equal length are distributed randomly across their slots. Empty
    input returns no rows. For capacities above 1,024, the plan rounds lengths up in steps of
    `ceil(capacity / 1024)`.

    Raises:
        ValueError: A `length` is null, below 1 or above the capacity.
    """
    granularity = math.ceil(capacity / _MAX_PLANNED_SIZES)
    max_size = capacity // granularity
    length = col("length")
    size = when(
        length.between(1, capacity), least(ceil(length / granularity), lit(max_size))
    )
    sized_df = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            size.cast("int").alias("size"),
            xxhash64(monotonically_increasing_id()).alias("draw"),
        )
    )
    counts = dict(sized_df.groupBy("size").count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}."
        )
    histogram = np.array([counts.get(size, 0) for size in range(max_size + 1)])

    slot_ranges = _build_slot_ranges(pieces.sparkSession, plan_bins(histogram))
    slot_index = col("rank") - col("first_rank")
    assigned_df = _rank_within_size(sized_df, histogram).join(
        broadcast(slot_ranges), "size"
    )
    assigned_df = assigned_df.where(
        (slot_index >= 0) & (slot_index < col("seats"))
    ).withColumn(
        "sequence_id",
        col("first_sequence") + call_function("div", slot_index, col("per_sequence")),
    )
    offset = col("first_offset") + slot_index % col("per_sequence") * col("size")
    if granularity > 1:
        # The plan's rounded lengths would leave gaps, and closing them requires an extra shuffle.
        sequence_window = Window.partitionBy("sequence_id").orderBy(offset)
        offset = F.sum("piece.length").over(sequence_window) - col("piece.length")
    return assigned_df.select("piece.*", "sequence_id", offset.alias("offset"))


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with concatenated `ids` and `pieces` for attention masks."""
    parts = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _rank_within_size(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based `rank` within each size, salting frequent sizes to avoid skew."""
    rows_per_salt = min(
        histogram.sum() // (8 * get_num_shuffle_partitions(pieces)) + 1,
        _MAX_ROWS_PER_SALT,
    )
    num_salts = from_json(
        lit(str((histogram // rows_per_salt + 1).tolist())), "array<long>"
    )
    salted_df = pieces.withColumn("lane", pmod("draw", num_salts[col("size")]))
    running_count = F.sum("count").over(Window.partitionBy("size").orderBy("lane"))
    salt_counts = salted_df.groupBy("size", "lane").count()
    salt_offsets = salt_counts.select(
        "size", "lane", (running_count - col("count")).alias("earlier")
    )
    local_rank = (
        row_number().over(Window.partitionBy("size", "lane").orderBy("draw")) - 1
    )
    return salted_df.join(salt_offsets, ["size", "lane"]).withColumn(
        "rank", col("earlier") + local_rank
    )


def _build_slot_ranges(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Return the range of ranks assigned to each (pattern, size) pair in the plan."""
    rows, next_rank, next_sequence = [], Counter(), 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        offset = 0
        for size, count in Counter(pattern).items():
            rows.append(
                (size, next_rank[size], repeats * count, count, next_sequence, offset)
            )
            next_rank[size] += repeats * count
            offset += size * count
        next_sequence += repeats
    names = [
        "size",
        "first_rank",
        "seats",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names))
