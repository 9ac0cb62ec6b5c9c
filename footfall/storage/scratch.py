"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materialized data survives executor loss and gives Spark its actual size, which is only estimated
after a join or an aggregation. The files are deleted no later than application exit.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from footfall.storage import filesystem

SMALL_INPUT_SETTING = "spark.footfall.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = 10 * 1024 * 1024
# Halves the size of hexadecimal IDs, which Spark's default codec does not compress.
HIGH_COMPRESSION_CODEC = "zstd"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_shared_root(spark).rstrip('/')}/footfall-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *flags: str, dense: bool = False) -> DataFrame:
    """Compute `rows` once, write the result to scratch space and read it back.

    Args:
        flags: Boolean columns to partition by, so that filters on them can prune partitions.
        dense: Use higher compression, which is worthwhile for data that consists mostly of IDs.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.partitionBy(*flags).parquet(
        path, compression=HIGH_COMPRESSION_CODEC if dense else None
    )
    if cleanup := _cleanup.get():
        cleanup.callback(filesystem.remove, spark, path)
    else:
        filesystem.delete_on_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for reuse, unless the inputs are so small that recomputing is cheaper."""
    return rows if is_small(rows) else materialize(rows)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the directories that `materialize` created inside the block.

    Use for jobs that end by writing their result. DataFrames created inside the block must not be
    used afterwards.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def is_small(rows: DataFrame) -> bool:
    """Return whether the total input size of `rows` is small enough for a single task.

    Does not trigger a Spark job. Inputs of unknown size are treated as large.
    """
    threshold_bytes = int(
        rows.sparkSession.conf.get(SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT_BYTES))
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    inputs = (leaves.apply(index) for index in range(leaves.size()))
    distinct_inputs = {leaf.semanticHash(): leaf for leaf in inputs}.values()
    return sum(leaf.stats().sizeInBytes() for leaf in distinct_inputs) < threshold_bytes


def is_file_backed(rows: DataFrame) -> bool:
    """Return whether `rows` is a file scan, ignoring projections and filters.

    If so, its input size is representative of its own size.
    """
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_root()


@cache
def _local_root() -> str:
    """Return a temporary directory to use in local mode when no checkpoint directory is set."""
    return Path(tempfile.mkdtemp(prefix="footfall-")).as_uri()
