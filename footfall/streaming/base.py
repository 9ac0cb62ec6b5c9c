"""Shared streaming job logic: startup, checkpoint recovery and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.skew import prefiltered_lookup_join
from footfall.storage import filesystem
from footfall.storage.scratch import materialize_if_large, temporary_scratch
from footfall.storage.table import TableFilter, Table

DEFAULT_SHARDS = 32


class StreamingJob(ABC):
    """Incrementally updates `table` from the files that arrive in `inbox`.

    The job's tables and checkpoint are stored under `folder`. Each micro-batch reads the tables as
    of the previous version and writes with its batch ID as the version, so a retry after a failure
    completes any missing writes without duplicating data.

    Per-device or per-person state is split into `shards` partitions, and a micro-batch reads only
    those containing its keys. The shard count must not change for an existing `folder`.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, shards: int = DEFAULT_SHARDS
    ) -> None:
        self.spark = spark
        self.inbox = inbox
        self.folder = folder
        self.shards = shards

    @property
    @abstractmethod
    def table(self) -> Table:
        """The job's output table."""

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming source DataFrame."""

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Apply a micro-batch, advancing the tables from the previous version to `version`."""

    def read(self) -> DataFrame:
        """Read the output table as of the last completed micro-batch."""
        return self.table.read()

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Process new files at the given trigger interval until the returned query is stopped."""
        return self._start(processingTime=every)

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        shard_count_path = f"{self.folder}/shards"
        if not filesystem.exists(self.spark, shard_count_path):
            filesystem.write_text(self.spark, shard_count_path, str(self.shards))
        if (
            stored_shards := int(filesystem.read_text(self.spark, shard_count_path))
        ) != self.shards:
            raise ValueError(f"The tables in {self.folder} have {stored_shards} shards")
        writer = self.source().writeStream.foreachBatch(self._apply_and_tidy)
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def _apply_and_tidy(self, batch: DataFrame, version: int) -> None:
        with temporary_scratch():
            self.apply(batch, version)


def lookup_join_filter(lookup_df: DataFrame, *keys: str) -> TableFilter:
    """Build a table filter that inner joins `lookup_df` on `keys`, adding its columns."""
    lookup_df = materialize_if_large(lookup_df)
    return lambda df: prefiltered_lookup_join(df, lookup_df, keys)


def semi_join_filter(batch: DataFrame, *keys: str) -> TableFilter:
    """Build a table filter that keeps only rows whose keys occur in `batch`."""
    return lookup_join_filter(batch.select(*keys).distinct(), *keys)
