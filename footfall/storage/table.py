"""Parquet tables with atomic commits.

Each commit is written to a new directory and becomes visible only once its marker file is added, so
a job that fails midway leaves the table unchanged. A commit holds either a full snapshot or a delta
of changed rows, which keeps the cost of an upsert proportional to the change. A table supports one
writer at a time. This module never deletes data; `Table.superseded` lists the directories that a
retention job may remove.
"""

from __future__ import annotations

import dataclasses
import json
import math
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit
from pyspark.sql.types import StructType

from footfall.functions.numbers import or_zero
from footfall.operators.relations import (
    deduplicate,
    empty_table,
    join_null_safe,
    union_all,
)
from footfall.operators.skew import prefiltered_lookup_join
from footfall.storage import filesystem
from footfall.storage.layout import PARTITION_COLUMN, Layout
from footfall.storage.scratch import (
    HIGH_COMPRESSION_CODEC,
    is_small,
    materialize_if_large,
)

_SCHEMA_FILE = "_schema.json"
_MARKER_FILE = "_PUBLISHED"
_FOLDER_NAME = re.compile(r"v(\d+)-(\d+)-[0-9a-f]+")

TableFilter = Callable[[DataFrame], DataFrame]
PartitionValues = Collection[str | None] | None


class _Commit(NamedTuple):
    """A directory holding a range of versions. A range starting at 0 is a full snapshot."""

    first: int
    last: int
    folder: str


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table stored at `path`.

    Attributes:
        key: The primary key columns. If empty, `add` appends instead of upserting.
        layout: How rows are partitioned and clustered. An upsert must not change a row's partition.
        schema: Optional DDL schema. If set, the table reads as empty until its first commit.
        validate: Called with each commit's written rows before they become visible. If it raises,
            the commit is not published and the table is unchanged.
        max_writes: How many active commits may accumulate before the recent ones are compacted.
        version: Set by `at_version`.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    layout: Layout | None = None
    schema: str | None = None
    validate: Callable[[DataFrame], None] | None = None
    max_writes: int = 24
    version: int | None = None

    def at_version(self, version: int) -> Table:
        """Return the table as seen by the writer of `version`, for idempotent writes.

        Reads see only earlier versions, and an already published version is not rewritten, so
        retrying after a failure is safe.
        """
        return dataclasses.replace(self, version=version)

    def exists(self) -> bool:
        """Return whether any commit has been published."""
        return bool(self._live_writes())

    def note(self) -> str:
        """Return the note stored with the latest commit, such as its input's high-water mark."""
        return "".join(map(self._note_of, self._live_writes()[-1:]))

    def read(
        self, row_filter: TableFilter | None = None, folders: PartitionValues = None
    ) -> DataFrame:
        """Read the current snapshot of the table.

        Args:
            row_filter: A row-level filter or join. It is applied before deltas are merged, so
                that only the matching rows of a large table are shuffled.
            folders: Read only these partitions of the layout.
        """
        commits = self._live_writes()
        if not commits and self.schema is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return self._combined(commits, row_filter, folders)

    def replace(self, rows: DataFrame, note: str = "") -> DataFrame:
        """Overwrite the table with `rows` and return the written rows."""
        return self._publish(rows, 0, self._next_version(self._live_writes()), note)

    def add(self, rows: DataFrame, note: str = "") -> DataFrame:
        """Upsert `rows` (unique per key), or append if there is no key; return the written rows."""
        commits = self._live_writes()
        if len(commits) > self.max_writes:
            self._merge(_select_commits_to_compact(commits))
        version = self._next_version(commits)
        return self._publish(rows, version if commits else 0, version, note)

    def compact(self) -> None:
        """Compact the table into a single commit to minimize read cost."""
        self._merge(self._live_writes())

    def superseded(self) -> list[str]:
        """Return the directories made obsolete by later commits."""
        active = self._live_writes()
        earlier = (
            commit
            for commit in self._all_writes()
            if active and commit.last < active[-1].last
        )
        return [commit.folder for commit in earlier if commit not in active]

    def _all_writes(self) -> list[_Commit]:
        """List all commits, published or not, newest first and then by widest version range."""
        matches = map(
            _FOLDER_NAME.fullmatch, filesystem.list_names(self.spark, self.path)
        )
        commits = (
            _Commit(int(m[1]), int(m[2]), f"{self.path}/{m[0]}") for m in matches if m
        )
        return sorted(commits, key=lambda commit: (-commit.last, commit.first))

    def _live_writes(self) -> list[_Commit]:
        """Return the minimal set of published commits covering all versions, oldest first."""
        active = []
        covered_from = math.inf if self.version is None else self.version
        for commit in self._all_writes():
            if commit.last < covered_from and self._is_published(commit):
                active.append(commit)
                covered_from = commit.first
        return active[::-1]

    def _is_published(self, commit: _Commit) -> bool:
        return filesystem.exists(self.spark, f"{commit.folder}/{_MARKER_FILE}")

    def _note_of(self, commit: _Commit) -> str:
        return filesystem.read_text(self.spark, f"{commit.folder}/{_MARKER_FILE}")

    def _next_version(self, commits: list[_Commit]) -> int:
        if self.version is not None:
            return self.version
        return commits[-1].last + 1 if commits else 0

    def _merge(self, commits: list[_Commit]) -> None:
        if len(commits) > 1:
            note = self._note_of(commits[-1])
            self._publish(
                self._combined(commits), commits[0].first, commits[-1].last, note
            )

    def _publish(self, rows: DataFrame, first: int, last: int, note: str) -> DataFrame:
        for commit in self._all_writes():
            if (commit.first, commit.last) == (first, last) and self._is_published(
                commit
            ):
                return self._load(commit.folder)
        commit_dir = f"{self.path}/v{first:08d}-{last:08d}-{uuid.uuid4().hex[:12]}"
        if self.layout:
            self.layout.write(rows, commit_dir)
        else:
            rows.write.parquet(commit_dir, compression=HIGH_COMPRESSION_CODEC)
        filesystem.write_text(
            self.spark, f"{commit_dir}/{_SCHEMA_FILE}", rows.schema.json()
        )
        written_df = self._load(commit_dir)
        if self.validate is not None:
            self.validate(written_df)
        filesystem.write_text(self.spark, f"{commit_dir}/{_MARKER_FILE}", note)
        return written_df

    def _load(self, path: str, folders: PartitionValues = None) -> DataFrame:
        schema_json = filesystem.read_text(self.spark, f"{path}/{_SCHEMA_FILE}")
        schema = StructType.fromJson(json.loads(schema_json))
        if not self.layout:
            return self.spark.read.schema(schema).parquet(path)
        df = self.spark.read.schema(schema.add(PARTITION_COLUMN, "string")).parquet(
            path
        )
        if folders is not None:
            df = df.where(
                coalesce(PARTITION_COLUMN, lit("")).isin(
                    [value or "" for value in folders]
                )
            )
        return df.drop(PARTITION_COLUMN)

    def _combined(
        self,
        commits: list[_Commit],
        row_filter: TableFilter | None = None,
        folders: PartitionValues = None,
    ) -> DataFrame:
        parts = [self._load(commit.folder, folders) for commit in commits]
        df = union_all(parts) if parts else empty_table(self.spark, self.schema)
        if self.key and len(parts) > 1:
            if row_filter and not is_small(df):
                return _get_latest_filtered_rows(parts, self.key, row_filter)
            df = _newest(parts, self.key)
        return row_filter(df) if row_filter else df


def _newest(parts: list[DataFrame], key: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, with later parts taking precedence."""
    deltas = _union_with_part_index(parts[1:])
    unchanged = join_null_safe(parts[0], deltas.select(*key), key, "left_anti")
    return unchanged.unionByName(
        deduplicate(deltas, key, [desc("_part")]).drop("_part")
    )


def _get_latest_filtered_rows(
    parts: list[DataFrame], key: Sequence[str], row_filter: TableFilter
) -> DataFrame:
    """Apply `row_filter` to all parts, then drop rows superseded by a later part."""
    df = _union_with_part_index(parts)
    filtered = materialize_if_large(row_filter(df))
    delta_keys = df.where(col("_part") > 0).select(*key, "_part")
    matched_keys = prefiltered_lookup_join(
        delta_keys, filtered.select(*key).distinct(), key
    )
    latest_parts = matched_keys.groupBy(*key).agg(F.max("_part").alias("_latest_part"))
    joined = join_null_safe(filtered, latest_parts, key, "left")
    return joined.where(col("_part") == or_zero("_latest_part")).drop(
        "_part", "_latest_part"
    )


def _union_with_part_index(parts: list[DataFrame]) -> DataFrame:
    return union_all(
        df.withColumn("_part", lit(index)) for index, df in enumerate(parts)
    )


def _select_commits_to_compact(commits: list[_Commit]) -> list[_Commit]:
    """Select recent commits, stopping at one that spans more versions than all later ones combined.

    Compacting only these rewrites each row a logarithmic number of times over a table's lifetime.
    """
    start = len(commits) - 2
    while start > 0:
        previous = commits[start - 1]
        if previous.last - previous.first >= commits[-1].last - previous.last:
            break
        start -= 1
    return commits[start:]
