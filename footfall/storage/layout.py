"""Table partitioning, clustering and sort order. A table's layout does not depend on its size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from footfall.operators.packed_ids import pack_ids, unpack_ids, get_packable_columns
from footfall.storage.scratch import HIGH_COMPRESSION_CODEC

PARTITION_COLUMN = "cluster"


@dataclass(frozen=True)
class Layout:
    """A table's physical layout, defined by SQL expressions over its columns.

    Attributes:
        folder: Partition expression. Each value gets a directory, enabling partition pruning.
        together: Clustering keys. Within a partition, rows with equal keys go to the same tasks.
        order: Sort keys for those rows, so Parquet statistics let readers skip most of a file.
        ids: UUID or digest columns to pack during the shuffle before the write.
    """

    folder: str
    together: Sequence[str] = ()
    order: Sequence[str] = ()
    ids: Sequence[str] = ()

    def folders_of(self, df: DataFrame) -> set[str | None]:
        """Return the distinct partition values of `df`."""
        return {
            row[PARTITION_COLUMN]
            for row in self._with_folder(df)
            .select(PARTITION_COLUMN)
            .distinct()
            .collect()
        }

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` as Parquet using this layout."""
        cluster_keys = {
            f"_together_{index}": expr(key) for index, key in enumerate(self.together)
        }
        # Shuffle a single hash in place of the partition and clustering keys, then recompute them.
        hashed_df = self._with_folder(df).withColumn(
            PARTITION_COLUMN, F.hash(PARTITION_COLUMN, *cluster_keys.values())
        )
        id_columns = get_packable_columns(df, self.ids)
        # Unlike repartitioning, rebalancing splits a skewed partition across several tasks.
        shuffled_df = unpack_ids(
            pack_ids(hashed_df, id_columns).hint("rebalance", PARTITION_COLUMN),
            id_columns,
        )
        clustered_df = self._with_folder(shuffled_df).withColumns(cluster_keys)
        sorted_df = clustered_df.sortWithinPartitions(
            PARTITION_COLUMN, *cluster_keys, *self.order
        ).drop(*cluster_keys)
        sorted_df.write.partitionBy(PARTITION_COLUMN).parquet(
            path, compression=HIGH_COMPRESSION_CODEC
        )

    def _with_folder(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PARTITION_COLUMN, expr(self.folder).cast("string"))


def by_date(
    column: str, *cluster_keys: str, folders: str = "day", ids: Sequence[str] = ()
) -> Layout:
    """Return a layout partitioned by day, month or year, clustered by date and `cluster_keys`."""
    date_expr = f"to_date({column})"
    partition_expr = (
        date_expr if folders == "day" else f"trunc({date_expr}, '{folders}')"
    )
    return Layout(partition_expr, [date_expr, *cluster_keys], [column], ids)


def by_key(*keys: str, shards: int) -> Layout:
    """Return a layout sorted by `keys` and hash-partitioned on them into `shards` partitions."""
    return Layout(f"pmod(xxhash64({', '.join(keys)}), {shards})", order=keys)
