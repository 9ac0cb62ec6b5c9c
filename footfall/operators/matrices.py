"""Distributed matrix inversion using tiled (block) Gauss-Jordan elimination."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from footfall.operators.skew import lookup_join
from footfall.storage.scratch import materialize

_TILE_KEYS = ["row_tile", "column_tile"]
_TILE_SCHEMA = "row_tile long, column_tile long, cells binary"


def inverse_at_transposed_entries(entries: DataFrame, tile_size: int) -> DataFrame:
    """Return the inverse's value at (column, row) for each matrix entry (`row`, `column`, `value`).

    Rows and columns use the same labels, and every label needs a diagonal entry. There is no pivot
    search, so the matrix should be diagonally dominant. Each task holds four tiles of about
    `tile_size` rows, and elimination takes one pass per diagonal tile.
    """
    entries = materialize(entries)
    labels = entries.where(col("row") == col("column")).select("row")
    tiles_per_axis = max(math.ceil(labels.count() / tile_size), 1)
    tile_id = pmod(xxhash64("row"), lit(tiles_per_axis))
    offset = row_number().over(Window.partitionBy(tile_id).orderBy("row")) - 1
    label_index = materialize(
        labels.select("row", tile_id.alias("tile"), offset.alias("place"))
    )
    padded_size = (label_index.agg(F.max("place")).first()[0] or 0) + 1
    for axis in ("row", "column"):
        axis_index = label_index.toDF(axis, f"{axis}_tile", f"{axis}_place")
        entries = lookup_join(entries, axis_index, [axis], "inner")

    # Nested functions are serialized by value, so executors do not need this library installed.
    def deserialize_tile(cells: pa.Scalar) -> np.ndarray:
        return np.frombuffer(cells.as_buffer()).reshape(padded_size, padded_size)

    def serialize_tile(key: tuple, cells: np.ndarray) -> pa.Table:
        return pa.table(
            [[key[0].as_py()], [key[1].as_py()], [cells.tobytes()]],
            [*_TILE_KEYS, "cells"],
        )

    def build_tile(key: tuple, tile_entries: pa.Table) -> pa.Table:
        # Pad the diagonal with ones so that unused positions do not make the tile singular.
        cells = np.identity(padded_size) * (key[0] == key[1])
        cells[tile_entries["row_place"], tile_entries["column_place"]] = tile_entries[
            "value"
        ]
        return serialize_tile(key, cells)

    def eliminate(key: tuple, input_tiles: pa.Table) -> pa.Table:
        row, column, pivot = (part.as_py() for part in key)
        tiles_by_key = {
            (i.as_py(), j.as_py()): deserialize_tile(tile)
            for i, j, tile in zip(*input_tiles.columns[:3])
        }
        zeros = np.zeros((padded_size, padded_size))
        cells = np.linalg.inv(tiles_by_key[pivot, pivot])
        if column != pivot:
            cells = cells @ tiles_by_key.get((pivot, column), zeros)
        if row != pivot:
            cells = -tiles_by_key.get((row, pivot), zeros) @ cells
        if pivot not in (row, column):
            cells += tiles_by_key.get((row, column), zeros)
        return serialize_tile(key, cells)

    def look_up_entries(requested: pa.Table, inverse_tile: pa.Table) -> pa.Table:
        cells = deserialize_tile(inverse_tile["cells"][0])
        values = cells[
            requested["column_place"].to_numpy(), requested["row_place"].to_numpy()
        ]
        return requested.select(["row", "column"]).append_column(
            "value", pa.array(values)
        )

    tiles = entries.groupBy(*_TILE_KEYS).applyInArrow(build_tile, _TILE_SCHEMA)
    all_tile_ids = sequence(lit(0).cast("long"), lit(tiles_per_axis - 1))
    for pivot in range(tiles_per_axis):
        for axis in _TILE_KEYS:
            targets = when(col(axis) == pivot, all_tile_ids).otherwise(array(axis))
            tiles = tiles.withColumn(f"to_{axis}", explode(targets))
        by_target = tiles.withColumn("pivot", lit(pivot)).groupBy(
            *tiles.columns[3:], "pivot"
        )
        tiles = materialize(by_target.applyInArrow(eliminate, _TILE_SCHEMA))
    cogrouped = entries.groupBy(*reversed(_TILE_KEYS)).cogroup(
        tiles.groupBy(*_TILE_KEYS)
    )
    return cogrouped.applyInArrow(
        look_up_entries, entries.select("row", "column", "value").schema
    )
