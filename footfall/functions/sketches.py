"""Fixed-size sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, isnotnull, when, xxhash64

from footfall.functions.columns import ColumnOrName

# 2**14 registers give a standard error of 0.8% in 16 kB.
_REGISTER_BITS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), _REGISTER_BITS)
