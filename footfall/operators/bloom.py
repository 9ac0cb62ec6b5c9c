"""A blocked Bloom filter of bounded size, for filtering rows without shuffling them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, shiftright

from footfall.storage.scratch import materialize

# Maximum number of 64-bit words. A hash's low 12 bits select two bits; higher bits select the word.
_NUM_WORDS = 2**20


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes whose false positive rate grows as it fills."""

    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, hash_col: Column) -> BloomFilter:
        """Build a filter containing the hash of every row."""
        words = df.groupBy(_word(hash_col).alias("_word"))
        return cls(words.agg(bit_or(_bits(hash_col)).alias("_bits")))

    def admitted(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return the rows whose hash may be in the set."""
        return df.join(broadcast(self.words), _has_hash_bits(hash_col), "left_semi")

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and non-matches, computing the filter only once."""
        words = broadcast(materialize(self.words))
        join_condition = _has_hash_bits(hash_col)
        return df.join(words, join_condition, "left_semi"), df.join(
            words, join_condition, "left_anti"
        )


def _has_hash_bits(hash_col: Column) -> Column:
    bits = _bits(hash_col)
    return (_word(hash_col) == col("_word")) & (col("_bits").bitwiseAND(bits) == bits)


def _word(hash_col: Column) -> Column:
    return shiftright(hash_col, 12).bitwiseAND(_NUM_WORDS - 1)


def _bits(hash_col: Column) -> Column:
    return _bit_mask(hash_col).bitwiseOR(_bit_mask(shiftright(hash_col, 6)))


def _bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with a single bit set, selected by the low six bits of `position`."""
    shift = position.bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), shift)
