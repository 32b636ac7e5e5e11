"""Filter a large table by a set of keys with minimal shuffling.

Small key sets use a broadcast join. Larger ones are summarized in a Bloom filter of bounded size: rows that it
rejects are not shuffled, and only the rest are joined against the actual keys. The filter size therefore affects
how many false positives are shuffled, but never the result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from reelscope.operators.joins import fits_broadcast
from reelscope.sources.scratch import materialize

BLOOM_FILTER_BYTES_KEY = "spark.reelscope.bloomFilterBytes"
DEFAULT_BLOOM_FILTER_BYTES = 64 * 2**20

# A block is eight 64-bit words, and a key sets one bit in each. At 40 keys, the false positive rate is 0.3%.
_WORD_COLUMNS = [f"_word{word_index}" for word_index in range(8)]
_KEYS_PER_BLOCK = 40


def _bloom_positions(
    key_types: Mapping[str, str], num_blocks: int
) -> tuple[Column, dict[str, Column]]:
    """Return a key's block index and its bit in each word. Keys are cast first because the hash depends on the type."""
    key_hash = xxhash64(
        *(col(name).try_cast(dtype) for name, dtype in key_types.items())
    )
    bits = {
        word: shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i, word in enumerate(_WORD_COLUMNS)
    }
    return pmod(xxhash64(key_hash), lit(num_blocks)), bits


@dataclass(frozen=True)
class BloomFilter:
    """A split-block Bloom filter, stored as a table with one row per non-empty block."""

    table: DataFrame
    key_types: Mapping[str, str]
    blocks: int

    @classmethod
    def of(cls, keys_df: DataFrame) -> "BloomFilter":
        """Build a filter sized for the materialized keys, capped by the `BLOOM_FILTER_BYTES_KEY` setting."""
        max_blocks = int(
            keys_df.sparkSession.conf.get(BLOOM_FILTER_BYTES_KEY, None)
            or DEFAULT_BLOOM_FILTER_BYTES
        ) // (8 * len(_WORD_COLUMNS))
        key_types = dict(keys_df.dtypes)
        num_blocks = max(
            min(math.ceil(keys_df.count() / _KEYS_PER_BLOCK), max_blocks), 1
        )
        block_index, bits = _bloom_positions(key_types, num_blocks)
        one = lit(1).cast("long")
        words = (
            bit_or(call_function("shiftleft", one, bit)).alias(word)
            for word, bit in bits.items()
        )
        return cls(
            materialize(keys_df.groupBy(block_index.alias("_block")).agg(*words)),
            key_types,
            num_blocks,
        )

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        block_index, bits = _bloom_positions(self.key_types, self.blocks)
        bit_checks = (getbit(word, bit) == 1 for word, bit in bits.items())
        return df.join(
            broadcast(self.table),
            reduce(and_, bit_checks, block_index == col("_block")),
            how,
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass the filter: all matches, plus any false positives."""
        return self._probe(df, "left_semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        return self._probe(df, "left_anti")


@dataclass(frozen=True)
class KeySet:
    """Materialized `rows` of `key` columns and optional narrow value columns. As in any join, null keys never match."""

    rows: DataFrame
    key: list[str]
    bloom: BloomFilter | None

    @classmethod
    def of(cls, df: DataFrame, key_cols: Sequence[str] = ()) -> "KeySet":
        """Build a key set, with a Bloom filter if `df` is too large to broadcast. The key defaults to all columns."""
        key_cols = list(key_cols or df.columns)
        return cls(
            df,
            key_cols,
            None if fits_broadcast(df) else BloomFilter.of(df.select(*key_cols)),
        )

    def narrowed(self, subset_df: DataFrame) -> "KeySet":
        """Reuse the size check and Bloom filter for a distinct subset of the keys with at most a small extra column."""
        return replace(self, rows=subset_df)

    def _join(self, large_df: DataFrame, how: str) -> DataFrame:
        if self.bloom is None:
            return large_df.join(broadcast(self.rows), self.key, how)
        joined_df = self.bloom.passed(large_df).join(self.rows, self.key, how)
        if how in ("left", "left_anti"):
            return joined_df.unionByName(
                self.bloom.ruled_out(large_df), allowMissingColumns=True
            )
        return joined_df

    def candidates(self, large_df: DataFrame) -> DataFrame:
        """Return the `matching` rows plus any false positives, without a shuffle. Use to pre-filter before a join."""
        return (
            self.matching(large_df)
            if self.bloom is None
            else self.bloom.passed(large_df)
        )

    def ruled_out(self, large_df: DataFrame) -> DataFrame:
        """Return the complement of `candidates`, also without a shuffle."""
        return (
            self.others(large_df)
            if self.bloom is None
            else self.bloom.ruled_out(large_df)
        )

    def matching(self, large_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return self._join(large_df, "left_semi")

    def others(self, large_df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        return self._join(large_df, "left_anti")

    def with_values(self, large_df: DataFrame, how: str = "left") -> DataFrame:
        """Add the key set's value columns using a `left` or `inner` join."""
        return self._join(large_df, how)


def split_by_key_uniqueness(
    df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized DataFrame into rows with a definitely unique key and possible duplicates.

    Null counts as a key value. Rows with the same key always stay together. Only key hashes are shuffled.
    """
    hashed_df = df.withColumn("_key_hash", xxhash64(*key_cols))
    duplicate_keys = KeySet.of(
        materialize(
            hashed_df.groupBy("_key_hash").count().filter("count > 1").drop("count")
        )
    )
    return duplicate_keys.ruled_out(hashed_df).drop(
        "_key_hash"
    ), duplicate_keys.candidates(hashed_df).drop("_key_hash")
