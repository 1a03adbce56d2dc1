"""A blocked Bloom filter over a table's keys, stored as a DataFrame so that it has no size limit.

Each row is one block of 512 bits. A key sets one bit in each of the eight words of one block, so
building the filter is an aggregation and probing a key reads a single row (Putze, Sanders and
Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import columns
from tableferry.functions.hashing import deterministic_randint
from tableferry.operators import skew
from tableferry.scratch import materialize_with_metric

WORDS_PER_BLOCK = 8
# Gives a false positive rate of about 1 in 400.
BITS_PER_KEY = 13
BLOCK_ROW_BYTES = 8 * (WORDS_PER_BLOCK + 2)
# Size limit (32 MB) of the prefilter, which selects the rows with absent keys during the scan.
PREFILTER_BLOCKS = 400_000


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter over key columns, using under two bytes per row."""

    blocks: DataFrame
    block_count: int
    key_types: dict[str, str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], bits_per_key: int = BITS_PER_KEY
    ) -> KeyBloomFilter:
        """Build a filter from the key columns of ``df``."""
        key_types = dict(df.select(columns(keys)).dtypes)
        block_count = _required_blocks(df.count(), bits_per_key)
        return cls(
            _build_filter_blocks(_with_key_hash(df, key_types), block_count),
            block_count,
            key_types,
        )

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter. A few are missed due to false positives.

        A filter small enough to broadcast is probed during the scan. A larger one is joined to the key hashes only.
        The absent hashes then form a small prefilter, which keeps other rows out of the final join.
        """
        hashed_df = _with_key_hash(df, self.key_types)
        if self.block_count * BLOCK_ROW_BYTES <= skew.BROADCAST_BYTES:
            absent_df = _probe_filter(
                hashed_df, F.broadcast(self.blocks), self.block_count, present=False
            )
        else:
            probed_df = _probe_filter(
                hashed_df.select("_hash").distinct(),
                self.blocks,
                self.block_count,
                present=False,
            )
            absent_hashes, absent_count = materialize_with_metric(
                probed_df, F.count("*")
            )
            prefilter_block_count = min(
                PREFILTER_BLOCKS, _required_blocks(absent_count, BITS_PER_KEY)
            )
            prefilter = F.broadcast(
                _build_filter_blocks(absent_hashes, prefilter_block_count)
            )
            absent_df = _probe_filter(
                hashed_df, prefilter, prefilter_block_count, present=True
            ).join(absent_hashes, "_hash")
        return absent_df.select(columns(df.columns))


def _required_blocks(keys: int, bits_per_key: int) -> int:
    return keys * bits_per_key // (64 * WORDS_PER_BLOCK) + 1


def _with_key_hash(df: DataFrame, key_types: dict[str, str]) -> DataFrame:
    """Add each key's ``_hash``. Keys are cast first, because equal values of different types hash differently."""
    key_cols = [
        key_col.try_cast(data_type)
        for key_col, data_type in zip(columns(key_types), key_types.values())
    ]
    return df.withColumn("_hash", F.xxhash64(*key_cols))


def _build_filter_blocks(hashed_df: DataFrame, block_count: int) -> DataFrame:
    words = [
        F.bit_or(_bit_mask(word)).alias(f"_word_{word}")
        for word in range(WORDS_PER_BLOCK)
    ]
    return hashed_df.groupBy(_block(block_count).alias("_block")).agg(*words)


def _probe_filter(
    hashed_df: DataFrame, blocks: DataFrame, block_count: int, present: bool
) -> DataFrame:
    """Return the rows whose bits are all set in the filter if ``present`` is true, and the other rows if not."""
    joined_df = hashed_df.withColumn("_block", _block(block_count)).join(
        blocks, "_block", "left"
    )
    all_set = reduce(
        and_,
        [
            F.zeroifnull(f"_word_{word}").bitwiseAND(_bit_mask(word)) != 0
            for word in range(WORDS_PER_BLOCK)
        ],
    )
    return joined_df.filter(all_set == present).select(columns(hashed_df.columns))


def _block(block_count: int) -> Column:
    return deterministic_randint(F.col("_hash"), block_count, seed=0, purpose="block")


def _bit_mask(word: int) -> Column:
    position = F.shiftright("_hash", 6 * word).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
