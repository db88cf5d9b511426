"""A blocked Bloom filter, built and probed using only DataFrame functions.

Each key maps to one 512-bit block and sets one bit in each of its eight words. The filter is a
table with one row per block, so a probe is a single lookup. Its size is capped at the broadcast
limit: larger key sets raise the false positive rate but never cause false negatives.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlean.llm.frames import unique_column_name
from wordlean.operators.joins import get_broadcast_limit
from wordlean.session import store

_WORDS_PER_BLOCK = 8
_BYTES_PER_ROW = 104


def _bit_positions(key_hash: Column) -> list[Column]:
    rehashed = F.xxhash64(key_hash)
    return [
        F.shiftright(rehashed, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    ]


@dataclass(frozen=True)
class BlockedBloomFilter:
    """An approximate set of 64-bit hashes, materialized as a ``block, words`` DataFrame."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, key_hash: Column, bits_per_key: float = 16
    ) -> BlockedBloomFilter:
        """Build a filter from the ``key_hash`` values of a materialized DataFrame."""
        target_blocks = math.ceil(df.count() * bits_per_key / (64 * _WORDS_PER_BLOCK))
        n_blocks = max(
            1,
            min(target_blocks, get_broadcast_limit(df.sparkSession) // _BYTES_PER_ROW),
        )
        one = F.lit(1).cast("bigint")
        words = [
            F.bit_or(F.call_function("shiftleft", one, pos))
            for pos in _bit_positions(key_hash)
        ]
        by_block = df.groupBy(F.pmod(key_hash, F.lit(n_blocks)).alias("block"))
        return cls(store(by_block.agg(F.array(*words).alias("words"))), n_blocks)

    def probe(self, df: DataFrame, key_hash: Column, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false only if the hash is definitely absent."""
        block_col = unique_column_name(df, "block")
        words_col = unique_column_name(df, "block_words")
        blocks = F.broadcast(self.blocks.toDF(block_col, words_col))
        bit_checks = [
            F.getbit(F.col(words_col)[i], pos) == 1
            for i, pos in enumerate(_bit_positions(key_hash))
        ]
        return (
            df.join(
                blocks,
                F.pmod(key_hash, F.lit(self.n_blocks)) == F.col(block_col),
                "left",
            )
            .withColumn(
                output_col, F.coalesce(reduce(operator.and_, bit_checks), F.lit(False))
            )
            .drop(block_col, words_col)
        )
