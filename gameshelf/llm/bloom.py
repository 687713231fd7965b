"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built and probed with Spark's built-in functions.

Each key hashes to one 512-bit block and one bit in each of its eight words, so a probe is a single lookup.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.sources.scratch import scratch_table
from gameshelf.sources.sizes import get_table_size

BITS_PER_KEY = 16
MAX_BYTES = 64 << 20

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter materialized as a table of at most ``size`` blocks. All-zero blocks are omitted."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls,
        keys_df: DataFrame,
        key_col: str,
        bits_per_key: int = BITS_PER_KEY,
        max_bytes: int = MAX_BYTES,
    ) -> "BlockedBloomFilter":
        """Build a filter of at most ``max_bytes``. Exceeding its capacity only raises the false positive rate."""
        n_blocks = max(
            min(get_table_size(keys_df).rows * bits_per_key, 8 * max_bytes)
            // _BLOCK_BITS,
            1,
        )
        word_aggs = [
            F.bit_or(_bit_mask(i)).alias(f"word_{i}") for i in range(_WORDS_PER_BLOCK)
        ]
        return cls(
            scratch_table(
                _with_bloom_hashes(keys_df, key_col, n_blocks)
                .groupBy("block")
                .agg(*word_aggs)
            ),
            n_blocks,
        )

    def probe(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add ``possible``, which is true for all inserted keys and a few false positives. Does not shuffle ``df``."""
        joined_df = _with_bloom_hashes(df, key_col, self.size).join(
            F.broadcast(self.blocks), "block", "left"
        )
        all_bits_set = reduce(
            and_,
            (
                F.col(f"word_{i}").bitwiseAND(_bit_mask(i)) != 0
                for i in range(_WORDS_PER_BLOCK)
            ),
        )
        return joined_df.select(
            *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias("possible")
        )


def _with_bloom_hashes(df: DataFrame, key_col: str, n_blocks: int) -> DataFrame:
    return df.withColumns(
        {
            "block": F.pmod(F.xxhash64(key_col), F.lit(n_blocks)),
            "bits": F.xxhash64(F.lit(1), key_col),
        }
    )


def _bit_mask(word_idx: int) -> Column:
    return F.expr(
        f"shiftleft(1L, cast(shiftrightunsigned(bits, {6 * word_idx}) & 63 as int))"
    )
