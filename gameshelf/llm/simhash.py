"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius.

Both use only built-in Spark functions. The index uses multi-index hashing (Norouzi, Punjani and Fleet, 2012): if two
fingerprints differ in at most r bits, then at least one of their m blocks differs in at most ``r // m`` bits.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.operators.lookup import lookup_join
from gameshelf.sources.scratch import scratch_table

SIMHASH_BITS = 64


def compute_window_simhashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys, ``offset`` and ``simhash`` for each window of ``span`` consecutive hashes in ``shingles``.

    Each shingle occurrence contributes +1 or -1 to a running sum per bit. It is added on entering the window and
    subtracted on leaving, so the cost is independent of the span. ``keys`` must uniquely identify a row.
    """
    shingles = df.select(*keys, "span", F.posexplode("shingles").alias("at", "shingle"))
    sign_by_offset = F.create_map(
        F.col("at") - F.col("span") + 1, F.lit(1), F.col("at") + 1, F.lit(-1)
    )
    events = shingles.select(
        *keys, "shingle", F.explode(sign_by_offset).alias("offset", "sign")
    )
    over_clause = f"over (partition by {', '.join(keys)} order by offset)"
    bit_exprs = (
        f"if(sum(sign * (2 * getbit(shingle, {bit}) - 1)) {over_clause} > 0, 1L << {bit}, 0L)"
        for bit in range(SIMHASH_BITS)
    )
    fingerprints = events.withColumn("simhash", F.expr(" | ".join(bit_exprs)))
    return fingerprints.filter((F.col("sign") == 1) & (F.col("offset") >= 0)).select(
        *keys, "offset", "simhash"
    )


def join_within_hamming_radius(
    probe_df: DataFrame,
    indexed_df: DataFrame,
    keys: Sequence[str],
    radius: int,
    blocks: int,
) -> DataFrame:
    """Join rows with equal keys whose ``simhash`` differs in at most ``radius`` bits, adding the Hamming ``distance``.

    Each matching pair is returned exactly once. ``indexed_df`` is exploded into every variant of each block with up
    to ``radius // blocks`` bits flipped, so it should be the smaller side.
    """
    block_bounds = [SIMHASH_BITS * block // blocks for block in range(blocks + 1)]
    masks = [
        _to_signed_int64((1 << end) - (1 << start))
        for start, end in pairwise(block_bounds)
    ]
    block_radius = radius // blocks
    flip_masks = [
        ",".join(
            str(_to_signed_int64(sum(1 << bit for bit in bits)))
            for bits in _subsets(range(start, end), block_radius)
        )
        for start, end in pairwise(block_bounds)
    ]

    def explode_blocks(df: DataFrame) -> DataFrame:
        values = F.array(*(F.col("simhash").bitwiseAND(mask) for mask in masks))
        return df.select("*", F.posexplode(values).alias("block", "value"))

    flip_mask = F.explode(
        F.array(
            *(
                F.split(F.lit(masks_csv), ",").cast("array<bigint>")
                for masks_csv in flip_masks
            )
        )[F.col("block")]
    )
    variants = (
        explode_blocks(indexed_df)
        .withColumn("flip", flip_mask)
        .withColumn("value", F.col("value").bitwiseXOR(F.col("flip")))
    )
    index = scratch_table(variants.drop("flip").withColumnRenamed("simhash", "indexed"))

    def hamming_distance(mask: int) -> Column:
        return F.bit_count(
            F.col("simhash").bitwiseXOR(F.col("indexed")).bitwiseAND(mask)
        )

    first_matching_block = (
        F.array_position(
            F.array(*(hamming_distance(mask) <= block_radius for mask in masks)), True
        )
        - 1
    )
    candidates = lookup_join(
        explode_blocks(probe_df), index, [*keys, "block", "value"], "inner"
    ).withColumn("distance", hamming_distance(-1))
    matches = candidates.filter(
        (F.col("distance") <= radius) & (F.col("block") == first_matching_block)
    )
    return matches.drop("block", "value", "simhash", "indexed")


def _subsets(bits: range, max_size: int) -> list[tuple[int, ...]]:
    return [
        subset for size in range(max_size + 1) for subset in combinations(bits, size)
    ]


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> (SIMHASH_BITS - 1) << SIMHASH_BITS)
