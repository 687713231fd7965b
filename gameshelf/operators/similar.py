"""Find the top-k most similar games for each game by Jaccard similarity of genres and community tags.

Among the games that share a given set of traits with a game, those with the fewest total traits are the most
similar to it. It is therefore enough to keep a shortlist of the games with the fewest traits for every trait
subset, and to look up each game's subsets in that inverted index. The cost scales with the number of games rather
than the number of pairs that share a trait, and even a very frequent trait needs only one shortlist.

There are far too many subsets to shuffle, so they are encoded as postings. A posting holds a ``part`` of a game's
traits, sorted by descending frequency. It represents every subset that combines its prefix (``stem``, the hash of
``depth`` fixed traits) with any of the part's first ``free`` traits. The prefix consists of a subset's rarest
traits, so equal subsets are shuffled to the same task, which enumerates them and returns only each game's top
candidates.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.lists import SEPARATOR, distinct_lowercase_tokens
from gameshelf.operators import shortlists
from gameshelf.operators.lookup import lookup_join
from gameshelf.operators.ordering import with_running_totals_and_lags
from gameshelf.operators.shortlists import (
    MAX_FULLY_INDEXED_TRAITS,
    CANDIDATE_WEIGHT,
    POSTING_WEIGHT,
)
from gameshelf.sources.scratch import scratch_table, materialize_union
from gameshelf.sources.sizes import get_table_size

DEFAULT_RECOMMENDATION_COUNT = 10
SELECTIONS = 3
MAX_SUBSETS_PER_TASK = 1 << 22

_MAX_PASSES = 6
_BLOCKS_PER_PASS = 128


def similar_games(
    listings: DataFrame,
    top_k: int = DEFAULT_RECOMMENDATION_COUNT,
    task_subsets: int = MAX_SUBSETS_PER_TASK,
) -> DataFrame:
    """Return up to ``top_k`` games that share a trait with each ``appid``, with ``rank`` and exact ``similarity``.

    A game's traits are the lowercase genres and tags of all its listings. The top matches are exact among games with
    at most ``MAX_FULLY_INDEXED_TRAITS`` traits. A game with more traits is indexed by each single trait and by all
    subsets of a few pseudo-random samples of that size, so its matches are approximate.
    ``task_subsets`` is the approximate number of subsets a task holds at once and does not affect the result.
    """
    top_matches = materialize_union(
        listings.sparkSession,
        _iter_top_matches(listings, top_k, task_subsets),
        shortlists.TOP_MATCHES_SCHEMA,
    )
    exploded = top_matches.select(
        "appid",
        "similarities",
        F.posexplode("similar_appids").alias("place", "similar_appid"),
    )
    return exploded.selectExpr(
        "appid",
        "place + 1 as rank",
        "similar_appid",
        "similarities[place] as similarity",
    )


def _iter_top_matches(
    listings: DataFrame, top_k: int, max_subsets: int
) -> Iterator[DataFrame]:
    """Yield batches with one row per game, holding its recommendations in rank order."""
    candidates = materialize_union(
        listings.sparkSession,
        _generate_candidates(listings, top_k, max_subsets),
        shortlists.CANDIDATES_SCHEMA,
    )
    num_blocks = _estimate_block_count(
        candidates.count() * top_k * CANDIDATE_WEIGHT, max_subsets
    )
    for batch in _shares(
        candidates.withColumn("block", _hash_bucket("appid", num_blocks)),
        "block",
        num_blocks,
    ):
        yield batch.groupBy("block").applyInArrow(
            lambda block: shortlists.best(block, top_k), shortlists.TOP_MATCHES_SCHEMA
        )


def _generate_candidates(
    listings: DataFrame, top_k: int, max_subsets: int
) -> Iterator[DataFrame]:
    """Yield batches of candidates. Each game gets a few rows, which together contain its top matches."""
    trait = F.explode(
        distinct_lowercase_tokens(F.concat_ws(SEPARATOR, "genres", "steamspy_tags"))
    ).alias("trait")
    listing_traits = listings.filter(F.col("appid").isNotNull()).select(
        F.col("appid").cast("bigint"), trait
    )
    trait_codes = scratch_table(_index_traits(listing_traits))
    encoded = lookup_join(
        listing_traits,
        trait_codes,
        ["trait"],
        key_counts=trait_codes.select("trait", "count"),
    )
    trait_sets = encoded.groupBy("appid").agg(
        F.sort_array(F.collect_set("code")).alias("part")
    )
    games = scratch_table(trait_sets.withColumn("size", F.size("part")))

    is_oversized = F.col("size") > MAX_FULLY_INDEXED_TRAITS
    subset_count = F.when(
        is_oversized, SELECTIONS << MAX_FULLY_INDEXED_TRAITS
    ).otherwise(F.pow(2, "size"))
    num_blocks = _estimate_block_count(
        games.agg(F.sum(subset_count + F.col("size") * POSTING_WEIGHT)).first()[0] or 0,
        max_subsets,
    )
    fully_indexed = games.filter(~is_oversized)
    oversized = games.filter(is_oversized)
    parts = scratch_table(
        _with_lower_bounds(fully_indexed, top_k, max_subsets, num_blocks).unionByName(
            _parts(oversized, trait_codes)
        )
    )

    for postings in _shares(
        _build_postings(parts, top_k, max_subsets), "rarest", num_blocks
    ):
        bucketed = postings.drop("rarest").withColumn(
            "block", _hash_bucket("stem", num_blocks)
        )
        full_trait_sets = (
            bucketed.filter(is_oversized)
            .select("block", "appid")
            .distinct()
            .join(oversized, "appid")
        )
        by_block = bucketed.unionByName(
            full_trait_sets, allowMissingColumns=True
        ).groupBy("block")
        yield by_block.applyInArrow(
            lambda block: shortlists.find_block_candidates(block, top_k, max_subsets),
            shortlists.CANDIDATES_SCHEMA,
        )


def _index_traits(listing_traits: DataFrame) -> DataFrame:
    """Return each ``trait`` with its listing ``count`` and a zero-based ``code`` in descending frequency order."""
    indexed = with_running_totals_and_lags(
        listing_traits.groupBy("trait").count(),
        [],
        [-F.col("count"), "trait"],
        {"code": F.lit(1)},
    )
    return indexed.withColumn("code", F.col("code").cast("int"))


def _parts(oversized: DataFrame, trait_codes: DataFrame) -> DataFrame:
    """Build sampled and single-trait parts for games with too many subsets. Their similarity lower bound is zero."""
    decoded = lookup_join(
        oversized.select("appid", "size", F.explode("part").alias("code")),
        trait_codes,
        ["code"],
    )
    hashed_trait = F.struct(F.xxhash64("trait").alias("hash"), "code")
    games = decoded.groupBy("appid", "size").agg(
        F.collect_list(hashed_trait).alias("traits")
    )

    def sample_traits(seed: int) -> Column:
        """Sample traits by seeded hash. All games use the same order, so similar games get overlapping samples."""
        hashed = F.transform(
            "traits",
            lambda trait: F.struct(
                F.xxhash64(F.lit(seed), trait["hash"]), trait["code"]
            ),
        )
        return F.sort_array(
            F.slice(F.sort_array(hashed)["code"], 1, MAX_FULLY_INDEXED_TRAITS)
        )

    singletons = F.transform("traits", lambda trait: F.array(trait["code"]))
    parts = F.concat(F.array(*map(sample_traits, range(SELECTIONS))), singletons)
    return games.select(
        "appid", "size", F.explode(parts).alias("part"), F.lit(0.0).alias("floor")
    )


def _with_lower_bounds(
    games: DataFrame, top_k: int, max_subsets: int, num_blocks: int
) -> DataFrame:
    """Add ``floor``, a similarity that ``top_k`` other games reach, to prune worse candidates before they are stored.

    Any comparison group gives a valid lower bound, and games with the same rarest trait give a tight one.
    """
    postings = _build_trait_postings(games.withColumn("floor", F.lit(0.0))).filter(
        F.col("free") == F.col("size") - 1
    )
    with_salt_counts = postings.join(
        F.broadcast(_find_skewed_prefixes(postings, max_subsets)), "stem", "left"
    )
    salted = with_salt_counts.withColumn(
        "stem", F.xxhash64("stem", _hash_bucket("appid", F.col("salts")))
    ).drop("salts", "rarest")
    by_block = salted.withColumn("block", _hash_bucket("stem", num_blocks)).groupBy(
        "block"
    )
    return by_block.applyInArrow(
        lambda block: shortlists.compute_lower_bounds(block, top_k, max_subsets),
        shortlists.LOWER_BOUND_SCHEMA,
    )


def _build_trait_postings(parts: DataFrame) -> DataFrame:
    """Build one posting per trait of each part, covering the subsets in which that trait is the ``rarest``."""
    postings = parts.select("*", F.posexplode("part").alias("free", "rarest"))
    return postings.withColumns({"stem": F.xxhash64("rarest"), "depth": F.lit(1)})


def _build_postings(parts: DataFrame, top_k: int, max_subsets: int) -> DataFrame:
    """Build postings for all subsets of the parts, extending each prefix until its subsets fit in one task."""
    postings = _build_trait_postings(parts)
    skewed_by_depth = []
    while get_table_size(
        skewed := _find_skewed_prefixes(
            postings.filter(F.col("depth") > len(skewed_by_depth)), max_subsets
        )
    ).rows:
        postings = _extend_prefixes(postings, skewed)
        skewed_by_depth.append(skewed)
    return (
        _salt_skewed_prefixes(postings, reduce(DataFrame.union, skewed_by_depth), top_k)
        if skewed_by_depth
        else postings
    )


def _find_skewed_prefixes(postings: DataFrame, max_subsets: int) -> DataFrame:
    """Return the few prefixes with too many subsets for one task, with the number of tasks needed as ``salts``."""
    weight = F.sum(F.expr("shiftleft(1L, free)") + POSTING_WEIGHT)
    return scratch_table(
        postings.groupBy("stem")
        .agg(F.ceil(weight / max_subsets).alias("salts"))
        .filter("salts > 1")
    )


def _extend_prefixes(postings: DataFrame, skewed: DataFrame) -> DataFrame:
    """Split each posting with a skewed prefix into one for the prefix alone and one per trait that can extend it."""
    positions = F.when(
        F.col("salts").isNotNull(), F.sequence(F.lit(-1), F.col("free") - 1)
    )
    exploded = postings.join(F.broadcast(skewed), "stem", "left").withColumn(
        "place", F.explode_outer(positions)
    )
    extended_columns = {
        "stem": F.expr("if(place >= 0, xxhash64(stem, part[place]), stem)"),
        "depth": F.expr("if(place >= 0, depth + 1, depth)"),
        "free": F.expr("if(place is null, free, greatest(place, 0))"),
    }
    return exploded.withColumns(extended_columns).drop("salts", "place")


def _salt_skewed_prefixes(
    postings: DataFrame, skewed: DataFrame, top_k: int
) -> DataFrame:
    """Salt skewed prefix-only postings across tasks, replicating the games with the fewest traits to every task.

    Other games are kept only if the prefix can give them a candidate that reaches their lower bound.
    """
    # The per-bucket minimums are distinct games, so they give an upper bound on the prefix's shortlist cutoff.
    buckets = postings.join(F.broadcast(skewed), "stem").groupBy(
        "stem", "salts", "size", _hash_bucket("appid", 4 * (top_k + 1))
    )
    sort_key = F.struct("size", "appid")
    bucket_minimums = buckets.agg(F.min("appid").alias("appid")).groupBy(
        "stem", "salts"
    )
    cutoffs = scratch_table(
        bucket_minimums.agg(
            F.get(F.sort_array(F.collect_list(sort_key)), top_k).alias("end")
        )
    )

    is_within_cutoff = F.col("end").isNull() | (sort_key <= F.col("end"))
    filtered = postings.join(F.broadcast(cutoffs), "stem", "left").filter(
        is_within_cutoff | F.expr("depth / size >= floor")
    )
    replicated = filtered.withColumn(
        "salt",
        F.explode_outer(
            F.when(is_within_cutoff, F.sequence(F.lit(0), F.col("salts") - 1))
        ),
    )
    salt = F.coalesce("salt", _hash_bucket("appid", F.col("salts")))
    return replicated.withColumn("stem", F.xxhash64("stem", salt)).select(
        postings.columns
    )


def _estimate_block_count(weight: float, max_subsets: int) -> int:
    """Return the number of blocks that keeps the average block a quarter full, leaving headroom for skew."""
    return max(1, ceil(4 * weight / max_subsets))


def _shares(df: DataFrame, key: str, num_blocks: int) -> list[DataFrame]:
    """Split a large table into a few batches to shuffle sequentially, so that only one is on disk at a time."""
    num_passes = min(_MAX_PASSES, ceil(num_blocks / _BLOCKS_PER_PASS))
    return [
        df.filter(F.col(key) % num_passes == pass_index)
        for pass_index in range(num_passes)
    ]


def _hash_bucket(key: str, num_buckets: Column | int) -> Column:
    return F.pmod(F.xxhash64(key), num_buckets)
