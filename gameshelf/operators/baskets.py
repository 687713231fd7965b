"""Market basket analysis: tag co-occurrence and frequent category itemsets."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.lists import SEPARATOR, distinct_lowercase_tokens, token_set
from gameshelf.functions.ratings import is_popular
from gameshelf.operators.lookup import lookup_join
from gameshelf.sources.scratch import scratch_table, snapshot
from gameshelf.sources.sizes import rename_preserving_size

# Longer tag lists are split into blocks of this size. Identical blocks are aggregated and distributed across tasks
# before tag pairs are generated, so no row explodes into more than TAG_BLOCK_SIZE ** 2 pairs.
TAG_BLOCK_SIZE = 16


def _explode_tag_pairs(tag_lists: DataFrame, block: int) -> DataFrame:
    """Generate the tag pairs within each listing, without a self-join."""
    tag_count = F.col("length")
    short_list_pairs = (
        tag_lists.filter(tag_count <= block)
        .select("*", F.posexplode("tags").alias("place", "tag_a"))
        .select(
            "tag_a",
            F.explode(F.slice("tags", F.col("place") + 2, tag_count)).alias("tag_b"),
            "popular",
        )
    )
    long_list_pairs = (
        tag_lists.filter(tag_count > block)
        .withColumn("start_a", F.explode(F.sequence(F.lit(1), tag_count, F.lit(block))))
        .withColumn(
            "start_b", F.explode(F.sequence("start_a", tag_count, F.lit(block)))
        )
        .select(
            F.slice("tags", "start_a", block).alias("a"),
            F.slice("tags", "start_b", block).alias("b"),
            "popular",
        )
        .groupBy("a", "b")
        .agg(F.count("*").alias("games"), F.sum("popular").alias("popular"))
        .withColumn("tag_a", F.explode("a"))
        .select("tag_a", F.explode("b").alias("tag_b"), "popular", "games")
        .filter(F.col("tag_a") < F.col("tag_b"))
    )
    return short_list_pairs.withColumn("games", F.lit(1)).unionByName(long_list_pairs)


def tag_pairs(games: DataFrame, block: int = TAG_BLOCK_SIZE) -> DataFrame:
    """Compute the game count, ``lift`` and popular game count for each pair of co-occurring community tags."""
    tagged = games.select(
        F.sort_array(distinct_lowercase_tokens("steamspy_tags")).alias("tags"),
        is_popular().cast("int").alias("popular"),
    )
    tag_lists = scratch_table(tagged.withColumn("length", F.size("tags"))).filter(
        F.col("length") > 0
    )
    tag_counts = snapshot(
        tag_lists.select(F.explode("tags").alias("tag")).groupBy("tag").count()
    )
    pairs = pair_counts = snapshot(
        _explode_tag_pairs(tag_lists, block)
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("games").alias("games"), F.sum("popular").alias("popular_games"))
    )
    for side in "ab":
        tag_col = f"tag_{side}"
        totals = rename_preserving_size(tag_counts, tag_col, f"games_{side}")
        pairs = lookup_join(
            pairs, totals, [tag_col], key_counts=pair_counts.groupBy(tag_col).count()
        )
    lift = (
        F.col("games")
        / F.col("games_a")
        * tag_lists.agg(F.count("*")).scalar()
        / F.col("games_b")
    )
    return pairs.select(
        "tag_a",
        "tag_b",
        "games",
        "games_a",
        "games_b",
        lift.alias("lift"),
        "popular_games",
    )


def find_frequent_itemsets(baskets: DataFrame, min_count: float) -> DataFrame:
    """Return every subset of ``items`` whose total ``count`` across the baskets containing it is at least ``min_count``.

    Itemsets grow by one item per iteration (pattern growth). Each row holds a frequent prefix and, in ``rest``, a
    suffix of items that can extend it. Identical rows are merged as in a prefix tree, but the data stays
    distributed across the cluster, even for an item that appears in nearly every basket.
    """
    total_count = F.sum("count").alias("count")
    item_counts = (
        baskets.withColumn("item", F.explode("items")).groupBy("item").agg(total_count)
    )
    # The collected list is bounded: a minimum support of 1/n allows at most n * (mean basket size) frequent items.
    frequent_items = (
        item_counts.filter(F.col("count") >= min_count)
        .agg(F.collect_list("item"))
        .scalar()
    )
    suffix = F.sort_array(F.array_intersect("items", frequent_items))
    prefixes = snapshot(
        baskets.select(
            F.array().cast("array<string>").alias("items"),
            suffix.alias("rest"),
            "count",
        )
    )

    itemsets_by_size = []
    while not itemsets_by_size or not itemsets_by_size[-1].isEmpty():
        candidates = prefixes.select(
            "*", F.posexplode("rest").alias("place", "item")
        ).groupBy(
            F.array_append("items", F.col("item")).alias("items"),
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        )
        candidates = snapshot(candidates.agg(total_count))
        itemsets_by_size.append(
            snapshot(
                candidates.groupBy("items")
                .agg(total_count)
                .filter(F.col("count") >= min_count)
            )
        )
        prefixes = lookup_join(candidates, itemsets_by_size[-1], ["items"], "left_semi")
    return reduce(DataFrame.union, itemsets_by_size)


def frequent_category_sets(games: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the category itemsets that appear in at least ``min_percent`` percent of the listings with a category."""
    baskets = (
        games.groupBy("categories")
        .count()
        .select(token_set("categories").alias("items"), "count")
    )
    baskets = snapshot(baskets).filter(F.size("items") > 0)
    listing_count = baskets.agg(F.sum("count")).first()[0] or 0
    return find_frequent_itemsets(baskets, listing_count * min_percent / 100).select(
        F.array_join("items", SEPARATOR).alias("category_set"),
        F.size("items").alias("set_size"),
        F.col("count").alias("games"),
        F.try_divide("count", F.lit(listing_count)).alias("support"),
    )
