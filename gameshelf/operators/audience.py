"""Audience metrics: review features, owner counts and playtime."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.listing import (
    achievement_band,
    clamped_playtime,
    owner_range,
    price_band,
)
from gameshelf.functions.parsing import column_as_double
from gameshelf.functions.ratings import (
    LOWEST_TIER,
    POPULAR_RATIO,
    is_popular,
    positive_share,
    review_tier,
)
from gameshelf.operators.cleaning import RATING_COLUMNS, drop_null_keys
from gameshelf.operators.leaders import filter_top_k_candidates
from gameshelf.schema import GAME_KEY
from gameshelf.sources.scratch import snapshot


def _positive_review_share() -> Column:
    return positive_share(F.col("positive_ratings"), F.col("negative_ratings"))


def pooled_share() -> Column:
    """Return an aggregate expression for a group's share of positive reviews, or null if it has no reviews."""
    return positive_share(
        *(F.sum(F.col(name).cast("double")) for name in RATING_COLUMNS)
    )


def with_total_ratings(games: DataFrame) -> DataFrame:
    """Add ``total_ratings``, the number of reviews; null on 64-bit overflow."""
    return games.withColumn("total_ratings", F.try_add(*RATING_COLUMNS))


def with_positive_share(games: DataFrame) -> DataFrame:
    """Add ``rating_ratio``, the share of positive reviews; null for an unrated game."""
    return games.withColumn("rating_ratio", _positive_review_share())


def with_review_tier(games: DataFrame, unrated: str | None = LOWEST_TIER) -> DataFrame:
    """Add ``rating_category``, the review tier. Unrated games get the ``unrated`` label."""
    return games.withColumn(
        "rating_category", review_tier(_positive_review_share(), unrated)
    )


def with_popularity_label(games: DataFrame, ratio: float = POPULAR_RATIO) -> DataFrame:
    """Add ``label``: 1 for a popular game, otherwise 0. The review counts may be numeric or string columns."""
    popular = is_popular(
        column_as_double(games, "positive_ratings"),
        column_as_double(games, "negative_ratings"),
        ratio,
    )
    return games.withColumn("label", popular.cast("int"))


def with_rating_features(games: DataFrame) -> DataFrame:
    """Fill null review counts with 0 and add the review total, positive share, review tier and popularity label."""
    return (
        games.fillna(0, RATING_COLUMNS)
        .transform(with_total_ratings)
        .transform(with_positive_share)
        .transform(with_review_tier)
        .transform(with_popularity_label)
    )


def top_games_by_owners(games: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` games by numeric owner range, ranked in ``place``. Ties share a rank and are all kept."""
    owner_ranges = drop_null_keys(games).select(
        *GAME_KEY, owner_range(F.col("owners")).alias("range")
    )
    owner_ranges = filter_top_k_candidates(owner_ranges, [], GAME_KEY, "range", k)
    max_ranges = snapshot(
        owner_ranges.groupBy(*GAME_KEY).agg(F.max("range").alias("range")).dropna()
    )

    # The number of ties is unbounded, so compute ranks from the top distinct ranges (at most ``k`` rows).
    top_ranges = (
        max_ranges.groupBy("range")
        .count()
        .orderBy(F.desc("range"))
        .limit(k)
        .agg(F.collect_list(F.struct("*")))
    )
    higher_ranges = F.filter("top", lambda x: x["range"] > F.col("range"))
    rank = F.aggregate(
        higher_ranges, F.lit(1).cast("bigint"), lambda acc, x: acc + x["count"]
    )
    ranked = max_ranges.withColumn("top", top_ranges.scalar()).withColumn("place", rank)
    return ranked.filter(F.col("place") <= k).select(
        *GAME_KEY, "range.*", F.col("place").cast("int")
    )


def playtime_by_owners(games: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of clamped playtime per owner range.

    Malformed ranges form one null group. Clamped playtimes are whole minutes in a fixed range, so the
    quantiles come from a histogram whose size is bounded regardless of the number of games.
    """
    minutes = F.col("minutes")
    histogram = (
        games.groupBy(
            "owners", clamped_playtime(F.col("average_playtime")).alias("minutes")
        )
        .count()
        .withColumn("range", owner_range(F.col("owners")))
        .select("range.*", "minutes", "count")
    )
    non_null_count = F.sum(F.when(minutes.isNotNull(), F.col("count")).otherwise(0))
    quantiles = F.percentile(minutes, [0.5, 0.9], F.col("count"))
    return histogram.groupBy("owners_low", "owners_high").agg(
        F.sum("count").alias("games"),
        non_null_count.alias("timed_games"),
        F.try_divide(F.sum(minutes * F.col("count")), non_null_count).alias(
            "mean_playtime"
        ),
        quantiles[0].alias("p50_playtime"),
        quantiles[1].alias("p90_playtime"),
    )


def ratings_by_achievements(games: DataFrame) -> DataFrame:
    """Compute review shares and popular game counts per achievement band (0, 1-9, 10-99 and so on)."""
    achievements = F.col("achievements")
    valid_games = games.filter(
        (achievements >= 0)
        & (F.col("positive_ratings") >= 0)
        & (F.col("negative_ratings") >= 0)
    )
    return valid_games.groupBy(achievement_band(achievements).alias("band_from")).agg(
        F.count("*").alias("games"),
        F.count(_positive_review_share()).alias("rated_games"),
        pooled_share().alias("pooled_share"),
        F.avg(_positive_review_share()).alias("mean_share"),
        F.count_if(is_popular()).alias("popular_games"),
    )


def catalog_cube(cleaned_games: DataFrame) -> DataFrame:
    """Build a cube of game count, distinct developers and mean price by release year, price band and review tier.

    A null dimension marks a subtotal. Games are pre-aggregated per developer because the cube expands rows eightfold.
    """
    dimensions = ("release_year", "price_range", "rating_category")
    developer_totals = (
        with_review_tier(cleaned_games)
        .withColumn("price_range", price_band(F.col("price")))
        .groupBy(*dimensions, "developer")
        .agg(F.count("*").alias("games"), F.sum("price").alias("price_sum"))
    )
    return developer_totals.cube(*dimensions).agg(
        F.sum("games").alias("games"),
        F.count_distinct("developer").alias("developers"),
        (F.sum("price_sum") / F.sum("games")).alias("avg_price"),
    )
