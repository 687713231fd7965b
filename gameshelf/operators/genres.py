"""Genre and platform market metrics. A listing counts once per distinct token, ignoring case and order.

Most listings share the same delimited string, so they are pre-aggregated by it and each string is split once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gameshelf.functions.listing import RELEASE_YEARS, released_within
from gameshelf.functions.lists import distinct_lowercase_tokens
from gameshelf.functions.parsing import is_finite
from gameshelf.functions.ratings import is_popular
from gameshelf.operators.audience import pooled_share
from gameshelf.operators.cleaning import (
    RATING_COLUMNS,
    default_platform,
    drop_null_keys,
)
from gameshelf.operators.leaders import filter_top_k_candidates
from gameshelf.operators.lookup import lookup_join
from gameshelf.operators.ordering import with_running_totals_and_lags
from gameshelf.schema import GAME_KEY
from gameshelf.sources.scratch import snapshot


def explode_by_genre(games: DataFrame) -> DataFrame:
    """Explode each listing into one row per distinct lowercase ``genre``."""
    return games.withColumn("genre", F.explode(distinct_lowercase_tokens("genres")))


def releases(
    games: DataFrame, year_range: tuple[int, int] = RELEASE_YEARS
) -> DataFrame:
    """Filter typed listings to those released within ``year_range`` and add ``release_year``."""
    release_date = F.col("release_date")
    return games.filter(released_within(release_date, year_range)).withColumn(
        "release_year", F.year(release_date)
    )


def _sum_game_counts(alias: str = "games") -> Column:
    return F.sum("count").alias(alias)


def _with_yearly_share(counts: DataFrame, released_games: DataFrame) -> DataFrame:
    """Add ``share``: ``games`` divided by the year's total releases. The broadcast table has one row per year."""
    yearly_totals = released_games.groupBy("release_year").count()
    share = F.col("games") / F.col("count")
    return counts.join(F.broadcast(yearly_totals), "release_year").select(
        *counts.columns, share.alias("share")
    )


def genre_popularity(games: DataFrame) -> DataFrame:
    """Compute each genre's share of popular games, ``lift`` over the whole catalog and share of positive reviews."""
    valid_games = games.filter(
        (F.col("positive_ratings") >= 0) & (F.col("negative_ratings") >= 0)
    )
    genre_list_totals = valid_games.groupBy("genres").agg(
        F.count("*").alias("count"),
        F.count_if(is_popular()).alias("popular"),
        *(F.sum(F.col(name).cast("double")).alias(name) for name in RATING_COLUMNS),
    )
    agg_exprs = [
        _sum_game_counts(),
        F.sum("popular").alias("popular_games"),
        pooled_share().alias("positive_share"),
    ]
    share = F.col("popular_games") / F.col("games")
    lift = F.try_divide(
        share, valid_games.agg(F.avg(is_popular().cast("int"))).scalar()
    )
    return (
        explode_by_genre(genre_list_totals)
        .groupBy("genre")
        .agg(*agg_exprs)
        .select(
            "genre",
            "games",
            "popular_games",
            share.alias("popular_share"),
            lift.alias("lift"),
            "positive_share",
        )
    )


def genre_year_trends(
    games: DataFrame, year_range: tuple[int, int] = RELEASE_YEARS
) -> DataFrame:
    """Compute the release count, share, rank and year-over-year growth per genre and calendar year."""
    released_games = releases(games, year_range)
    genre_list_counts = released_games.groupBy("release_year", "genres").count()
    counts = (
        explode_by_genre(genre_list_counts)
        .groupBy("release_year", "genre")
        .agg(_sum_game_counts())
    )
    previous_year_window = (
        Window.partitionBy("genre").orderBy("release_year").rangeBetween(-1, -1)
    )
    return (
        _with_yearly_share(counts, released_games)
        .withColumn(
            "place",
            F.rank().over(Window.partitionBy("release_year").orderBy(F.desc("games"))),
        )
        .withColumn(
            "previous_games", F.zeroifnull(F.sum("games").over(previous_year_window))
        )
        .withColumn(
            "growth",
            F.try_divide(F.col("games") - F.col("previous_games"), "previous_games"),
        )
    )


def platform_support_by_year(
    games: DataFrame, year_range: tuple[int, int] = RELEASE_YEARS
) -> DataFrame:
    """Compute the release count, exclusives, share and cumulative release count per platform and year."""
    released_games = releases(games, year_range)
    platforms = distinct_lowercase_tokens("platforms")
    counts = (
        default_platform(released_games)
        .groupBy("release_year", "platforms")
        .count()
        .withColumn(
            "alone", F.when(F.size(platforms) == 1, F.col("count")).otherwise(0)
        )
        .withColumn("platform", F.explode(platforms))
        .groupBy("release_year", "platform")
        .agg(_sum_game_counts(), F.sum("alone").alias("exclusives"))
    )
    running_total = F.sum("games").over(
        Window.partitionBy("platform").orderBy("release_year")
    )
    return _with_yearly_share(counts, released_games).withColumn(
        "games_to_date", running_total
    )


def top_games_per_genre(games: DataFrame, k: int = 10) -> DataFrame:
    """Return each genre's top ``k`` games by positive reviews, deduplicating games by keeping their highest count."""
    score_col = "positive_ratings"
    candidates = explode_by_genre(drop_null_keys(games, [*GAME_KEY, score_col])).select(
        "genre", *GAME_KEY, score_col
    )
    candidates = filter_top_k_candidates(candidates, ["genre"], GAME_KEY, score_col, k)
    max_scores = candidates.groupBy("genre", *GAME_KEY).agg(
        F.max(score_col).alias(score_col)
    )
    # Spark applies the row_number limit in each task before the shuffle, so large numbers of ties do not cause skew.
    rank = F.row_number().over(
        Window.partitionBy("genre").orderBy(F.desc(score_col), *GAME_KEY)
    )
    return max_scores.select("genre", rank.alias("place"), *GAME_KEY, score_col).filter(
        F.col("place") <= k
    )


def genre_price_position(games: DataFrame) -> DataFrame:
    """For each paid listing and genre, return the genre's exact median price and the share of its games that cost less.

    Both come from a price histogram per genre, which avoids sorting or collecting individual listings.
    """
    price = F.col("price")
    cheaper_count = F.col("cheaper")
    total = F.col("total")
    paid = games.filter((price > 0) & is_finite(price))
    histogram = (
        explode_by_genre(paid.groupBy("genres", "price").count())
        .groupBy("genre", "price")
        .agg(_sum_game_counts("count"))
    )
    histogram = with_running_totals_and_lags(
        histogram, ["genre"], ["price"], totals={"cheaper": F.col("count")}
    )
    histogram = lookup_join(
        histogram,
        snapshot(histogram.groupBy("genre").agg(_sum_game_counts("total"))),
        ["genre"],
    )

    def get_price_at(index: Column) -> Column:
        return F.max(F.when(cheaper_count <= F.floor(index), price))

    median = get_price_at((total - 1) / 2) / 2 + get_price_at(total / 2) / 2
    medians = snapshot(histogram.groupBy("genre").agg(median.alias("genre_median")))
    price_stats = lookup_join(histogram, medians, ["genre"]).select(
        "genre", "price", "genre_median", (cheaper_count / total).alias("cheaper_share")
    )
    enriched = lookup_join(
        explode_by_genre(paid).select(*GAME_KEY, "genre", "price"),
        snapshot(price_stats),
        ["genre", "price"],
    )
    return enriched.select(*GAME_KEY, *price_stats.columns)
