"""The thirteen standard reports on the raw catalog.

All rows are included, even duplicates and rows with null keys. The catalog may be typed or all strings: where a
report needs a number, strings are parsed as decimals and become null if parsing fails.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.listing import PRICE_EDGES, price_band
from gameshelf.functions.lists import split_list
from gameshelf.functions.parsing import column_as_double

# Efficiency assigned to a game with no negative reviews.
NO_NEGATIVES_EFFICIENCY = 100_000
PREVIEW_ROWS = 20


def build_sort_order(report_df: DataFrame, measure: str) -> list[Column]:
    """Build a descending sort on ``measure``, nulls last. The other columns break ties to keep it deterministic."""
    return [
        F.desc_nulls_last(measure),
        *(F.asc_nulls_last(name) for name in report_df.columns if name != measure),
    ]


def sort_by_measure(report_df: DataFrame, measure: str) -> DataFrame:
    """Sort the entire report using ``build_sort_order``."""
    return report_df.orderBy(build_sort_order(report_df, measure))


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return a deterministic preview: the first ``num_rows`` rows, sorted by all columns from left to right."""
    return df.orderBy([F.asc_nulls_last(name) for name in df.columns]).limit(num_rows)


def _count_by(games: DataFrame, group_expr: Column, group_col: str) -> DataFrame:
    return sort_by_measure(
        games.select(group_expr.alias(group_col)).groupBy(group_col).count(), "count"
    )


def _average_price_by(
    games: DataFrame, group_expr: Column, group_col: str
) -> DataFrame:
    prices_df = games.withColumn("price", column_as_double(games, "price")).select(
        group_expr.alias(group_col), "price"
    )
    return sort_by_measure(
        prices_df.groupBy(group_col).agg(F.avg("price").alias("avg_price")), "avg_price"
    )


def _review_ratio(games: DataFrame) -> Column:
    return F.try_divide(
        column_as_double(games, "positive_ratings"),
        column_as_double(games, "negative_ratings"),
    )


def raw_release_year() -> Column:
    """Return the first four characters of the release date, unvalidated so that malformed dates appear in reports."""
    return F.substring(F.col("release_date").cast("string"), 1, 4)


def with_price_range(
    games: DataFrame, edges: Sequence[float] = PRICE_EDGES, unpriced: str | None = None
) -> DataFrame:
    """Add each listing's ``price_range``."""
    return games.withColumn(
        "price_range", price_band(column_as_double(games, "price"), edges, unpriced)
    )


def genre_counts(games: DataFrame) -> DataFrame:
    """Count occurrences of each genre without normalization, most frequent first."""
    return _count_by(games, F.explode(split_list("genres")), "genre")


def platform_counts(games: DataFrame) -> DataFrame:
    """Count occurrences of each operating system without normalization, most frequent first."""
    return _count_by(games, F.explode(split_list("platforms")), "platform")


def developer_counts(games: DataFrame) -> DataFrame:
    """Count listings per raw developer value, descending. Co-developers are not split, and null is its own group."""
    return _count_by(games, F.col("developer"), "developer")


def release_years(games: DataFrame) -> DataFrame:
    """Count listings per release year, highest count first."""
    return _count_by(games, raw_release_year(), "year")


def price_ranges(
    games: DataFrame, edges: Sequence[float] = PRICE_EDGES, unpriced: str | None = None
) -> DataFrame:
    """Count listings per price band."""
    return with_price_range(games, edges, unpriced).groupBy("price_range").count()


def developer_avg_price(games: DataFrame) -> DataFrame:
    """Return the mean price per raw developer value, highest first. Includes free games and ignores missing prices."""
    return _average_price_by(games, F.col("developer"), "developer")


def category_avg_price(games: DataFrame) -> DataFrame:
    """Return the mean price per feature category, highest first. A game has full weight in each of its categories."""
    return _average_price_by(games, F.explode(split_list("categories")), "category")


def top_owners(games: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` listings by owner range, compared lexicographically.

    Use ``audience.top_games_by_owners`` for a numeric comparison.
    """
    return sort_by_measure(games.select("name", "owners"), "owners").limit(places)


def rating_ratio(games: DataFrame) -> DataFrame:
    """Return each listing's positive-to-negative review ratio, or null if it has no negative reviews."""
    return games.select(
        "name",
        "positive_ratings",
        "negative_ratings",
        _review_ratio(games).alias("ratio"),
    )


def rating_efficiency(
    games: DataFrame, flawless: float = NO_NEGATIVES_EFFICIENCY
) -> DataFrame:
    """Return each listing's positive-to-negative review ratio, or ``flawless`` if it has no negative reviews."""
    efficiency = F.when(
        column_as_double(games, "negative_ratings") == 0, float(flawless)
    ).otherwise(_review_ratio(games))
    return games.select(
        "name", "positive_ratings", "negative_ratings", efficiency.alias("efficiency")
    )


def owner_playtime(games: DataFrame) -> DataFrame:
    """Return each listing's owner range and average playtime."""
    return games.select("name", "owners", "average_playtime")


def english_games(games: DataFrame) -> DataFrame:
    """Return the names of the listings that support English."""
    return games.filter(column_as_double(games, "english") == 1).select("name")


def achievement_ratings(games: DataFrame) -> DataFrame:
    """Return each listing's achievement count and review counts."""
    return games.select("name", "achievements", "positive_ratings", "negative_ratings")
