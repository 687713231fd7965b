"""Market analyses: audiences, genres, platforms, studios, tags and categories."""

from pyspark.sql import DataFrame, SparkSession

from gameshelf.operators import audience, baskets, correlation, genres, similar, studios
from gameshelf.operators.cleaning import RATING_COLUMNS
from gameshelf.plans.cleaning import load_cleaned_columns
from gameshelf.sources.tables import game_catalog


def top_owners_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten games by numeric owner range bounds, including ties."""
    return audience.top_games_by_owners(game_catalog(spark, data_dir))


def owner_playtime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute playtime statistics for each owner range."""
    return audience.playtime_by_owners(game_catalog(spark, data_dir))


def achievement_rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review metrics by achievement count band."""
    return audience.ratings_by_achievements(game_catalog(spark, data_dir))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of owners, playtime, achievements, reviews and price."""
    return correlation.metric_correlations(game_catalog(spark, data_dir))


def cleaned_catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube the cleaned catalog by release year, price range and review tier."""
    return audience.catalog_cube(
        load_cleaned_columns(spark, data_dir, "developer", "price", *RATING_COLUMNS)
    )


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute popularity metrics for each genre."""
    return genres.genre_popularity(game_catalog(spark, data_dir))


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's share, rank and year-over-year growth by release year."""
    return genres.genre_year_trends(game_catalog(spark, data_dir))


def platform_support_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly and cumulative release counts for each platform."""
    return genres.platform_support_by_year(game_catalog(spark, data_dir))


def top_games_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten games in each genre by positive review count."""
    return genres.top_games_per_genre(game_catalog(spark, data_dir))


def genre_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paid game's price percentile within each of its genres."""
    return genres.genre_price_position(game_catalog(spark, data_dir))


def developer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per studio summarizing its releases, prices, reviews and main genre."""
    return studios.developer_scorecard(game_catalog(spark, data_dir))


def publisher_owner_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank publishers by estimated copies owned to measure market concentration."""
    return studios.publisher_owner_share(game_catalog(spark, data_dir))


def developer_release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each developer's releases with chronological sequence numbers."""
    return studios.developer_release_history(game_catalog(spark, data_dir))


def studio_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of companies linked by shared game credits."""
    return studios.studio_groups(game_catalog(spark, data_dir))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence and popularity metrics for pairs of community tags."""
    return baskets.tag_pairs(game_catalog(spark, data_dir))


def similar_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar games for each game, based on genres and community tags."""
    return similar.similar_games(game_catalog(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of game categories."""
    return baskets.frequent_category_sets(game_catalog(spark, data_dir))
