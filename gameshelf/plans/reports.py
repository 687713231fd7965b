"""Queries for the individual standard reports and the full report suite."""

from pyspark.sql import DataFrame, SparkSession

from gameshelf.jobs import report_suite as report_job
from gameshelf.operators import reports
from gameshelf.plans.files import unpacked_catalog
from gameshelf.schema import GAME_KEY
from gameshelf.sources.csv_lines import UNPACKED_OPTIONS
from gameshelf.sources.scratch import new_scratch_path
from gameshelf.sources.tables import game_catalog, raw_catalog


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all thirteen reports from the archived CSV files and return control totals read back from the output."""
    input_path = unpacked_catalog(spark, data_dir)
    saved_reports = report_job.run(
        spark, input_path, new_scratch_path(spark), csv_options=UNPACKED_OPTIONS
    )
    return report_job.compute_control_totals(spark, saved_reports)


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each genre, sorted by count descending."""
    return reports.genre_counts(game_catalog(spark, data_dir))


def platform_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games per platform, sorted by count descending."""
    return reports.platform_counts(game_catalog(spark, data_dir))


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games in each of the three price ranges."""
    return reports.price_ranges(game_catalog(spark, data_dir))


def developer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games per developer, sorted by count descending."""
    return reports.developer_counts(game_catalog(spark, data_dir))


def release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games by the year in the raw release date string, sorted by count descending."""
    return reports.release_years(raw_catalog(spark, data_dir))


def developer_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price per developer, highest first."""
    return reports.developer_avg_price(game_catalog(spark, data_dir))


def category_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price per category, highest first."""
    return reports.category_avg_price(game_catalog(spark, data_dir))


def top_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten listings by owner range, compared lexicographically."""
    return reports.top_owners(game_catalog(spark, data_dir))


def rating_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's ratio of positive to negative reviews."""
    return reports.rating_ratio(game_catalog(spark, data_dir))


def rating_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's review ratio, using a large sentinel value when there are no negative reviews."""
    return reports.rating_efficiency(game_catalog(spark, data_dir))


def owner_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's owner range and average playtime."""
    return reports.owner_playtime(game_catalog(spark, data_dir))


def english_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of listings that support English."""
    return reports.english_games(game_catalog(spark, data_dir))


def achievement_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's achievement and review counts."""
    return reports.achievement_ratings(game_catalog(spark, data_dir))


def price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to a price range."""
    return reports.with_price_range(
        game_catalog(spark, data_dir).select(*GAME_KEY, "price")
    )


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all listings by positive review count descending, breaking ties deterministically."""
    listings_df = game_catalog(spark, data_dir).select(*GAME_KEY, "positive_ratings")
    return reports.sort_by_measure(listings_df, "positive_ratings")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty listings with the lowest IDs as a catalog preview."""
    return reports.preview(game_catalog(spark, data_dir))
