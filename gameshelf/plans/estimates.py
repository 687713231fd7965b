"""Low-cost approximate queries based on bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from gameshelf.operators import sketches
from gameshelf.sources.scratch import scratch_table
from gameshelf.sources.tables import game_catalog


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each catalog column."""
    return sketches.estimate_distinct_counts(game_catalog(spark, data_dir))


def approx_genre_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of price, playtime and positive reviews per genre."""
    return sketches.estimate_genre_quantiles(game_catalog(spark, data_dir))


def approx_top_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent developers in the catalog without computing a count for every studio."""
    return sketches.find_heavy_hitters(game_catalog(spark, data_dir), "developer")


def approx_genre_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's yearly and cumulative distinct developer counts from stored yearly sketches."""
    return sketches.estimate_developers_by_year(
        scratch_table(sketches.build_developer_sketches(game_catalog(spark, data_dir)))
    )
