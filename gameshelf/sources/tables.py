"""Readers for the catalog's Parquet tables, each stored as ``<name>.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from gameshelf import schema


def game_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but uncleaned catalog, with one row per listing."""
    return spark.read.schema(schema.CATALOG_SCHEMA).parquet(
        f"{data_dir}/game_catalog.parquet"
    )


def raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export with unparsed dates, review counts and prices. ``row_id`` is a row's unique position."""
    return spark.read.schema(schema.RAW_CATALOG_SCHEMA).parquet(
        f"{data_dir}/raw_catalog.parquet"
    )


def catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived catalog CSV files, with one row per line. ``line_id`` is a line's unique position."""
    return spark.read.schema(schema.CATALOG_LINES_SCHEMA).parquet(
        f"{data_dir}/catalog_lines.parquet"
    )


def partner_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the partner files, archived like ``catalog_lines``. Each file has its own layout."""
    return spark.read.schema(schema.CATALOG_LINES_SCHEMA).parquet(
        f"{data_dir}/partner_lines.parquet"
    )


def catalog_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the update feed log. Each message contains a game's full new state or delists it."""
    return spark.read.schema(schema.CATALOG_UPDATES_SCHEMA).parquet(
        f"{data_dir}/catalog_updates.parquet"
    )


def new_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the announced games that have no reviews yet."""
    return spark.read.schema(schema.CATALOG_SCHEMA).parquet(
        f"{data_dir}/new_releases.parquet"
    )
