"""Batch processing of the update feed: change detection and incrementally maintained tables."""

from pyspark.sql import DataFrame, SparkSession

from gameshelf.jobs.developer_report import DeveloperReport
from gameshelf.jobs.price_history import PriceHistory
from gameshelf.jobs.stored_catalog import StoredCatalog
from gameshelf.operators import changes
from gameshelf.sources.batches import split_by_month, split_into_equal_batches
from gameshelf.sources.scratch import new_scratch_path
from gameshelf.sources.tables import catalog_updates, game_catalog


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial catalog, merge in each month's updates and return the result."""
    catalog = StoredCatalog(spark, new_scratch_path(spark))
    catalog.start_from(game_catalog(spark, data_dir))
    catalog.backfill(split_by_month(catalog_updates(spark, data_dir)))
    return catalog.result()


def build_incremental_developer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write game counts and average prices per developer, apply each month's updates and return the result."""
    report = DeveloperReport(spark, new_scratch_path(spark))
    report.start_from(game_catalog(spark, data_dir))
    report.backfill(split_by_month(catalog_updates(spark, data_dir)))
    return report.result()


def build_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each game's price history from batches in arrival order, with late updates correcting earlier periods."""
    history = PriceHistory(spark, new_scratch_path(spark))
    history.backfill(split_into_equal_batches(catalog_updates(spark, data_dir)))
    return history.result()


def detect_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games inserted, deleted or updated by the feed, along with the changed columns."""
    return changes.catalog_changes(
        game_catalog(spark, data_dir), catalog_updates(spark, data_dir)
    )


def build_month_end_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price range report for each month-end snapshot of the catalog."""
    return changes.month_end_price_ranges(
        game_catalog(spark, data_dir), catalog_updates(spark, data_dir)
    )
