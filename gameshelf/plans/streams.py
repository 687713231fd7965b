"""Queries that backfill each streaming job from its stored input log and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from gameshelf.plans.models import saved_popularity_model
from gameshelf.sources.csv_lines import UNPACKED_OPTIONS
from gameshelf.sources.scratch import new_scratch_path
from gameshelf.sources.tables import catalog_lines, catalog_updates, raw_catalog
from gameshelf.streaming.clean_catalog import CleanCatalog
from gameshelf.streaming.csv_reports import CsvReports
from gameshelf.streaming.daily_updates import DailyUpdates
from gameshelf.streaming.live_catalog import CurrentGames, LiveGenreCounts
from gameshelf.streaming.runner import StreamJob
from gameshelf.streaming.scoring import PopularityScores
from gameshelf.streaming.tier_changes import TierChanges


def _run_backfill(job: StreamJob, input_df: DataFrame) -> DataFrame:
    job.backfill(input_df, inbox=new_scratch_path(input_df.sparkSession))
    return job.result()


def stream_csv_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update genre, platform, price range and release year counts as CSV files arrive."""
    return _run_backfill(
        CsvReports(spark, new_scratch_path(spark), UNPACKED_OPTIONS),
        catalog_lines(spark, data_dir),
    )


def stream_clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the cleaned catalog as raw listings arrive."""
    return _run_backfill(
        CleanCatalog(spark, new_scratch_path(spark)), raw_catalog(spark, data_dir)
    )


def stream_current_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each game's latest listing, handling late, duplicate and delisting events."""
    return _run_backfill(
        CurrentGames(spark, new_scratch_path(spark)), catalog_updates(spark, data_dir)
    )


def stream_live_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain total and popular game counts per genre as listings change genre, gain reviews or are delisted."""
    return _run_backfill(
        LiveGenreCounts(spark, new_scratch_path(spark)),
        catalog_updates(spark, data_dir),
    )


def stream_daily_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates, distinct games, delistings, late arrivals and redeliveries per day."""
    return _run_backfill(
        DailyUpdates(spark, new_scratch_path(spark)), catalog_updates(spark, data_dir)
    )


def stream_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for each on-time update that changes a game's review tier."""
    job = TierChanges(spark, new_scratch_path(spark))
    job.backfill(catalog_updates(spark, data_dir), inbox=new_scratch_path(spark))
    job.flush()
    return job.result()


def stream_popularity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming listing with a popularity model saved before the stream starts."""
    job = PopularityScores(
        spark, new_scratch_path(spark), saved_popularity_model(spark, data_dir)
    )
    return _run_backfill(job, catalog_updates(spark, data_dir))
