"""Queries that profile, clean and audit the raw catalog, end to end or one rule at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameshelf.functions.listing import clamped_playtime
from gameshelf.jobs import preparation
from gameshelf.operators import cleaning, profiling, quality
from gameshelf.schema import GAME_KEY
from gameshelf.sources.scratch import new_scratch_path
from gameshelf.sources.tables import game_catalog, raw_catalog

POSITION_COLUMN = "row_id"


def _load_raw_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return raw_catalog(spark, data_dir).select(POSITION_COLUMN, *GAME_KEY, *columns)


def load_cleaned_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load the cleaned catalog, pruned to its key, date, year and ``columns`` so nothing else is read or shuffled."""
    return cleaning.clean_catalog(
        _load_raw_columns(spark, data_dir, "release_date", *columns), POSITION_COLUMN
    )


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per game, and show statistics from before and after cleaning."""
    return preparation.clean_and_report(raw_catalog(spark, data_dir), POSITION_COLUMN)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning rule drops or repairs, and save the dropped rows for inspection."""
    return preparation.audit_cleaning(
        raw_catalog(spark, data_dir), POSITION_COLUMN, new_scratch_path(spark)
    )


def describe_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, minimum and maximum of every raw column."""
    return profiling.describe(raw_catalog(spark, data_dir).drop(POSITION_COLUMN)).drop(
        "nulls"
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column before and after cleaning."""
    raw = raw_catalog(spark, data_dir)
    return profiling.compare_null_counts(
        raw, cleaning.clean_catalog(raw, POSITION_COLUMN)
    )


def playtime_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative and excessive playtimes in the raw rows, in the rows that cleaning keeps, and after clamping."""
    raw = _load_raw_columns(spark, data_dir, "release_date", "average_playtime")
    playtime = F.col("average_playtime")
    valid_rows = cleaning.filter_plausible_releases(
        cleaning.first_listings(raw, POSITION_COLUMN)
    )
    post_cleaning_counts = profiling.count_playtime_outliers(
        valid_rows, kept=playtime, cleaned=clamped_playtime(playtime)
    )
    return profiling.count_playtime_outliers(raw, raw=playtime).union(
        post_cleaning_counts
    )


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum price in the cleaned catalog."""
    return profiling.price_summary(load_cleaned_columns(spark, data_dir, "price"))


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by game ID and title, with the original row count as ``copies``."""
    return cleaning.dedupe_by_key(
        cleaning.drop_null_keys(game_catalog(spark, data_dir))
    )


def appid_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate game IDs and the columns in which their listings conflict."""
    return quality.appid_conflicts(game_catalog(spark, data_dir))


def studio_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find developer names that differ only in case or spacing, along with their canonical spelling."""
    return quality.spelling_variants(game_catalog(spark, data_dir))


def token_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genres, platforms, categories and tags whose spelling variants split one report row into several."""
    return quality.token_spelling_variants(game_catalog(spark, data_dir))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows with a null ID or title."""
    return cleaning.drop_null_keys(raw_catalog(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows with a missing value in any column."""
    return cleaning.drop_incomplete_rows(raw_catalog(spark, data_dir))


def fill_required_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null age limits in the raw catalog with 0."""
    return cleaning.fill_required_age(
        _load_raw_columns(spark, data_dir, "required_age")
    )


def fill_unknown_studio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null developers and publishers in the raw catalog with ``Unknown``."""
    return cleaning.fill_unknown_studio(
        _load_raw_columns(spark, data_dir, *cleaning.STUDIO_COLUMNS)
    )


def default_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null platforms in the raw catalog with ``windows``."""
    return cleaning.default_platform(_load_raw_columns(spark, data_dir, "platforms"))


def coerce_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw review counts to integers, replacing unparseable values with 0."""
    return cleaning.coerce_ratings(
        _load_raw_columns(spark, data_dir, *cleaning.RATING_COLUMNS)
    )


def coerce_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw prices to numbers, replacing unparseable or negative values with 0."""
    return cleaning.coerce_price(_load_raw_columns(spark, data_dir, "price"))


def clamp_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each raw row's average playtime to the valid range."""
    return cleaning.clamp_playtime(
        _load_raw_columns(spark, data_dir, "average_playtime")
    )


def parse_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's release year, returning null for invalid dates."""
    return cleaning.with_release_year(
        _load_raw_columns(spark, data_dir, "release_date")
    )


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw rows whose release year is in the valid range."""
    return cleaning.filter_plausible_releases(
        _load_raw_columns(spark, data_dir, "release_date")
    )
