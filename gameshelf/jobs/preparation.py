"""Data preparation jobs: clean and audit a raw catalog, then derive and export the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameshelf.jobs import intake
from gameshelf.jobs.display import show
from gameshelf.ml.catalog_features import CatalogEncoder
from gameshelf.operators import cleaning, profiling, quality
from gameshelf.operators.audience import with_rating_features
from gameshelf.parallel import run_in_parallel
from gameshelf.schema import CATALOG_COLUMNS, UNPARSED_COLUMNS
from gameshelf.sources import csv_files, csv_lines
from gameshelf.sources.scratch import scratch_table


def clean_and_report(raw: DataFrame, position: str) -> DataFrame:
    """Clean and materialize a raw catalog, and show data profiles from before and after cleaning."""
    spark = raw.sparkSession
    raw_profile = profiling.describe(raw.drop(position))
    games = cleaning.clean_catalog(raw, position)
    statistics, cleaned = run_in_parallel(
        spark, [raw_profile.collect, lambda: scratch_table(games)]
    )
    show("column statistics and nulls before cleaning", raw_profile.columns, statistics)

    cleaned_profiles = {
        "playtime outliers after cleaning": profiling.count_playtime_outliers(
            cleaned, cleaned=F.col("average_playtime")
        ),
        "prices after cleaning": profiling.price_summary(cleaned),
        "nulls after cleaning": profiling.count_nulls(cleaned),
    }
    results = run_in_parallel(
        spark, (profile.collect for profile in cleaned_profiles.values())
    )
    for (title, profile), rows in zip(cleaned_profiles.items(), results, strict=True):
        show(title, profile.columns, rows)
    return cleaned


def audit_cleaning(raw: DataFrame, position: str, dropped_path: str) -> DataFrame:
    """Write the rows dropped by cleaning, unchanged and with their ``rule``, to a new table; return counts per rule."""
    labeled = quality.with_cleaning_rule(raw, position)
    labeled.filter(F.col("rule") != quality.KEPT).write.parquet(dropped_path)
    return quality.count_rules(labeled)


def run(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    single_file: bool = False,
    csv_options: csv_files.Options | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Run ``export_features`` on CSV files in path order, mapping columns by position, or by name if ``by_header``."""
    csv_files.require_apart(spark, input_path, output_dir)
    if by_header:
        raw = scratch_table(
            parse_raw_listings(intake.read_by_header(spark, input_path, csv_options))
        )
    else:
        raw = csv_lines.number_rows(
            parse_raw_listings(csv_files.read_records(spark, input_path, csv_options))
        )
    return export_features(
        raw.select("row_no", *CATALOG_COLUMNS), "row_no", output_dir, single_file
    )


def parse_raw_listings(records: DataFrame) -> DataFrame:
    """Parse string columns into their catalog types, except those that cleaning repairs from the raw text."""
    return csv_files.apply_types(records, UNPARSED_COLUMNS)


def export_features(
    raw: DataFrame, position: str, output_dir: str, single_file: bool = False
) -> DataFrame:
    """Build the 28-column feature table from materialized ``parse_raw_listings`` output and export it as CSV.

    Overwrites ``output_dir``. Listings are deduplicated per game, keeping the lowest ``position``. Returns the
    exported games with their features as plain numbers instead of vectors.
    """
    games = with_rating_features(clean_and_report(raw, position))
    encoder = CatalogEncoder.fit(games)
    encoder.platforms.require_choice()
    csv_files.write_csv(encoder.with_vectors(games), output_dir, single_file)
    return encoder.with_numbers(games)
