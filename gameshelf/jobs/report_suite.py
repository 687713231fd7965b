"""Reporting job: compute all thirteen standard reports from a directory of CSV files, then show and save each."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameshelf.functions.parsing import parse_decimal
from gameshelf.jobs import intake
from gameshelf.jobs.display import show
from gameshelf.operators import reports
from gameshelf.parallel import run_in_parallel
from gameshelf.sources import csv_files
from gameshelf.sources.scratch import scratch_scope, scratch_table


@dataclass(frozen=True)
class Report:
    """A report definition: its build function, its sort metric, and whether its last column is numeric."""

    build: Callable[[DataFrame], DataFrame]
    ranked_by: str | None = None
    ends_in_figure: bool = True

    @property
    def name(self) -> str:
        """The report name. Its output directory is ``<name>.csv``."""
        return self.build.__name__


REPORTS = (
    Report(reports.genre_counts, "count"),
    Report(reports.platform_counts, "count"),
    Report(reports.rating_ratio),
    Report(reports.price_ranges),
    Report(reports.developer_counts, "count"),
    Report(reports.owner_playtime),
    Report(reports.rating_efficiency),
    Report(reports.release_years, "count"),
    Report(reports.top_owners, "owners", ends_in_figure=False),
    Report(reports.developer_avg_price, "avg_price"),
    Report(reports.english_games, ends_in_figure=False),
    Report(reports.category_avg_price, "avg_price"),
    Report(reports.achievement_ratings),
)

_UNREPORTED_COLUMNS = (
    "appid",
    "publisher",
    "required_age",
    "steamspy_tags",
    "median_playtime",
)


@dataclass(frozen=True)
class SavedReport:
    """A saved report's spec, output path and column names."""

    report: Report
    path: str
    columns: list[str]


def run(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    single_file: bool = False,
    csv_options: csv_files.Options | None = None,
    by_header: bool = False,
) -> list[SavedReport]:
    """Save each report to ``<output_dir>/<report>.csv``, overwriting existing output, and show its first rows.

    The CSV input is parsed once into a columnar copy, so each report reads only the columns it needs. Columns are
    mapped by position, or by name if ``by_header`` is set.
    """

    def save_report(
        report: Report, records: DataFrame
    ) -> tuple[SavedReport, list[tuple]]:
        df = report.build(records)
        path = f"{output_dir}/{report.name}.csv"
        sort_order = (
            reports.build_sort_order(df, report.ranked_by) if report.ranked_by else ()
        )
        csv_files.require_apart(spark, input_path, path)
        csv_files.write_csv(df, path, single_file, sort_order)
        preview_rows = csv_files.head_of_export(
            spark, path, df.columns, reports.PREVIEW_ROWS
        )
        return SavedReport(report, path, df.columns), preview_rows

    reader = intake.read_by_header if by_header else csv_files.read_records
    with scratch_scope(spark):
        records = scratch_table(
            reader(spark, input_path, csv_options).drop(*_UNREPORTED_COLUMNS)
        )
        results = run_in_parallel(
            spark, (partial(save_report, report, records) for report in REPORTS)
        )
    for saved, preview_rows in results:
        show(saved.report.name, saved.columns, preview_rows)
    return [saved for saved, _ in results]


def compute_control_totals(
    spark: SparkSession, saved_reports: list[SavedReport]
) -> DataFrame:
    """Compute control totals from the saved files: each report's header, row count and sum of its last column."""

    def compute_totals(saved: SavedReport) -> DataFrame:
        metric = (
            parse_decimal(F.col(saved.columns[-1]))
            if saved.report.ends_in_figure
            else F.lit(None).cast("double")
        )
        return csv_files.read_export(spark, saved.path, saved.columns).agg(
            F.lit(saved.report.name).alias("report"),
            F.lit(csv_files.header_of_export(spark, saved.path)).alias("header"),
            F.count("*").alias("row_count"),
            F.sum(metric).alias("last_column_sum"),
        )

    return reduce(DataFrame.union, map(compute_totals, saved_reports))
