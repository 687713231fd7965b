"""Ingestion job: load CSV files with different layouts into one typed catalog, mapping columns by header name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameshelf.jobs.display import show_all
from gameshelf.operators import headers
from gameshelf.schema import CATALOG_COLUMNS
from gameshelf.sources import csv_files, csv_lines
from gameshelf.sources.scratch import snapshot


def run(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Run ``load`` on the CSV files at ``input_path``."""
    return load(csv_lines.read_lines(spark, input_path), output_dir)


def load(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the accepted files' records to a new ``catalog`` table, and list the rejected files in ``refused_files``.

    Returns the stored records, plus the lines of the rejected files with their ``bad_columns``.
    """
    layouts = _get_reported_schemas(lines)
    records = csv_files.apply_types(headers.parse_records_by_header(lines, layouts))
    is_rejected = F.col("bad_columns").isNotNull()
    catalog = records.filter(~is_rejected).drop("bad_columns")
    catalog.write.parquet(f"{output_dir}/catalog")
    headers.refused_files(layouts).write.parquet(f"{output_dir}/refused_files")
    stored = lines.sparkSession.read.schema(catalog.schema).parquet(
        f"{output_dir}/catalog"
    )
    return records.filter(is_rejected).unionByName(stored, allowMissingColumns=True)


def read_by_header(
    spark: SparkSession, path: str, options: csv_files.Options | None = None
) -> DataFrame:
    """Read the accepted files' records as 18 string columns, with a ``row_no`` that increases across all files.

    Rejected files are displayed. ``options`` may configure file discovery and line splitting, but not the CSV dialect.
    """
    lines = csv_lines.read_lines(spark, path, options)
    records = headers.parse_records_by_header(
        lines, _get_reported_schemas(lines)
    ).filter(F.col("bad_columns").isNull())
    return records.select(*CATALOG_COLUMNS, F.col("line_id").alias("row_no"))


def _get_reported_schemas(lines: DataFrame) -> DataFrame:
    layouts = snapshot(headers.detect_file_layouts(lines))
    show_all("refused files", headers.refused_files(layouts))
    return layouts
