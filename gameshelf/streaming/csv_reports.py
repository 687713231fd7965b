"""Streaming counts by genre, platform, price band and release year over incoming CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameshelf.functions.listing import price_band
from gameshelf.functions.lists import explode_named_arrays, split_list
from gameshelf.functions.parsing import parse_decimal
from gameshelf.operators.reports import raw_release_year
from gameshelf.sources import csv_files, csv_lines
from gameshelf.sources.batch_store import Table, Version
from gameshelf.streaming.runner import StreamJob

# Counts increase monotonically, so the maximum for each value is also the latest.
COUNTS = Table(
    "counts",
    "report string, value string, count bigint",
    lambda counts: counts.groupBy("report", "value").agg(F.max("count").alias("count")),
)


class CsvReports(StreamJob):
    """Computes all four reports in one streaming aggregation and writes the counts updated by each batch."""

    arrival = "line_id"
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        csv_options: csv_files.Options | None = None,
    ):
        super().__init__(spark, store_dir)
        self._csv_options = csv_options or {}

    def deliver(self, lines: DataFrame, inbox: str) -> None:
        """Write archived lines to the inbox as CSV files."""
        csv_lines.unpack(lines, inbox)

    def _watch(self, inbox: str, options: dict[str, str]) -> DataFrame:
        values_by_report = {
            "genre_counts": split_list("genres"),
            "platform_counts": split_list("platforms"),
            "price_ranges": F.array(price_band(parse_decimal(F.col("price")))),
            "release_years": F.array(raw_release_year()),
        }
        return (
            csv_files.watch_records(
                self.store.spark, inbox, {**options, **self._csv_options}
            )
            .select(explode_named_arrays(values_by_report).alias("report", "values"))
            .select("report", F.explode("values").alias("value"))
            .groupBy("report", "value")
            .count()
        )

    def _update(self, updated_counts: DataFrame, tables: Version) -> None:
        tables.append(COUNTS, updated_counts)

    def result(self) -> DataFrame:
        """Return one row per ``report`` and ``value`` with its ``count``."""
        return self.store.read(COUNTS)
