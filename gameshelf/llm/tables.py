"""Readers for the corpus tables, each stored as ``<name>.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameshelf.sources.folders import Folder


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels of each labelled ``doc_id``. A missing table reads as empty."""
    path = f"{data_dir}/labels.parquet"
    if Folder(spark, path).names():
        return spark.read.parquet(path)
    return spark.range(0).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("quality"), F.lit(0).alias("toxic")
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")
