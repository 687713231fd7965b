"""Convert raw documents into training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage consumes the previous stage's output. Results are materialized in the cluster's shared directory, so
losing an executor never causes more than one stage to be recomputed.

All stages evaluate a row's full text, regardless of length, so ids may be null or duplicated. The first stage drops
null and blank texts, and the second drops duplicate rows. All other columns, whatever their names or null values,
pass through the first four stages unchanged, except that ``n_chars`` is recomputed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameshelf.llm import (
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    quality,
    tables,
)
from gameshelf.sources.scratch import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, abusive, null and blank texts using a classifier trained on these documents."""
    heuristics = quality.mine_abusive_words(docs, tables.labels(spark, sf_dir))
    return quality.filter_by_quality(docs, quality.fit_quality_model(docs, heuristics))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item of the benchmark in ``sf_dir``."""
    return decontamination.decontaminate(docs, tables.benchmark(spark, sf_dir))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows and null values are preserved."""
    return docs.withColumn("text", personal_data.redact("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' tokens into chunks packed into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. If a stage drops every row, the result is empty."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
