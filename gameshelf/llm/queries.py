"""Predefined corpus queries. Each applies one operator, with its default settings, to a whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gameshelf.llm import (
    decontamination,
    licence_scan,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeats,
    secret_scan,
    tables,
)
from gameshelf.llm.columns import to_utf8_bytes


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts for the kinds detected by fixed patterns."""
    doc_spans = tables.documents(spark, data_dir).select(
        "doc_id", secret_scan.find_secret_spans("text").alias("spans")
    )
    return _build_span_report(doc_spans, list(secret_scan.PATTERNS))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families and the number of licence statements needing review."""
    docs = tables.documents(spark, data_dir)
    return docs.select(
        "doc_id", licence_scan.detect_licences("text").alias("findings")
    ).select(
        "doc_id",
        F.array_join(licence_scan.confirmed_families("findings"), ",").alias(
            "families"
        ),
        F.size("findings").cast("bigint").alias("n_statements"),
        F.size(F.array_remove("findings.confirmed", True))
        .cast("bigint")
        .alias("n_unconfirmed"),
        "findings",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = packing.pack_documents(tables.documents(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches between documents and benchmark items, with their location and similarity."""
    return decontamination.find_leaks(
        tables.documents(spark, data_dir), tables.benchmark(spark, data_dir)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model to the corpus and return each document's scores and ``keep`` flag."""
    docs = tables.documents(spark, data_dir)
    model = quality.fit_quality_model(
        docs, quality.mine_abusive_words(docs, tables.labels(spark, data_dir))
    )
    scored_docs = docs.select(
        "doc_id", quality.quality_scores("text", model).alias("scores")
    ).select("doc_id", "scores.*")
    return scored_docs.withColumn("keep", F.least(*model.scorers) >= quality.MIN_SCORE)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, identified by the cluster's lowest id."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return near_duplicates.assign_duplicate_classes(docs).select(
        "doc_id", "class_id", "class_size"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bytes substring deduplication removes per document, and a digest of the remainder."""
    n_bytes = F.octet_length(to_utf8_bytes("text")).cast("bigint")
    return repeats.remove_repeats(
        tables.documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts for the kinds that need no supporting context."""
    doc_spans = tables.documents(spark, data_dir).select(
        "doc_id", personal_data.find_pii_spans("text").alias("spans")
    )
    return _build_span_report(
        doc_spans,
        [
            recogniser.kind
            for recogniser in personal_data.RECOGNISERS
            if not recogniser.tentative
        ],
    )


def _build_span_report(doc_spans: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of the ``base_kinds`` spans, plus all spans formatted as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return doc_spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
