"""Group documents into near-duplicate classes and deduplicate to one document per class.

Two texts share an edge if the weighted Jaccard similarity of their word shingles meets a threshold, with shingles
weighted by occurrence count. A class is a connected component of that graph. Exact duplicates are merged first.
Texts whose DartMinHash signatures match in a band share an LSH bucket, and every edge is verified on the full texts.

A skewed bucket may hold a third of the corpus, so its pairs are never materialized, yet no candidate pair is lost:

1. Prune members with too many unique shingles to meet the threshold with any other member.
2. Compare the rest with one pivot, the member with the smallest share of unique shingles. This resolves most buckets.
3. Compare members that do not match the pivot with all others, in block pairs of bounded size. Each block pair emits
   only the edges that merge components, so it has fewer edges than members.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.llm.arrays import build_list_array, mix64, make_text_udf
from gameshelf.llm.columns import (
    text_digest,
    join_by_digest,
    to_valid_text,
    unpack_with_results,
)
from gameshelf.llm.dart_minhash import compute_signatures, split_into_unit_strips
from gameshelf.llm.words import weighted_shingles
from gameshelf.operators.components import connected_components
from gameshelf.operators.lookup import lookup_join, shuffle_lookup_join
from gameshelf.sources.scratch import materialize_result, scratch_table

BLOCK_BYTES = 1 << 19
SKETCH_SCHEMA = "struct<weight: bigint, buckets: array<bigint>>"

_EPSILON = 1e-9
_MEMBER_BYTES = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_size) ** bands``: three in a million
    at the default threshold, and far less above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1] and all sizes must be positive"
            )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's total shingle ``weight`` and its LSH ``buckets``, one per signature band."""
        shingles, weights, offsets = weighted_shingles(texts, self.shingle_words)
        signatures = compute_signatures(
            shingles, weights, offsets, self.bands * self.band_size
        )
        salted_hashes = mix64(
            mix64(signatures) + np.arange(signatures.shape[1], dtype=np.uint64)
        )
        buckets = salted_hashes.reshape(-1, self.band_size).sum(axis=1).view(np.int64)
        fields = [
            np.add.reduceat(weights, offsets[:-1]),
            build_list_array(self.bands * np.arange(len(offsets)), buckets),
        ]
        return pa.StructArray.from_arrays(fields, ["weight", "buckets"])

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingles with their weights."""
        shingles, weights, offsets = weighted_shingles(texts, self.shingle_words)
        return build_list_array(
            offsets, {"shingle": shingles.view(np.int64), "weight": weights}
        )

    def are_linked(self, left: pa.Array, right: pa.Array) -> list[bool]:
        """Return whether each pair's exact weighted Jaccard similarity meets the threshold."""
        texts = pa.concat_arrays([left, right]).dictionary_encode()
        strips, offsets = self._strips(texts.dictionary)
        sets = np.split(strips, offsets[1:-1])
        return [
            self._reached(
                len(np.intersect1d(sets[a], sets[b], assume_unique=True)),
                len(sets[a]) + len(sets[b]),
            )
            for a, b in texts.indices.to_numpy().reshape(2, -1).T
        ]

    def spanning_links(self, block_pair: pa.Table) -> pa.Table:
        """Return spanning edges from each ``probe`` to its matches. Rows not marked ``loose`` are already connected."""
        strips, offsets = self._strips(block_pair["text"].combine_chunks())
        strips = pa.array(strips).dictionary_encode().indices.to_numpy().astype(np.intp)
        nodes = block_pair["node"].to_numpy()
        sizes = np.diff(offsets)
        labels = np.where(block_pair["loose"].to_numpy(), np.arange(len(nodes)), -1)
        edges = []
        for probe in np.flatnonzero(block_pair["probe"].to_numpy()):
            if (labels == labels[0]).all():
                break
            in_probe = np.zeros(len(strips), bool)
            in_probe[strips[offsets[probe] : offsets[probe + 1]]] = True
            overlap = np.add.reduceat(in_probe[strips], offsets[:-1], dtype=np.int32)
            matches = np.flatnonzero(
                self._reached(overlap, sizes + sizes[probe]) & (labels != labels[probe])
            )
            merged_labels, first_indices = np.unique(labels[matches], return_index=True)
            labels[np.isin(labels, merged_labels)] = labels[probe]
            edges += [
                (nodes[probe], neighbour) for neighbour in nodes[matches[first_indices]]
            ]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "partner"]
        )

    def _strips(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strips, _, offsets = split_into_unit_strips(
            *weighted_shingles(texts, self.shingle_words)
        )
        return strips, offsets

    def _reached(self, overlap, total_weight):
        return overlap >= self.threshold * (total_weight - overlap) - _EPSILON


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def assign_duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``class_id`` (the lowest id in a document's class) and ``class_size``, replacing columns of those names.

    Matching is case-insensitive, and a text shorter than a shingle only matches texts with the same words, so null,
    empty and blank texts form one class. Duplicate rows share a class and are all returned. Rows with the same id
    are still compared by text; a class with only null ids has a null ``class_id``. Empty input gives empty output.
    Texts are compared in pairs of blocks of about ``block_bytes`` each; the block size does not affect the result.
    """
    return unpack_with_results(
        join_by_digest(
            docs,
            text_col,
            _find_classes_by_digest(docs, config, id_col, text_col, block_bytes),
        ),
        class_id=F.coalesce("class_id", F.col("doc")[id_col]),
        class_size=F.coalesce("class_size", F.lit(1)),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep exactly one row per class (see ``assign_duplicate_classes``), with its columns unchanged.

    The row with the lowest id is kept, with null ids ordered last. Ties are broken by a hash of the row's content.
    """
    joined = join_by_digest(
        docs,
        text_col,
        _find_classes_by_digest(docs, config, id_col, text_col, block_bytes),
    )
    min_id_rows = joined.filter(
        F.col("leads") & F.col("doc")[id_col].eqNullSafe(F.col("class_id"))
    )
    deduped = min_id_rows.groupBy("digest").agg(
        F.min_by("doc", F.xxhash64(F.to_json("doc"))).alias("doc")
    )
    return (
        joined.filter(F.col("leads").isNull())
        .select("doc")
        .union(deduped.select("doc"))
        .select("doc.*")
    )


def _find_classes_by_digest(
    docs: DataFrame,
    config: SimilarityConfig,
    id_col: str,
    text_col: str,
    block_bytes: int,
) -> DataFrame:
    """Map each ``digest`` in a multi-row class to ``class_id``, ``class_size`` and ``leads`` (representative flag)."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def compute_classes() -> DataFrame:
        sketches = scratch_table(_sketch_distinct_texts(docs, config))
        components = connected_components(
            _build_similarity_edges(docs, sketches, config, block_bytes)
        )
        with_components = sketches.drop("buckets").join(components, "node", "left")
        duplicates = with_components.filter(
            F.col("component").isNotNull() | (F.col("copies") > 1)
        )
        members = scratch_table(
            duplicates.withColumn("component", F.coalesce("component", "node"))
        )
        class_stats = members.groupBy("component").agg(
            F.min("id").alias("class_id"),
            F.sum("copies").alias("class_size"),
            F.min_by("node", F.struct(F.isnull("id"), "id", "digest")).alias("leader"),
        )
        return lookup_join(members, scratch_table(class_stats), ["component"]).select(
            "digest",
            "class_id",
            "class_size",
            (F.col("node") == F.col("leader")).alias("leads"),
        )

    return materialize_result(docs.sparkSession, compute_classes)


def _sketch_distinct_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a ``node`` id and sketch per distinct text. Sketching precedes deduplication to avoid shuffling text."""
    sketch = make_text_udf(config.sketch, SKETCH_SCHEMA)(to_valid_text("text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _MEMBER_BYTES
    sketched = docs.select(
        "id",
        text_digest("text").alias("digest"),
        n_bytes.alias("n_bytes"),
        sketch.alias("sketch"),
    )
    deduped = sketched.groupBy("digest", "n_bytes").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("sketch").alias("sketch"),
    )
    return deduped.select(
        F.monotonically_increasing_id().alias("node"),
        "digest",
        "id",
        "copies",
        "n_bytes",
        "sketch.*",
    )


def _build_similarity_edges(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Build enough edges to connect every pair of nodes that shares a bucket and meets the threshold."""
    members = scratch_table(_find_shared_buckets(sketches))
    candidate_nodes = scratch_table(
        members.groupBy("digest", "node").agg(F.bool_or("crowded").alias("crowded"))
    )
    with_text = join_by_digest(docs, "text", candidate_nodes, "inner").select(
        "node", "crowded", to_valid_text("doc.text").alias("text")
    )
    candidates = scratch_table(with_text.dropDuplicates(["node"]))

    candidate_members = scratch_table(
        _find_candidate_members(
            members,
            _unique_shingle_weights(candidates.filter("crowded"), config),
            config,
        )
    )
    node_texts = candidates.select("node", "text")
    pivot_edges = scratch_table(_match_to_pivots(candidate_members, node_texts, config))
    block_pairs = _build_block_pairs(candidate_members, pivot_edges, block_bytes)
    grouped = block_pairs.join(node_texts.hint("merge"), "node").groupBy(
        "bucket", "low", "high"
    )
    return pivot_edges.union(
        grouped.applyInArrow(
            lambda block_pair: config.spanning_links(block_pair),
            "node bigint, partner bigint",
        )
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node, deduplicating buckets with identical membership."""
    members = sketches.select(
        "node", "digest", "weight", "n_bytes", F.explode("buckets").alias("band")
    )
    sizes = members.groupBy("band").agg(
        F.count("*").alias("size"), _membership_hash("node").alias("bucket")
    )
    shared = sizes.filter(F.col("size") > 1).groupBy(
        "bucket", (F.col("size") > 2).alias("crowded")
    )
    return lookup_join(
        members,
        scratch_table(shared.agg(F.min("band").alias("band"))),
        ["band"],
        "inner",
    ).drop("band")


def _membership_hash(*columns: str) -> Column:
    return F.bit_xor(F.xxhash64(*columns))


def _unique_shingle_weights(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Sum the weights of each text's shingles that occur in no other text."""
    shingle_array = make_text_udf(
        config.shingles, "array<struct<shingle: bigint, weight: int>>"
    )("text")
    shingles = texts.select("node", F.inline_outer(shingle_array))
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("texts"),
        F.max("node").alias("node"),
        F.max("weight").alias("weight"),
    )
    return (
        shingle_stats.filter(F.col("texts") == 1)
        .groupBy("node")
        .agg(F.sum("weight").alias("own"))
    )


def _find_candidate_members(
    members: DataFrame, unique_weights: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the non-pivot members that could match another in their bucket, each with the bucket's ``pivot``."""
    unique_weight = F.zeroifnull(F.when(F.col("crowded"), F.col("own")))
    weighted = members.join(unique_weights, "node", "left").withColumn(
        "shared", F.col("weight") - unique_weight
    )
    weighted = scratch_table(
        weighted.select("bucket", "node", "weight", "shared", "n_bytes", "digest")
    )
    bucket_stats = weighted.groupBy("bucket").agg(
        F.max_by("node", F.struct(F.col("shared") / F.col("weight"), "digest")).alias(
            "pivot"
        ),
        F.min("weight").alias("lightest"),
    )
    # A match needs an overlap of threshold / (1 + threshold) of the combined weight, and a weight ratio >= threshold.
    threshold = config.threshold
    min_overlap = (
        F.col("weight") + F.greatest("lightest", F.col("weight") * threshold)
    ) * (threshold / (1 + threshold))
    is_candidate = (F.col("shared") >= min_overlap * (1 - _EPSILON)) & (
        F.col("node") != F.col("pivot")
    )
    with_pivots = lookup_join(weighted, scratch_table(bucket_stats), ["bucket"])
    return with_pivots.filter(is_candidate).select("bucket", "node", "pivot", "n_bytes")


def _match_to_pivots(
    candidate_members: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return matching (node, pivot) pairs. A node has at most one pivot per band, but the pivot key may be skewed."""
    pairs = candidate_members.select("node", "pivot").repartition("node").distinct()
    with_node_text = pairs.join(
        node_texts.toDF("node", "node_text").hint("merge"), "node"
    )
    pivot_counts = pairs.groupBy("pivot").count()
    text_pairs = shuffle_lookup_join(
        with_node_text,
        node_texts.toDF("pivot", "pivot_text"),
        ["pivot"],
        key_counts=pivot_counts,
    )
    is_match = make_text_udf(config.are_linked, "boolean")("node_text", "pivot_text")
    return text_pairs.filter(is_match).select("node", "pivot")


def _build_block_pairs(
    candidate_members: DataFrame, pivot_edges: DataFrame, block_bytes: int
) -> DataFrame:
    """Hash-partition unresolved buckets into blocks, and pair each block of unmatched members with every block."""
    flagged = candidate_members.join(
        pivot_edges.withColumn("loose", F.lit(False)), ["node", "pivot"], "left"
    )
    flagged = scratch_table(flagged.fillna({"loose": True}))
    is_unmatched = F.col("loose")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("n_bytes")).otherwise(0)) / block_bytes
        )

    bucket_stats = flagged.groupBy("bucket").agg(
        F.count("*").alias("size"),
        count_blocks(is_unmatched).alias("loose_blocks"),
        count_blocks(~is_unmatched).alias("taken_blocks"),
        _membership_hash("node", "loose").alias("members"),
    )
    unresolved = bucket_stats.filter(
        (F.col("size") > 1) & (F.col("loose_blocks") > 0)
    ).dropDuplicates(["members"])

    node_hash = F.xxhash64("node")
    unmatched_blocks = F.col("loose_blocks")
    matched_blocks = F.col("taken_blocks")
    block_id = F.when(is_unmatched, F.pmod(node_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + F.pmod(node_hash, matched_blocks)
    )
    paired_block_ids = F.sequence(
        F.lit(0),
        unmatched_blocks + F.when(is_unmatched, matched_blocks).otherwise(0) - 1,
    )
    with_blocks = lookup_join(
        flagged, scratch_table(unresolved), ["bucket"], "inner"
    ).withColumn("block", block_id)
    return with_blocks.withColumn("other", F.explode(paired_block_ids)).select(
        "bucket",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        "node",
        "loose",
        (F.col("block") <= F.col("other")).alias("probe"),
    )
