"""Detect benchmark contamination in a corpus using only Spark's built-in functions.

Each text is scanned with sliding windows as long as a benchmark item, with a stride of one word. A window and an item
of that length are a candidate pair if their SimHash fingerprints are within a Hamming radius, and a leak if the exact
weighted Jaccard similarity of their shingles reaches a threshold. Shingles are weighted by occurrence count.

Fingerprinting every window for every item length would be wasteful, as almost no text matches. A window can only
reach the threshold if most of its shingles occur in items of its length, so a single prefilter scan first finds the
candidate regions where that holds. No window outside these regions can be a leak.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gameshelf.llm import simhash
from gameshelf.llm.bloom import BlockedBloomFilter
from gameshelf.llm.columns import (
    text_digest,
    join_by_digest,
    let,
    prefix_scan,
    to_valid_text,
)
from gameshelf.operators.lookup import fits_broadcast, lookup_join
from gameshelf.sources.scratch import materialize_result, scratch_table

_EPSILON = 1e-9
_REGION_KEYS = ("digest", "length", "first")


@dataclass(frozen=True)
class OverlapConfig:
    """Similarity threshold and candidate search settings for leak detection.

    Verbatim matches are always found. At the default threshold, fingerprints differ by ten bits on average, and the
    default radius gives about 99% recall on such windows.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 17
    blocks: int = 6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.blocks, self.radius + 1) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], sizes must be positive and the radius at least 0"
            )


DEFAULT_OVERLAP_CONFIG = OverlapConfig()


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and leaked benchmark item (``item_id``, ``text``).

    The output has ``key_col``, ``item_id`` and, for the most similar window (the earliest on ties), the zero-based
    ``start_word``, ``item_words``, ``similarity`` and the fingerprints' Hamming ``distance``.

    Words are lowercased runs of letters and digits. A text shorter than an item is a single window. An item shorter
    than a shingle must match verbatim, and texts or items that are null or have no words never match. Duplicate
    documents are each reported, while items are deduplicated. IDs may be null. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    contaminated_df = join_by_digest(
        docs_df.select(key_col, text_col),
        text_col,
        _find_leaks_by_digest(docs_df, benchmark_df, config, text_col),
        "inner",
    )
    return contaminated_df.select(
        F.col("doc")[key_col].alias(key_col), F.inline("leaks")
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_leaks`` does not flag, preserving all columns and duplicates."""
    return join_by_digest(
        docs_df,
        text_col,
        _find_leaks_by_digest(docs_df, benchmark_df, config, text_col),
        "left_anti",
    ).select("doc.*")


def _find_leaks_by_digest(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig, text_col: str
) -> DataFrame:
    """Return the ``leaks`` for each contaminated text, keyed by ``digest``."""
    docs_df = docs_df.select(F.col(text_col).alias("text"))

    def compute_leaks() -> DataFrame:
        items_df = scratch_table(_prepare_benchmark_items(benchmark_df, config))
        region_bounds_df = scratch_table(
            _find_candidate_regions(
                _find_shingle_hits(docs_df, items_df, config), config
            )
        )
        regions_df = scratch_table(_with_shingles(docs_df, region_bounds_df, config))
        candidates_df = simhash.join_within_hamming_radius(
            simhash.compute_window_simhashes(regions_df, _REGION_KEYS),
            simhash.compute_window_simhashes(items_df, ["item", "length"]).drop(
                "offset"
            ),
            ["length"],
            config.radius,
            config.blocks,
        )
        return _verify_candidates(candidates_df, regions_df, items_df, config)

    return materialize_result(docs_df.sparkSession, compute_leaks)


def _words(text: Column | str) -> Column:
    return F.array_remove(
        F.split(F.lower(to_valid_text(text)), r"[^\p{L}\p{N}\p{M}]+"), ""
    )


def _shingle_words(
    start: Column, count: Column, width: Column, config: OverlapConfig
) -> Column:
    """Return the ``words`` of ``count`` shingles from ``start``. Short ones are null-padded; hashing skips nulls."""
    sizes = (
        F.when(width > offset, count).otherwise(0)
        for offset in range(config.shingle_words)
    )
    return F.arrays_zip(
        *(
            F.slice("words", start + (offset + 1), size)
            for offset, size in enumerate(sizes)
        )
    )


def _shingle_hashes(
    start: Column, count: Column, width: Column, config: OverlapConfig
) -> Column:
    return F.transform(
        _shingle_words(start, count, width, config), lambda words: F.xxhash64(words)
    )


def _item_shingle_count(config: OverlapConfig) -> Column:
    """Return the number of shingles in an item of ``length`` words."""
    return F.greatest(F.col("length") - (config.shingle_words - 1), F.lit(1))


def _prepare_benchmark_items(
    benchmark_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    tokens_df = (
        benchmark_df.select("item_id", _words("text").alias("words"))
        .distinct()
        .withColumn("length", F.size("words"))
    )
    return tokens_df.filter(F.col("length") > 0).select(
        F.monotonically_increasing_id().alias("item"),
        "item_id",
        "length",
        _item_shingle_count(config).alias("span"),
        _shingle_hashes(
            F.lit(0), _item_shingle_count(config), F.col("length"), config
        ).alias("shingles"),
    )


def _find_shingle_hits(
    docs_df: DataFrame, items_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return each matching shingle's ``position``, the item ``length`` and the text's ``total`` shingle count."""
    widths = items_df.agg(
        F.collect_set(F.least("length", F.lit(config.shingle_words)))
    ).first()[0]
    tokens_df = docs_df.select(
        text_digest("text").alias("digest"), _words("text").alias("words")
    )
    by_width_df = tokens_df.withColumn(
        "width", F.explode(F.lit(widths).cast("array<int>"))
    )
    by_width_df = by_width_df.withColumn(
        "total", F.greatest(F.size("words") - F.col("width") + 1, F.lit(0))
    )
    exploded = F.posexplode(
        _shingle_words(F.lit(0), F.col("total"), F.col("width"), config)
    ).alias("position", "shingle")
    shingles_df = by_width_df.select("digest", "total", exploded).withColumn(
        "shingle", F.xxhash64("shingle")
    )

    lookup_df = items_df.select(F.explode("shingles").alias("shingle"), "length")
    lookup_df = scratch_table(
        lookup_df.groupBy("shingle").agg(F.collect_set("length").alias("lengths"))
    )
    if not fits_broadcast(lookup_df):
        shingles_df = (
            BlockedBloomFilter.of(lookup_df, "shingle")
            .probe(shingles_df, "shingle")
            .filter("possible")
        )
    hits_df = lookup_join(shingles_df, lookup_df, ["shingle"], "inner")
    return hits_df.select(
        "digest", "total", "position", F.explode("lengths").alias("length")
    ).distinct()


def _find_candidate_regions(hits_df: DataFrame, config: OverlapConfig) -> DataFrame:
    """Find each text's regions (``stretches``) that cover all windows with enough hits to reach the threshold."""
    position = F.col("position")
    span = F.col("span")
    min_hits = F.col("needed")
    min_hit_ratio = config.threshold / (1 + config.threshold)
    hits_df = hits_df.withColumn("span", F.least(_item_shingle_count(config), "total"))
    hits_df = hits_df.withColumn(
        "needed",
        F.ceil((_item_shingle_count(config) + span) * min_hit_ratio - _EPSILON).cast(
            "int"
        ),
    )

    # A leaking window has so few misses that its hits fall in one cluster, which it overruns by at most max_misses.
    max_misses = span - min_hits
    window_spec = Window.partitionBy("digest", "length").orderBy("position")
    cluster_id = F.count_if(
        position - F.lag("position").over(window_spec) - 1 > max_misses
    ).over(window_spec)
    clusters_df = hits_df.repartition("digest").withColumn("cluster", cluster_id)
    clusters_df = clusters_df.groupBy(
        "digest", "length", "cluster", "total", "span", "needed"
    ).agg(
        F.count("*").alias("hits"),
        F.greatest(F.min(position) - max_misses, F.lit(0)).alias("first"),
        F.least(F.max(position) + max_misses + 1, "total").alias("end"),
    )
    dense_df = clusters_df.filter(F.col("hits") >= min_hits)
    return dense_df.groupBy("digest").agg(
        F.collect_list(F.struct("length", "span", "first", "end")).alias("stretches")
    )


def _with_shingles(
    docs_df: DataFrame, region_bounds_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    def add_shingles(region: Column) -> Column:
        shingles = _shingle_hashes(
            region["first"], region["end"] - region["first"], region["length"], config
        )
        region_fields = (
            region[name].alias(name) for name in ("length", "first", "span")
        )
        return F.struct(*region_fields, shingles.alias("shingles"))

    matched_df = join_by_digest(
        docs_df, "text", region_bounds_df, "inner"
    ).dropDuplicates(["digest"])
    return matched_df.withColumn("words", _words("doc.text")).select(
        "digest", F.inline(F.transform("stretches", add_shingles))
    )


def _verify_candidates(
    candidates_df: DataFrame,
    regions_df: DataFrame,
    items_df: DataFrame,
    config: OverlapConfig,
) -> DataFrame:
    windows_df = candidates_df.join(regions_df, list(_REGION_KEYS)).select(
        "digest",
        "item",
        "distance",
        (F.col("first") + F.col("offset")).alias("start_word"),
        F.slice("shingles", F.col("offset") + 1, F.col("span")).alias("window"),
    )
    n_shared = F.size(
        F.array_intersect(
            _number_occurrences(F.col("window")), _number_occurrences(F.col("shingles"))
        )
    )
    pairs_df = lookup_join(windows_df, items_df, ["item"], "inner").withColumn(
        "shared", n_shared
    )
    pairs_df = pairs_df.withColumn(
        "similarity",
        F.col("shared") / (F.size("window") + F.col("span") - F.col("shared")),
    )

    leak = F.struct(
        "item_id",
        "start_word",
        F.col("length").alias("item_words"),
        "similarity",
        "distance",
    )
    sort_key = F.struct("similarity", -F.col("start_word"))
    best_matches_df = pairs_df.groupBy("digest", "item").agg(
        F.max_by(leak, sort_key).alias("leak")
    )
    leaks_df = best_matches_df.filter(
        F.col("leak.similarity") >= config.threshold - _EPSILON
    )
    return leaks_df.groupBy("digest").agg(F.collect_list("leak").alias("leaks"))


def _number_occurrences(shingles: Column) -> Column:
    """Tag duplicate shingles with their occurrence index, so set intersection acts as multiset intersection."""

    def tag_duplicates(sorted_hashes: Column) -> Column:
        run_starts = F.transform(
            sorted_hashes,
            lambda value, i: F.when(value == F.get(sorted_hashes, i - 1), 0).otherwise(
                i
            ),
        )
        occurrences = F.transform(
            prefix_scan(run_starts, F.greatest), lambda run_start, i: i - run_start
        )
        return F.zip_with(
            sorted_hashes,
            occurrences,
            lambda value, occurrence: value.bitwiseXOR(occurrence),
        )

    all_distinct = F.size(F.array_distinct(shingles)) == F.size(shingles)
    return F.when(all_distinct, shingles).otherwise(
        let(F.sort_array(shingles), tag_duplicates)
    )
