"""Exact substring deduplication: remove every repeated passage in a corpus using a depth-limited suffix sort.

Finding duplicates of a given length does not require a full suffix array: once suffixes are sorted by that many
bytes, the remaining ties are exactly the repeated windows. The sort is distributed as follows.

1. Suffixes are bucketed by their window's anchor. Adjacent windows usually share an anchor, so they are shuffled as
   one text segment instead of one copy per window.
2. Anchors are counted before any text is shuffled. A window whose anchor occurs once needs no further sorting.
3. Identical segments are merged, and buckets that are still oversized are split using longer anchors.
4. Tasks sort their buckets by the raw window bytes, so window equality never depends on a hash.

The sort emits the unique windows. Each has a single source document, so the sources of a passage with millions of
duplicates never have to be collected.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.llm import suffix_sort
from gameshelf.llm.arrays import make_text_udf
from gameshelf.llm.columns import (
    key_by_digest,
    to_utf8_bytes,
    text_digest,
    join_by_digest,
    let,
    unpack_with_results,
)
from gameshelf.operators.lookup import lookup_join, shuffle_lookup_join
from gameshelf.sources.scratch import materialize_result, scratch_table
from gameshelf.sources.sizes import get_table_size

WINDOW_BYTES = 200
BUCKET_BYTES = 1 << 18

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes`` to each document, replacing any existing columns with those names.

    A UTF-8 byte is removed if it lies in a substring of ``window`` bytes that also occurs elsewhere in the input,
    including overlapping occurrences in the same document. All occurrences are removed. Spans are maximal removed
    byte ranges, with a zero-based ``start`` and an exclusive ``end``, and may split a multi-byte character. Matches
    never cross document boundaries.

    Nothing is removed from texts that are null, empty or shorter than the window. Otherwise, duplicate rows match
    each other and have all their bytes removed. Ids are ignored, and empty input gives empty output.
    ``bucket_bytes`` is the size threshold for splitting a bucket and does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    spans = materialize_result(
        docs.sparkSession,
        lambda: _find_repeated_spans(
            docs.select(text_col), text_col, window, bucket_bytes
        ),
    )
    removed_spans = F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    kept_bytes = let(
        to_utf8_bytes(F.col("doc")[text_col]),
        lambda text_bytes: _remove_spans(text_bytes, removed_spans),
    )
    return unpack_with_results(
        join_by_digest(docs, text_col, spans),
        kept_bytes=kept_bytes,
        removed_spans=removed_spans,
    )


def _find_repeated_spans(
    docs: DataFrame, text_col: str, window: int, bucket_bytes: int
) -> DataFrame:
    """Return the repeated ``spans`` per text ``digest``, omitting texts that have none."""
    gram = max(window // 4, 1)
    doc_runs = docs.select(
        text_digest(text_col).alias("digest"),
        _compute_anchor_runs(to_utf8_bytes(text_col), window, gram).alias("runs"),
    )
    texts = scratch_table(
        doc_runs.groupBy("digest").agg(
            F.first("runs").alias("runs"), F.count("*").alias("count")
        )
    ).withColumn("copied", F.col("count") > 1)
    candidate_runs = scratch_table(_find_candidate_runs(texts))
    candidate_docs = shuffle_lookup_join(
        key_by_digest(docs, text_col),
        candidate_runs,
        ["digest"],
        "inner",
        texts.select("digest", "count"),
    )
    candidate_docs = candidate_docs.withColumns(
        {
            "bytes": to_utf8_bytes(F.col("doc")[text_col]),
            "start": F.lit(0),
            "copies": F.lit(1),
        }
    )
    buckets = _bucket_by_anchor(
        _split_into_segments(candidate_docs, window), window, gram, bucket_bytes
    )
    unique_ranges = buckets.mapInArrow(
        partial(suffix_sort.unique_ranges, window=window), suffix_sort.RANGES_SCHEMA
    )

    total_windows = F.aggregate(
        "runs.windows", F.lit(0), lambda acc, n_windows: acc + n_windows
    )
    duplicate_ranges = texts.filter("copied").select(
        "digest", F.lit(0).alias("start"), total_windows.alias("windows")
    )
    candidate_ranges = (
        candidate_runs.filter(~F.col("copied"))
        .select("digest", F.inline("runs"))
        .drop("anchor")
    )
    return _covered_spans(
        candidate_ranges.unionByName(duplicate_ranges), unique_ranges, window
    )


def _compute_anchor_runs(text_bytes: Column, window: int, gram: int) -> Column:
    return make_text_udf(
        partial(suffix_sort.anchor_runs, window=window, gram=gram),
        suffix_sort.RUNS_SCHEMA,
    )(text_bytes)


def _find_candidate_runs(texts: DataFrame) -> DataFrame:
    """Return each text's runs with a recurring anchor, skipping anchors seen only in known duplicate texts."""
    runs = texts.select("digest", "copied", F.inline("runs"))
    needs_sort = (F.sum("places") > 1) & ~F.bool_and("copied")
    anchors = (
        runs.groupBy("anchor")
        .agg(needs_sort.alias("undecided"))
        .filter("undecided")
        .select("anchor")
    )
    candidate_runs = lookup_join(runs, scratch_table(anchors), ["anchor"], "left_semi")
    run = F.struct("anchor", "start", "windows")
    return candidate_runs.groupBy("digest", "copied").agg(
        F.collect_list(run).alias("runs")
    )


def _split_into_segments(parents: DataFrame, window: int) -> DataFrame:
    """Split the ``bytes`` of each text or parent segment into one segment per entry in ``runs``."""
    run = F.col("run")
    return parents.select(
        "digest", "start", "copies", "bytes", F.explode_outer("runs").alias("run")
    ).select(
        "run.anchor",
        F.substring("bytes", run["start"] + 1, run["windows"] + (window - 1)).alias(
            "bytes"
        ),
        "copies",
        "digest",
        (F.col("start") + run["start"]).alias("start"),
    )


def _bucket_by_anchor(
    segments: DataFrame, window: int, gram: int, bucket_bytes: int
) -> DataFrame:
    """Return one row per anchor with its distinct ``segments`` and their number of ``windows``.

    Skewed buckets, caused by boilerplate, are split using progressively longer anchors. The longest anchor is the
    whole window, at which point all windows sharing an anchor are identical and have been merged.
    """
    completed_parts = []
    while True:
        # A segment's source location is only used when the segment occurs once, so first() is safe.
        source_aggs = [
            F.first("digest").alias("digest"),
            F.first("start").alias("start"),
        ]
        distinct_segments = scratch_table(
            segments.groupBy("anchor", "bytes").agg(
                F.sum("copies").alias("copies"), *source_aggs
            )
        )
        bucket_sizes = distinct_segments.groupBy("anchor").agg(
            F.sum(F.octet_length("bytes")).alias("size")
        )
        skewed_anchors = scratch_table(
            bucket_sizes.filter(F.col("size") > bucket_bytes).select("anchor")
        )
        if gram == window or not get_table_size(skewed_anchors).rows:
            break
        completed_parts.append(
            lookup_join(distinct_segments, skewed_anchors, ["anchor"], "left_anti")
        )
        gram = window - (window - gram) // 8
        skewed_segments = lookup_join(
            distinct_segments, skewed_anchors, ["anchor"], "left_semi"
        )
        segments = _split_into_segments(
            skewed_segments.withColumn(
                "runs", _compute_anchor_runs(F.col("bytes"), window, gram)
            ),
            window,
        )

    n_windows = F.sum(F.octet_length("bytes") - (window - 1)).alias("windows")
    segment_list = F.collect_list(F.struct("bytes", "copies", "digest", "start")).alias(
        "segments"
    )
    return (
        reduce(DataFrame.unionByName, completed_parts, distinct_segments)
        .groupBy("anchor")
        .agg(segment_list, n_windows)
    )


def _covered_spans(
    candidate_ranges: DataFrame, unique_ranges: DataFrame, window: int
) -> DataFrame:
    """Return the maximal byte spans covered by candidate windows that are not unique."""

    def to_boundary_events(ranges: DataFrame, sign: int) -> DataFrame:
        deltas = F.create_map(
            "start", F.lit(sign), F.col("start") + F.col("windows"), F.lit(-sign)
        )
        return ranges.filter(F.col("windows") > 0).select(
            "digest", F.explode(deltas).alias("position", "step")
        )

    # Positions with a non-zero net delta alternate between the start and end of a range of repeated windows.
    events = (
        to_boundary_events(candidate_ranges, 1)
        .unionByName(to_boundary_events(unique_ranges, -1))
        .repartition("digest")
    )
    boundaries = (
        events.groupBy("digest", "position")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
    )
    sorted_boundaries = boundaries.groupBy("digest").agg(
        F.sort_array(F.collect_list("position")).alias("turns")
    )

    def has_gap_after(idx: Column) -> Column:
        return F.coalesce(
            F.get("turns", idx + 1) - F.get("turns", idx) >= window, F.lit(True)
        )

    starts = F.filter("turns", lambda _, idx: (idx % 2 == 0) & has_gap_after(idx - 1))
    ends = F.filter("turns", lambda _, idx: (idx % 2 == 1) & has_gap_after(idx))
    spans = F.zip_with(
        starts, ends, lambda start, end: F.struct(start, end + (window - 1))
    )
    return sorted_boundaries.select("digest", spans.cast(_SPANS_SCHEMA).alias("spans"))


def _remove_spans(text_bytes: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(text_bytes))
    substrings = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
            "string"
        ),
    )
    return F.array_join(substrings, "").cast("binary")
