"""Per-task routines for finding duplicate windows: anchor selection and a radix sort of each bucket's suffixes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from gameshelf.llm.arrays import (
    HASH_MULTIPLIER,
    key_change_mask,
    read_uint64_be,
    expand_counts,
    get_bytes_and_offsets,
    build_list_array,
    mix64,
    counts_to_offsets,
    runs,
    slices,
)

RUNS_SCHEMA = "array<struct<anchor: bigint, start: int, windows: int, places: int>>"
RANGES_SCHEMA = "digest binary, start int, windows int"

_DIGIT_BYTES = 5
_SORT_BATCH_SIZE = 1 << 16
_BLOCK_WINDOWS = 1 << 15
_MAX_MERGE_LENGTH = 1 << 10


def anchor_runs(texts: pa.Array, window: int, gram: int) -> pa.Array:
    """Split each text's windows into runs that share an anchor.

    A window's anchor is its minimizer, the hash of its lowest-hashing ``gram``-byte substring, so equal windows have
    equal anchors. Each run records its first window's offset (``start``), its window count (``windows``) and its
    number of anchor positions (``places``). Two windows can only be equal if their anchor positions differ.
    """
    data, offsets = get_bytes_and_offsets(texts)
    blocks = [np.empty((5, 0), np.int64)]
    for block_start in range(0, len(data) - window + 1, _BLOCK_WINDOWS):
        blocks.append(
            _block_runs(
                data[block_start : block_start + _BLOCK_WINDOWS + window - 1],
                offsets - block_start,
                window,
                gram,
            )
        )
    text_idx, anchors, starts, window_counts, position_counts = np.concatenate(
        blocks, axis=1
    )
    fields = {
        "anchor": anchors,
        "start": starts,
        "windows": window_counts,
        "places": position_counts,
    }
    return build_list_array(np.searchsorted(text_idx, np.arange(len(offsets))), fields)


def find_tied_suffixes(
    data: np.ndarray, starts: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the start offsets of suffixes that share their first ``depth`` bytes with another in the same group.

    This is a most-significant-digit radix sort limited to ``depth`` bytes. Each pass sorts every group by its next
    five bytes and splits it where they differ. Singleton groups are fully sorted and are dropped from later passes.
    Group ids start at 0 and must stay below 2 ** 24, because the id and the digit are packed into one sort key.
    """
    prefixes = read_uint64_be(data, slice(None))
    for digit_offset in range(0, depth, _DIGIT_BYTES):
        digit_bits = 8 * min(_DIGIT_BYTES, depth - digit_offset)
        keys = group_ids.astype(np.uint64) << digit_bits | prefixes[
            starts + digit_offset
        ] >> (64 - digit_bits)
        order = np.argsort(keys, kind="stable" if digit_offset else None)
        is_group_start = key_change_mask(keys[order])
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        starts = starts[order[is_tied]]
        group_ids = np.cumsum(is_group_start[is_tied])
    return starts


def unique_ranges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort each bucket of ``segments`` and yield the ranges of windows that occur only once in that bucket."""
    for batch in batches:
        for row_slice in slices(batch["windows"].to_numpy(), _SORT_BATCH_SIZE):
            buckets = batch["segments"][row_slice]
            segments = buckets.flatten()
            bucket_idx, _ = expand_counts(buckets.value_lengths().to_numpy())
            data, offsets = get_bytes_and_offsets(segments.field("bytes"))
            segment_idx, window_offsets = expand_counts(np.diff(offsets) - window + 1)
            starts = offsets[segment_idx] + window_offsets

            is_unique = np.zeros(len(data), bool)
            is_unique[starts] = (segments.field("copies").to_numpy() == 1)[segment_idx]
            is_unique[
                find_tied_suffixes(data, starts, bucket_idx[segment_idx], window)
            ] = False

            run_starts, run_ends = runs(is_unique, offsets)
            run_segment_idx = np.searchsorted(offsets, run_starts, "right") - 1
            range_starts = (
                segments.field("start").to_numpy()[run_segment_idx]
                + run_starts
                - offsets[run_segment_idx]
            )
            columns = [
                segments.field("digest").take(run_segment_idx),
                range_starts.astype(np.int32),
                (run_ends - run_starts).astype(np.int32),
            ]
            yield pa.record_batch(columns, ["digest", "start", "windows"])


def _block_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> np.ndarray:
    """Return one block's anchor runs as five rows: text index, anchor, start, window count and anchor position count."""
    prefix_length = min(gram, 8)
    prefixes = read_uint64_be(data, slice(len(data) - prefix_length + 1)) >> (
        64 - 8 * prefix_length
    )
    hashes = mix64(
        _widen_sliding_windows(prefixes, prefix_length, gram, _combine_hashes)
    )
    packed_keys = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _widen_sliding_windows(packed_keys, 1, window - gram + 1, np.minimum)

    is_run_start = key_change_mask(minimizers)
    is_run_start[offsets[(offsets >= 0) & (offsets < len(is_run_start))]] = True
    starts = np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    window_counts = (
        np.minimum(
            np.append(starts[1:], len(is_run_start)), offsets[text_idx + 1] - window + 1
        )
        - starts
    )
    starts = starts[window_counts > 0]
    text_idx = text_idx[window_counts > 0]
    window_counts = window_counts[window_counts > 0]
    anchors = hashes[minimizers[starts].astype(np.uint32)].view(np.int64)
    starts -= offsets[text_idx]

    # In periodic text the same anchor recurs every few bytes; merge these runs to limit the run count.
    first_idx = np.flatnonzero(
        key_change_mask(text_idx, anchors, starts // _MAX_MERGE_LENGTH)
    )
    bounds = np.append(first_idx, len(starts))
    return np.stack(
        [
            text_idx[first_idx],
            anchors[first_idx],
            starts[first_idx],
            np.diff(counts_to_offsets(window_counts)[bounds]),
            np.diff(bounds),
        ]
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left * HASH_MULTIPLIER
    return (left ^ left >> 32) + right


def _widen_sliding_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
