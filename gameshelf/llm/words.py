"""Vectorised word splitting and weighted word shingling for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gameshelf.llm.arrays import (
    HASH_MULTIPLIER,
    key_change_mask,
    get_bytes_and_offsets,
    counts_to_offsets,
    runs,
    hash_spans,
)


def word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on spaces and ASCII control characters, returning word starts, word ends and per-text word offsets."""
    starts, ends = runs(data > ord(" "), offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def weighted_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, their occurrence counts and the per-text offsets.

    A shingle is ``shingle_size`` consecutive lowercased words. A shorter text, even an empty one, is padded to
    produce a single shingle.
    """
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    starts, ends, offsets = word_spans(data, offsets)
    pad_counts = np.maximum(shingle_size - np.diff(offsets), 0)
    word_hashes = np.insert(
        hash_spans(data, starts, ends), np.repeat(offsets[1:], pad_counts), 0
    )
    offsets = offsets + counts_to_offsets(pad_counts)

    shingles = word_hashes.copy()
    for shift in range(1, shingle_size):
        shingles *= HASH_MULTIPLIER
        shingles[:-shift] += word_hashes[shift:]
    shingles = np.delete(
        shingles, (offsets[1:, None] - np.arange(1, shingle_size)).ravel()
    )
    offsets = offsets - (shingle_size - 1) * np.arange(len(offsets))

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = key_change_mask(shingles)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
        np.searchsorted(run_starts, offsets),
    )
