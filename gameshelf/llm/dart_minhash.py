"""Weighted MinHash signatures using DartMinHash (Christiani, "DartMinHash", 2020).

Each element has a weight-by-rank plane divided into unit regions. A region's hash determines its Poisson-distributed
number of darts (random points) and their positions, so all sets share the same darts. A dart hits a set if it falls
below the element's weight in that set. Each dart maps to one signature coordinate, which keeps the hit with the
minimum rank. Two sets agree in a coordinate with probability ``sum(min weights) / sum(max weights)``.

Only the lowest ranks are visited, so a signature of size k costs about ``total weight + k log k`` hashes instead of
k per element.
"""

from itertools import count
from math import factorial

import numpy as np

from gameshelf.llm.arrays import (
    HASH_MULTIPLIER,
    expand_counts,
    mix64,
    counts_to_offsets,
)

NO_DART = np.iinfo(np.uint64).max

_QUANTILE_BITS = 12
_POISSON_TABLE = np.searchsorted(
    np.cumsum([np.exp(-1) / factorial(n_darts) for n_darts in range(12)]),
    (np.arange(1 << _QUANTILE_BITS) + 0.5) / (1 << _QUANTILE_BITS),
)


def split_into_unit_strips(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split each element's weight into unit strips and return their hashes, fill fractions and offsets.

    With integer weights, the weighted Jaccard similarity of two sets equals the Jaccard similarity of their strips.
    """
    counts = np.ceil(weights).astype(np.int64)
    element_idx, level = expand_counts(counts)
    strips = mix64(elements[element_idx] + level.view(np.uint64) * HASH_MULTIPLIER)
    return (
        strips,
        np.minimum(weights[element_idx] - level, 1),
        counts_to_offsets(counts)[offsets],
    )


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute ``n_hashes`` MinHash values per set of distinct 64-bit elements. Zero-weight sets get ``NO_DART``."""
    strips, fractions, offsets = split_into_unit_strips(elements, weights, offsets)
    n_sets = len(offsets) - 1
    set_idx = np.repeat(np.arange(n_sets), np.diff(offsets))
    # Each pass covers enough ranks to generate about half the darts needed to fill all coordinates.
    n_ranks = np.ceil(
        n_hashes
        * np.log(n_hashes + 1)
        / 2
        / np.bincount(set_idx, fractions, n_sets)[set_idx]
    ).astype(np.int64)

    signatures = np.full((n_sets, n_hashes), NO_DART, np.uint64)
    for pass_idx in count():
        if not len(strips):
            break
        strip_idx, rank = expand_counts(n_ranks)
        rank = (rank + pass_idx * n_ranks[strip_idx]).view(np.uint64)
        regions = mix64(strips[strip_idx] + rank * HASH_MULTIPLIER)
        region_idx, dart_idx = expand_counts(
            _POISSON_TABLE[(regions >> (64 - _QUANTILE_BITS)).view(np.int64)]
        )
        darts = mix64(regions[region_idx] + dart_idx.view(np.uint64))
        strip_idx = strip_idx[region_idx]

        # A dart's bits encode its rank and weight within the region, and its signature coordinate.
        is_hit = (darts >> 16 & 0xFFFF) < fractions[strip_idx] * 0x10000
        coordinate = (darts & 0xFFFF).view(np.int64) * n_hashes >> 16
        hit_ranks = np.where(is_hit, rank[region_idx] << 32 | darts >> 32, NO_DART)
        np.minimum.at(
            signatures.reshape(-1),
            set_idx[strip_idx] * n_hashes + coordinate,
            hit_ranks,
        )

        is_incomplete = (signatures.max(axis=1) == NO_DART)[set_idx]
        strips, fractions, set_idx, n_ranks = (
            values[is_incomplete] for values in (strips, fractions, set_idx, n_ranks)
        )
    return signatures
