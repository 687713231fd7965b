"""Similarity digests: compact, locality-sensitive document fingerprints.

The design follows Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash" (2013), with custom hash functions.
Byte triplets from a sliding window are counted in 128 buckets, and each bucket is encoded by the quartile of its
count. A digest is 36 hex-encoded bytes: a checksum, the log-scaled length, the ratios of the two lower quartiles to
the upper one, and two bits per bucket.
"""

import zlib
from functools import reduce
from itertools import combinations, pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gameshelf.llm.arrays import get_bytes_and_offsets, mix64, make_text_udf
from gameshelf.llm.columns import to_utf8_bytes

NUM_BUCKETS = 128
MAX_DISTANCE = 400

_LOOK_BACK = 4
_TRIPLETS = tuple(combinations(range(1, _LOOK_BACK + 1), 2))
_MULTIPLIERS = mix64(np.arange(1, len(_TRIPLETS) + 1)).astype(np.uint32) | 1
_BUCKET_SHIFT = 33 - NUM_BUCKETS.bit_length()
_BLOCK_BYTES = 1 << 15
_LENGTH_BASE = 1.3
_RATIO_STEPS = 15
_HEADER_BYTES = 4
_STEP_PENALTY = 12
_OPPOSITE_PENALTY = 6


def fingerprint(text: Column | str) -> Column:
    """Compute the similarity digest over all UTF-8 bytes of a text of any length, treating null as empty.

    The digest depends only on the text: equal texts have equal digests, regardless of other rows or columns.
    """
    return make_text_udf(_compute_digests, "string")(to_utf8_bytes(text))


def fingerprint_distance(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two digests, from 0 (identical) to ``MAX_DISTANCE``, or null if either is null."""

    def read_int(digest: Column | str, byte_offset: int, n_bytes: int = 1) -> Column:
        return F.conv(
            F.substring(digest, 2 * byte_offset + 1, 2 * n_bytes), 16, 10
        ).cast("bigint")

    checksum_diff, *diffs = (
        F.abs(read_int(left, offset) - read_int(right, offset))
        for offset in range(_HEADER_BYTES)
    )
    header = [
        (checksum_diff > 0).cast("int"),
        *(
            F.when(diff > 1, (diff - 1) * _STEP_PENALTY).otherwise(diff)
            for diff in diffs
        ),
    ]
    body = [
        _bucket_distance(read_int(left, offset, 4), read_int(right, offset, 4))
        for offset in range(_HEADER_BYTES, _HEADER_BYTES + NUM_BUCKETS // 4, 4)
    ]
    return F.when(
        checksum_diff.isNotNull(),
        F.least(reduce(add, header + body), F.lit(MAX_DISTANCE)),
    ).cast("int")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Rescale ``fingerprint_distance`` to a similarity between 0 (unrelated) and 1 (identical)."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def _bucket_distance(left: Column, right: Column) -> Column:
    """Sum the distances of 16 two-bit quartile codes, compared in parallel. Opposite quartiles incur a penalty."""
    diff_bits = left.bitwiseXOR(right)
    low = diff_bits.bitwiseAND(0x55555555)
    high = F.shiftright(diff_bits, 1).bitwiseAND(0x55555555)
    is_outer = F.bitwise_not(left.bitwiseXOR(F.shiftright(left, 1)))
    two_apart = high.bitwiseAND(F.bitwise_not(low))
    opposite = high.bitwiseAND(low).bitwiseAND(is_outer)
    return (
        F.bit_count(low)
        + 2 * F.bit_count(two_apart)
        + (_OPPOSITE_PENALTY - 1) * F.bit_count(opposite)
    )


def _compute_digests(texts: pa.Array) -> list[str]:
    data, offsets = get_bytes_and_offsets(texts)
    counts = _bucket_counts(data, offsets)
    quartiles = np.sort(counts)[
        :, NUM_BUCKETS // 4 - 1 : NUM_BUCKETS - 1 : NUM_BUCKETS // 4
    ]
    codes = sum(counts > quartiles[:, [i]] for i in range(3))
    fields = [
        [zlib.crc32(data[start:end]) & 0xFF for start, end in pairwise(offsets)],
        np.log1p(np.diff(offsets)) // np.log(_LENGTH_BASE),
        _RATIO_STEPS * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1),
        codes.reshape(len(texts), -1, 4) @ [64, 16, 4, 1],
    ]
    return [
        digest.tobytes().hex() for digest in np.column_stack(fields).astype(np.uint8)
    ]


def _bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count triplets (each byte with any two of the previous four) per bucket. Texts are left-padded with zeros."""
    n_texts = len(offsets) - 1
    padded = np.insert(data, np.repeat(offsets[:-1], _LOOK_BACK), 0)
    # The boundaries delimit alternating padding and text segments; counts for the padding are discarded.
    starts = offsets + _LOOK_BACK * np.arange(n_texts + 1)
    boundaries = np.column_stack([starts, starts + _LOOK_BACK]).ravel()[:-1]
    counts = np.zeros(2 * n_texts * NUM_BUCKETS, np.int64)
    for start in range(_LOOK_BACK, len(padded), _BLOCK_BYTES):
        end = min(start + _BLOCK_BYTES, len(padded))
        block = padded[start - _LOOK_BACK : end].astype(np.uint32)
        base_idx = np.repeat(
            np.arange(0, len(counts), NUM_BUCKETS, dtype=np.uint32),
            np.diff(boundaries.clip(start, end)),
        )
        high_bytes = block[_LOOK_BACK:] << 16
        mid_bytes = block << 8
        for (near, far), multiplier in zip(_TRIPLETS, _MULTIPLIERS, strict=True):
            triplet = (
                high_bytes
                | mid_bytes[_LOOK_BACK - near : -near]
                | block[_LOOK_BACK - far : -far]
            )
            block_counts = np.bincount(
                base_idx + (triplet * multiplier >> _BUCKET_SHIFT)
            )
            counts[base_idx[0] : len(block_counts)] += block_counts[base_idx[0] :]
    return counts.reshape(n_texts, 2, NUM_BUCKETS)[:, 1]
