"""Test similarity digests against a byte-by-byte reference implementation, and their sensitivity to edits."""

import math
import zlib
from itertools import combinations
from random import Random

import numpy as np
from pyspark.sql import functions as F

from gameshelf.llm.arrays import mix64
from gameshelf.llm.fingerprints import (
    MAX_DISTANCE,
    fingerprint_distance,
    fingerprint,
    fingerprint_similarity,
)
from tests.compare import assert_rows
from tests.llm import made_up


def reference_digest(text):
    data = (text or "").encode()
    bucket_counts = [0] * 128
    padded = bytes(4) + data
    for (near_lag, far_lag), multiplier in zip(
        combinations(range(1, 5), 2), mix64(np.arange(1, 7)).tolist(), strict=True
    ):
        for i in range(4, len(padded)):
            triplet = padded[i] << 16 | padded[i - near_lag] << 8 | padded[i - far_lag]
            bucket_counts[triplet * (multiplier | 1) % 2**32 >> 25] += 1
    q1, q2, q3 = sorted(bucket_counts)[31:96:32]
    ratios = [15 * quartile // max(q3, 1) for quartile in (q1, q2)]
    header = [zlib.crc32(data) % 256, int(math.log(len(data) + 1, 1.3)), *ratios]
    codes = "".join(
        str((count > q1) + (count > q2) + (count > q3)) for count in bucket_counts
    )
    return f"{bytes(header).hex()}{int(codes, 4):064x}"


def reference_difference(left, right):
    left, right = bytes.fromhex(left), bytes.fromhex(right)
    header_diffs = [abs(a - b) for a, b in zip(left[1:4], right[1:4], strict=True)]
    body_diffs = [
        abs((a >> shift & 3) - (b >> shift & 3))
        for a, b in zip(left[4:], right[4:], strict=True)
        for shift in (0, 2, 4, 6)
    ]
    distance = (
        (left[0] != right[0])
        + sum(12 * (diff - 1) if diff > 1 else diff for diff in header_diffs)
        + sum(body_diffs)
        + 3 * body_diffs.count(3)
    )
    return min(distance, MAX_DISTANCE)


def test_digests_match_reference_on_edge_cases(spark):
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        *(made_up.generate_prose(size, 1) for size in (1, 2, 40, 40, 700, 9_000)),
    ]
    docs = made_up.documents(
        spark, texts, [None] * len(texts), made_up.CONFLICTING_COLUMN_NAMES
    )
    assert_rows(
        docs.select("text", fingerprint("text")),
        [(text, reference_digest(text)) for text in texts],
    )
    assert made_up.evaluate_per_text(spark, [], fingerprint("text")) == []


def test_distances_match_reference(spark):
    rng = Random(1)
    digests = [
        reference_digest(
            made_up.generate_prose(rng.choice([0, 3, 50, 60, 80, 400]), seed)
        )
        for seed in range(14)
    ]
    pairs = [
        (left, right, reference_difference(left, right))
        for left in digests
        for right in digests
    ]
    df = spark.createDataFrame(
        [*pairs, (None, digests[0], None)], "a string, b string, expected int"
    ).coalesce(1)
    assert len({expected for *_, expected in pairs}) > 20
    assert_rows(df.select("a", "b", fingerprint_distance("a", "b")), df)


def test_similarity_decreases_with_more_edits(spark):
    original = made_up.generate_prose(600, 1)
    texts = [
        made_up.apply_random_edits(original, num_edits, 1)
        for num_edits in (0, 6, 100, 600)
    ]
    scores = made_up.evaluate_per_text(
        spark,
        texts,
        fingerprint_similarity(fingerprint("text"), F.lit(reference_digest(original))),
    )
    assert 1 == scores[0] > scores[1] > 0.9 > scores[2] > scores[3] >= 0
