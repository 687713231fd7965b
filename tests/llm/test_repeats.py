"""Test repeated substring removal against a Python reference that counts every window."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from gameshelf.llm import queries, suffix_sort
from gameshelf.llm.repeats import remove_repeats
from tests import brute_force, compare
from tests.llm import made_up


def reference_remove_repeats(texts, window):
    """Yield the removed spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removed_mask[i : i + window] = True
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(text)), removed_mask.__getitem__
            )
            if is_removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def assert_matches_reference(result, texts, window):
    expected = dict(zip(texts, reference_remove_repeats(texts, window), strict=True))
    rows = result.collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        assert (
            [tuple(span) for span in row.removed_spans],
            row.kept_bytes,
        ) == expected[row.text]


@settings(deadline=None)
@given(
    strategies.lists(strategies.sampled_from(b"\x00\x00ab\xff"), max_size=80),
    strategies.integers(1, 13),
)
def test_radix_sort_ties_match_duplicate_windows(data, depth):
    windows = [bytes(data[i : i + depth]) for i in range(len(data) - depth + 1)]
    starts = np.arange(len(windows))
    tied_indices = suffix_sort.find_tied_suffixes(
        np.array(data, np.uint8), starts, np.zeros_like(starts), depth
    )
    assert [windows[i] for i in tied_indices] == sorted(
        window for window in windows if windows.count(window) > 1
    )


def test_anchor_runs_group_adjacent_windows():
    text = made_up.generate_prose(20_000, 1).encode()
    runs = suffix_sort.anchor_runs(pa.array([text]), 200, 50).to_pylist()[0]
    assert sum(run["windows"] for run in runs) == len(text) - 199
    assert len(runs) < len(text) / 50


def test_matches_reference_on_edge_cases_and_threshold_length_passages(spark):
    at_threshold = made_up.generate_prose(80, 1).replace("é", "e")[:200]
    below_threshold = made_up.generate_prose(80, 2).replace("é", "e")[:199]
    duplicate_text = made_up.generate_prose(70, 3)
    repeated_passage = made_up.generate_prose(60, 4)
    halves = [made_up.generate_prose(50, 5), made_up.generate_prose(50, 6)]
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        duplicate_text,
        duplicate_text,
        f"({duplicate_text[20:300]})",
        "tiny",
    ]
    texts += [
        "tiny",
        f"{repeated_passage} and {repeated_passage}",
        halves[0][-150:],
        halves[1][:150],
        "".join(halves),
        *made_up.EDGE_CASE_TEXTS,
    ]
    docs = made_up.documents(
        spark,
        texts,
        [None, *[7] * (len(texts) - 1)],
        (*made_up.CONFLICTING_COLUMN_NAMES, "kept_bytes"),
    )
    result = remove_repeats(docs)
    assert result.columns == [*docs.columns, "removed_spans"]
    assert_matches_reference(result, texts, 200)


def test_splitting_skewed_buckets_preserves_result(spark):
    rng = Random(2)
    repeated_line = "the same old line"
    texts = [
        "".join(
            rng.choices(
                ["a", "b", "é", repeated_line], [9, 9, 3, 1], k=rng.randrange(90)
            )
        )
        for _ in range(150)
    ]
    texts += texts[:1] * 70
    with compare.settings(spark, compare.LARGE_DATA_CONF):
        assert_matches_reference(
            remove_repeats(made_up.documents(spark, texts), 20, bucket_bytes=150),
            texts,
            20,
        )


def test_handles_empty_input_and_rejects_zero_window(spark):
    assert remove_repeats(made_up.documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="positive"):
        remove_repeats(made_up.documents(spark, []), window=0)


def test_repeated_passages_query_matches_reference(spark, small_dir):
    docs = brute_force.table(small_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs,
            reference_remove_repeats([doc["text"] for doc in docs], 200),
            strict=True,
        )
    ]
    compare.assert_rows(queries.repeated_passages(spark, small_dir), expected)
