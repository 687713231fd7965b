"""Test weighted MinHash against exact Jaccard similarity, and near-duplicate classes against an all-pairs reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from gameshelf.llm import queries
from gameshelf.llm.dart_minhash import NO_DART, compute_signatures
from gameshelf.llm.near_duplicates import drop_near_duplicates, assign_duplicate_classes
from tests import brute_force
from tests.compare import LARGE_DATA_CONF, assert_rows, settings
from tests.llm import made_up


def shingles(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def cluster_brute_force(texts):
    """Return (index, lowest index in its duplicate class, class size) for each text."""
    shingle_counts, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = sum(
            min(shingle_counts[a][shingle], shingle_counts[b][shingle])
            for shingle in shingle_counts[a].keys() & shingle_counts[b].keys()
        )
        if overlap and 9 * overlap >= 4 * (
            shingle_counts[a].total() + shingle_counts[b].total()
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [(i, label, labels.count(label)) for i, label in enumerate(labels)]


def signed(weighted_sets, signature_size):
    elements = np.array(
        [element for weights in weighted_sets for element in weights], np.uint64
    )
    weights = np.array(
        [weight for weights in weighted_sets for weight in weights.values()], float
    )
    return compute_signatures(
        elements, weights, np.cumsum([0, *map(len, weighted_sets)]), signature_size
    )


@pytest.mark.parametrize(
    ("left", "right", "similarity"),
    [
        ({1: 1}, {2: 1}, 0),
        ({1: 0.25}, {1: 1}, 0.25),
        ({1: 8, 2: 1}, {1: 2, 2: 1, 3: 1}, 0.3),
        ({1: 2.5, 2: 0.5}, {1: 1.5, 2: 1.5}, 0.5),
        (dict.fromkeys(range(9_000), 1), dict.fromkeys(range(1_000, 10_000), 1), 0.8),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right, similarity):
    left_signature, right_signature = signed([left, right], 4_096)
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.03
    )


def test_signature_is_independent_of_other_sets_in_batch():
    empty_signature, batched_signature, _ = signed(
        [{}, {5: 2, 6: 1}, dict.fromkeys(range(500), 3)], 64
    )
    assert (empty_signature == NO_DART).all() and (batched_signature != NO_DART).all()
    assert (batched_signature == signed([{6: 1, 5: 2}], 64)[0]).all()


def test_classes_match_brute_force_with_skew_chains_and_shared_passages(spark):
    original = made_up.generate_prose(150, 1)
    passage = made_up.generate_prose(60, 2)
    chain_words = made_up.words(400, 3)
    texts = [
        made_up.apply_random_edits(original, 1 + seed % 5, seed) for seed in range(70)
    ]
    texts += [
        f"{passage} {' '.join(made_up.words(size % 25, size))}" for size in range(40)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        made_up.apply_random_edits(texts[4], 1, f"again {seed}") for seed in range(6)
    ] + texts[:1] * 60
    with settings(spark, LARGE_DATA_CONF):
        classes_df = assign_duplicate_classes(
            made_up.documents(spark, texts), block_bytes=8_000
        )
        assert_rows(classes_df.drop("text"), cluster_brute_force(texts))


def test_keeps_one_row_per_class_on_edge_cases(spark):
    at_threshold = made_up.words(44, 1)
    below_threshold = made_up.words(43, 2)
    text = made_up.generate_prose(90, 3)
    other_text = made_up.generate_prose(90, 4)
    expected_rows = [
        (1, text),
        (1, other_text),
        (None, "No id here"),
        (3, None),
        (6, "la " * 20_000),
        (7, "la " * 9_000),
    ]
    expected_rows += [
        (10, " ".join(at_threshold)),
        (12, " ".join(below_threshold)),
        (13, " ".join(below_threshold[:35])),
        (14, "x" * 60_000),
    ]
    duplicate_rows = [
        (1, text),
        (None, text),
        (2, text.upper().replace(" ", "\n")),
        (None, "No id here"),
        (4, ""),
        (5, " \n"),
    ]
    duplicate_rows += [
        (8, "la " * 19_000),
        (11, " ".join(at_threshold[:36])),
        (9, made_up.apply_random_edits(other_text, 1, 1)),
    ]
    ids, texts = zip(*duplicate_rows, *expected_rows, strict=True)
    docs = made_up.documents(
        spark, texts, ids, (*made_up.CONFLICTING_COLUMN_NAMES, "class_id")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(deduplicated_df, [(*row, *docs.columns[2:]) for row in expected_rows])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(made_up.documents(spark, [])).collect() == []


def test_near_duplicate_classes_query_matches_brute_force(spark, small_dir):
    docs = sorted(
        brute_force.table(small_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    classes = cluster_brute_force([doc["text"] for doc in docs])
    expected = [
        (docs[i]["doc_id"], docs[min_index]["doc_id"], size)
        for i, min_index, size in classes
    ]
    assert_rows(queries.near_duplicate_classes(spark, small_dir), expected)
