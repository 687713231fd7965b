"""Test that a text's result is independent of the other texts in its batch, including degenerate ones."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings, strategies

from gameshelf.llm.arrays import get_bytes_and_offsets, slices, hash_spans
from gameshelf.llm.licence_scan import default_model
from gameshelf.llm.near_duplicates import SimilarityConfig
from gameshelf.llm.quality import Heuristics
from gameshelf.llm.secret_scan import default_tagger

# The password is a dummy test value.
TEXT_FRAGMENTS = [
    "a",
    "the",
    "é𝔸",
    "idiot",
    "password",
    "Fr0gp0nd77",
    "MIT License",
    "All rights",
    "reserved",
]
TEXT_FRAGMENTS += [*"   \n\n.=:!\x00"]
TEXTS = strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS), max_size=12).map(
    "".join
)


def tagged(texts):
    spans = list(default_tagger().spans(texts, [None] * len(texts)))
    return [
        [span[1:] for span in spans if span[0] == row_index]
        for row_index in range(len(texts))
    ]


KERNELS = {
    "sketch": lambda texts: SimilarityConfig().sketch(texts).to_pylist(),
    "shingles": lambda texts: SimilarityConfig().shingles(texts).to_pylist(),
    "votes": Heuristics().votes,
    "features": Heuristics().features,
    "licences": lambda texts: default_model().findings(texts),
    "secrets": tagged,
}


@pytest.mark.parametrize("kernel", KERNELS.values(), ids=KERNELS)
@settings(deadline=None, derandomize=True)
@given(texts=strategies.lists(TEXTS, min_size=1, max_size=5))
@example(texts=["", " ", "\n", "a", ""])
@example(texts=["password=", "Fr0gp0nd77", "All rights", " reserved"])
def test_batch_results_match_single_row_results(kernel, texts):
    batch = pa.array(texts, pa.string())
    assert kernel(batch) == [kernel(batch[i : i + 1])[0] for i in range(len(texts))]


def test_span_hashes_are_sensitive_to_padding_order_and_length():
    spans = [b"a", b"\0a", b"a\0", b"\0", b"\0" * 2, b"\0" * 8, b"\0" * 9]
    spans += [b"a" * 8 + b"b" * 8, b"b" * 8 + b"a" * 8, b"a"]
    data, offsets = get_bytes_and_offsets(pa.array(spans))
    hashes = hash_spans(data, offsets[:-1], offsets[1:]).tolist()
    assert [hashes.index(span_hash) for span_hash in hashes] == [
        spans.index(span) for span in spans
    ]


def test_slices_cover_all_rows_and_exceed_size_limit_by_less_than_one_row():
    sizes = np.array([3, 3, 3, 50, 1, 1, 9, 9, 1])
    chunks = [sizes[rows] for rows in slices(sizes, 10)]
    assert np.concatenate(chunks).tolist() == sizes.tolist() and all(
        chunk[:-1].sum() < 10 for chunk in chunks
    )
