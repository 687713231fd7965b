"""Test that packed sequences round-trip to exactly the token IDs produced by the tokenizer."""

import os
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from gameshelf.llm import packing, queries
from gameshelf.llm.tokenizing import Encoder
from tests import brute_force, compare
from tests.llm import made_up

TEXT_FRAGMENTS = [
    *"ab'stZ1 \n\t\r.,!{@`é好𝔸\x85\xa0\u2003\u3000\x1c\x00",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder.from_file()


def get_token_ids(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    texts=strategies.lists(
        strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS), max_size=30).map(
            "".join
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        get_token_ids(encoder, text) for text in texts
    ]


def test_encoding_matches_tokenizer_for_characters_on_and_off_fast_path(encoder):
    texts = [
        f"a{char}a 1{char}1 .{char}. {char}{char} \n{char}"
        for char in map(chr, [*range(0x600), 0xFFFF])
    ]
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        get_token_ids(encoder, text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(encoder):
    fallback_encoder = Encoder.from_file(
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    assert encoder.merges and not fallback_encoder.merges
    (ids,) = fallback_encoder.encode(pa.array(["Two  Words"])).to_pylist()
    assert np.frombuffer(ids, "<u4").tolist() == get_token_ids(
        fallback_encoder, "Two  Words"
    )


def test_packing_round_trips_edge_case_documents(spark, encoder):
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        *(made_up.generate_prose(size, 1) for size in (5, 5, 300, 300)),
    ]
    docs = made_up.documents(
        spark,
        texts,
        [None, *[3] * (len(texts) - 1)],
        (*made_up.CONFLICTING_COLUMN_NAMES, "ids", "part"),
    )
    with compare.settings(spark, compare.LARGE_DATA_CONF):
        pieces = packing.pack_documents(docs, sequence_length=512, end_id=50_256)
        rows = sorted(packing.build_sequences(pieces, 512, pad_id=9).collect())

    assert [(row.sequence_id, len(row.ids)) for row in rows] == [
        (i, 512) for i in range(len(rows))
    ]
    unpacked = []
    for row in rows:
        for piece in row.boundaries:
            unpacked += [[]] * (piece.start == 0)
            assert len(unpacked[-1]) == piece.start
            unpacked[-1] += row.ids[piece.offset : piece.offset + piece.length]
    assert Counter(map(tuple, unpacked)) == Counter(
        (*get_token_ids(encoder, text), 50_256) for text in texts
    )
    padding = 512 * len(rows) - sum(map(len, unpacked))
    assert padding < 512 and rows[-1].ids[512 - padding :] == [9] * padding


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_documents(made_up.documents(spark, [])).collect() == []


def test_packed_pieces_query_fills_sequences_without_gaps(spark, small_dir, encoder):
    tokens_by_doc = {
        doc["doc_id"]: [*get_token_ids(encoder, doc["text"]), 1]
        for doc in brute_force.table(small_dir, "documents")
    }
    pieces = (
        queries.packed_pieces(spark, small_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    position = 0
    for doc_id, doc_pieces in groupby(pieces, lambda piece: piece.doc_id):
        tokens = tokens_by_doc.pop(doc_id)
        doc_start = position
        for piece in doc_pieces:
            assert (piece.sequence_id, piece.offset) == divmod(
                position, 2048
            ) and piece.offset + piece.length <= 2048
            assert (piece.start, piece.doc_tokens) == (
                position - doc_start,
                len(tokens),
            )
            assert piece.ids_crc32 == zlib.crc32(
                np.array(tokens[piece.start :][: piece.length], "<u4")
            )
            position += piece.length
        assert position - doc_start == len(tokens)
    assert not tokens_by_doc
