"""End-to-end corpus pipeline tests on a few documents, each targeting one stage. All PII is synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

import corpus_pipeline
from gameshelf.llm.tokenizing import Encoder
from tests.llm import made_up


def write_corpus(corpus_dir, rows, benchmark_items):
    ids = [doc_id for doc_id, _ in rows]
    texts = [text for _, text in rows]
    docs = made_up.table(
        texts, ids, extras=("source", *made_up.CONFLICTING_COLUMN_NAMES)
    )
    docs = docs.append_column("lang", pa.nulls(len(rows), pa.string()))
    docs = docs.append_column("n_chars", pc.utf8_length(docs["text"]).cast("int64"))
    pq.write_table(docs, corpus_dir / "documents.parquet")
    pq.write_table(
        made_up.table(benchmark_items, key="item_id"), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage_and_preserves_schema(
    spark, tmp_path, monkeypatch
):
    benchmark_item = made_up.generate_prose(30, "item")
    letter = made_up.generate_prose(80, "letter")
    clean_rows = [
        (seed, made_up.generate_prose(100 + seed, seed)) for seed in range(30)
    ] + [(None, made_up.generate_prose(5_000, "long"))]
    rejected_rows = [
        (40, "BUY!!! NOW$$$ " * 30),
        (41, None),
        (42, ""),
        clean_rows[0],
        (43, made_up.apply_random_edits(clean_rows[1][1], 1, 1)),
    ]
    rejected_rows.append((44, f"{made_up.generate_prose(50, 'leak')} {benchmark_item}"))
    corpus_dir = write_corpus(
        tmp_path,
        [*rejected_rows, *clean_rows, (45, f"{letter} Write to ann@example.com soon.")],
        [benchmark_item, None],
    )

    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, corpus_dir: stage_inputs.append(
            docs.toArrow()
        ) or stage(spark, docs, corpus_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    tokens_by_doc = {}
    for piece in sorted(
        corpus_pipeline.run(spark, corpus_dir).collect(), key=lambda piece: piece.start
    ):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )

    decode = Encoder.from_file().tokenizer.decode
    decoded_texts = {
        doc_id: decode(tokens[:-1]) for doc_id, tokens in tokens_by_doc.items()
    }
    assert decoded_texts == dict(clean_rows) | {45: f"{letter} Write to <EMAIL> soon."}
    assert [len(docs) for docs in stage_inputs] == [38, 35, 33, 32, 32]
    assert all(docs.schema == stage_inputs[0].schema for docs in stage_inputs)
    assert (
        stage_inputs[-1]["n_chars"].to_pylist()
        == pc.utf8_length(stage_inputs[-1]["text"]).to_pylist()
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
