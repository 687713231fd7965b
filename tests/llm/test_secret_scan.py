"""Test the CRF against brute-force enumeration and the secret scanner against regexes. All credentials are fake."""

import re
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gameshelf.llm import queries
from gameshelf.llm.crf import LinearChainCRF
from gameshelf.llm.secret_examples import Example, generate_synthetic_examples
from gameshelf.llm.secret_scan import (
    TAGGED_KIND,
    SecretTagger,
    default_tagger,
    find_secret_spans,
)
from tests import brute_force
from tests.compare import assert_rows
from tests.llm import made_up

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def tagged(text, path=None, tagger=None):
    return [
        text[start:end]
        for _, start, end in (tagger or default_tagger()).spans(
            pa.array([text]), [path]
        )
    ]


def score_all_paths(crf, features):
    """Return the score of every possible label path for one sequence."""
    scores = crf.scores(features)
    return {
        labels: sum(scores[position, label] for position, label in enumerate(labels))
        + sum(crf.transitions[transition] for transition in pairwise([0, *labels, 0]))
        for labels in product(range(3), repeat=len(scores))
    }


@pytest.mark.parametrize("lead_of_outside", [0, 2, 5])
def test_viterbi_finds_highest_scoring_path(lead_of_outside):
    rng = np.random.default_rng(lead_of_outside)
    offsets = np.array([0, 1, 1, 6, 9, 14])
    for _ in range(20):
        crf = LinearChainCRF(
            2 * rng.normal(size=(30, 3)) + [lead_of_outside, 0, 0],
            2 * rng.normal(size=(3, 3)),
        )
        features = rng.integers(30, size=(2, 14))
        path_scores = [
            score_all_paths(crf, features[:, start:end])
            for start, end in pairwise(offsets)
        ]
        expected = [
            label for scores in path_scores for label in max(scores, key=scores.get)
        ]
        assert crf.decode(features, offsets).tolist() == expected


def test_training_maximises_penalised_likelihood():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 3, 3, 4, 8, 12])
    features = rng.integers(4, size=(2, 12))
    labels = rng.integers(3, size=12)

    def loss(crf):
        total = ((crf.weights**2).sum() + (crf.transitions**2).sum()) / 2
        for start, end in pairwise(offsets):
            path_scores = score_all_paths(crf, features[:, start:end])
            total += (
                np.logaddexp.reduce(list(path_scores.values()))
                - path_scores[tuple(labels[start:end])]
            )
        return total

    fitted = LinearChainCRF.fit(features, labels, offsets, (4, 3), penalty=1)
    for noise in 0.1 * rng.normal(size=(20, 7, 3)):
        assert loss(fitted) < loss(
            LinearChainCRF(fitted.weights + noise[:4], fitted.transitions + noise[4:])
        )


def test_tagger_finds_exact_spans_in_held_out_examples():
    examples = list(generate_synthetic_examples(1_000, seed=1))
    texts = pa.array([example.text for example in examples])
    paths = [example.path for example in examples]
    predicted = set(default_tagger().spans(texts, paths))
    expected = {
        (row_index, *span)
        for row_index, example in enumerate(examples)
        for span in example.spans
    }
    assert len(predicted & expected) >= 0.97 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    ("text", "secrets"),
    [
        (
            "é𝔸 curl -H 'Authorization: Bearer Zq81LmXv02PkTr77Ab' done",
            ["Zq81LmXv02PkTr77Ab"],
        ),
        ("mysql://admin:Fr0gp0nd77@db.example.org/shop", ["Fr0gp0nd77"]),
        ('SMTP_PASSWORD="T0ad5!n3wt9"\nPORT=25', ["T0ad5!n3wt9"]),
        (
            "It was fixed in commit 3f2a9c1e8b7d6a5f4e3d2c1b0a9f8e7d6c5b4a39 last week.",
            [],
        ),
        ("The secret is patience, and the key is practice.", []),
        ("token = ${TOKEN}", []),
        (
            "arrows = ['\\u21d2', '\\xbb']\nstamp = '%04d-%02d' % pondClock.getDate()",
            [],
        ),
    ],
)
def test_tagger_uses_context_to_distinguish_secrets_from_non_secrets(text, secrets):
    assert tagged(text) == secrets


def test_false_positive_rate_is_low_on_real_source_code():
    files = sorted(Path(F.__file__).parent.parent.glob("*.py"))
    texts = [file.read_text(encoding="utf-8") for file in files]
    false_positives = list(
        default_tagger().spans(pa.array(texts), [file.name for file in files])
    )
    assert len(false_positives) < sum(text.count("\n") for text in texts) / 2_000


def test_tagger_uses_file_type_as_feature():
    examples = [
        Example("id = 9f8e7d6c5b", ((5, 15),), "prod.env"),
        Example("id = 9f8e7d6c5b", (), "deps.lock"),
    ] * 20
    tagger = SecretTagger.fit(examples)
    assert [
        tagged("id = 1a2b3c4d5e", path, tagger) for path in ("a.env", "b.lock")
    ] == [["1a2b3c4d5e"], []]


def test_rule_based_spans_match_reference_regexes_on_edge_cases(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
    ]
    fragments += ["xy", "𝔸", "\n", *"==::\"' "]
    rng = Random(1)
    texts = [
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2_000)),
        *made_up.EDGE_CASE_TEXTS,
    ]
    texts += [made_up.generate_prose(50_000, 1) + " secret: a1b2c3d4"] * 2
    docs = made_up.documents(
        spark, texts, [None] * len(texts), made_up.CONFLICTING_COLUMN_NAMES
    )
    rows = docs.withColumn(
        "spans", find_secret_spans("text", F.lit("notes.txt"))
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [
            tuple(span) for span in row.spans if span.kind != TAGGED_KIND
        ] == reference_spans(row.text)
    assert made_up.evaluate_per_text(spark, [None], find_secret_spans("text")) == [[]]
    assert made_up.evaluate_per_text(spark, [], find_secret_spans("text")) == []


def test_secret_spans_query_does_not_flag_clean_sample_documents(spark, sample_dir):
    expected = []
    for doc in brute_force.table(sample_dir, "documents"):
        spans = reference_spans(doc["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (
                doc["doc_id"],
                *counts,
                sha256(serialised_spans.encode()).hexdigest(),
                bool(spans),
            )
        )
    report = queries.secret_spans(spark, sample_dir)
    assert_rows(
        report.withColumn("spans", F.contains("spans", F.lit(TAGGED_KIND))), expected
    )
