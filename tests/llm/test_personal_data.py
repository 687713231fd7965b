"""Test PII detection and redaction against a Python regex reference. All names and numbers are synthetic."""

import re
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from gameshelf.llm import queries
from gameshelf.llm.personal_data import find_pii_spans, redact
from tests import brute_force
from tests.compare import assert_rows
from tests.llm import made_up


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 14 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_random_texts():
    fragments = [
        "ann@example.com",
        "a@b",
        "10.0.0.1",
        "256.1.1.1",
        "0000000000001.2.3.4",
        "4111 1111 1111 1111",
        "7",
    ]
    fragments += [
        "4111111111111112",
        "+1 (555) 010-9999",
        "+49 30",
        "𝔸",
        "é",
        "\ufeff",
        "\n",
        *" ..-_@+",
        " ",
        "٣",
    ]
    rng = Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1_000)]


def test_spans_and_redactions_match_regex_reference(spark):
    texts = generate_random_texts()
    result_struct = F.struct(
        find_pii_spans("text").alias("spans"), redact("text").alias("text")
    )
    results = made_up.evaluate_per_text(spark, texts, result_struct)
    for text, result in zip(texts, results, strict=True):
        spans = [(span["kind"], span["start"], span["end"]) for span in result["spans"]]
        assert [
            span for span in spans if span[0] in REFERENCE_RULES
        ] == reference_spans(text)
        expected, cursor = "", 0
        for kind, start, end in spans:
            expected += (
                f"{text[cursor:start]}<{kind.upper()}>" if start >= cursor else ""
            )
            cursor = max(cursor, end)
        assert result["text"] == expected + text[cursor:]


def test_redaction_depends_on_checksums_and_context(spark):
    expected_redactions = {
        "pay DE89 3704 0044 0532 0130 00 now": "pay <IBAN> now",
        "to GB82WEST12345698765432.": "to <IBAN>.",
        "my SSN is 123-45-6789": "my SSN is <SSN>",
        "Call 555-010-9999 today": "Call <TELEPHONE> today",
        "(555) 010-9999": "<TELEPHONE>",
        "4111 1111 1111 1111 12 2030": "<BANKCARD> 12 2030",
        "+1 (555) 010-9999 4111111111111111": "<TELEPHONE> <BANKCARD>",
        "host 10.2.0.1": "host <IP>",
    }
    unchanged = [
        "GB83WEST12345698765432",
        "lot 123-45-6789",
        "SSN 000-45-6789",
        "recall 555-010-9999",
    ]
    unchanged += ["version 10.2.0.1", *made_up.EDGE_CASE_TEXTS]
    assert made_up.evaluate_per_text(
        spark, [*expected_redactions, *unchanged], redact("text")
    ) == [*expected_redactions.values(), *unchanged]


def test_scores_depend_on_context_and_long_texts_are_fully_scanned(spark):
    card = "4111111111111111"
    texts = [
        f"Visa {card}",
        card,
        f"{card} (order)",
        f"visa {'.' * 40} {card}",
        "é 10.0.0.1 " * 5_000,
        None,
    ]
    *card_spans, long_text_spans, null_text_spans = made_up.evaluate_per_text(
        spark, texts, find_pii_spans("text")
    )
    assert [[span["score"] for span in spans] for spans in card_spans] == [
        [1.0],
        [0.8],
        [0.5],
        [0.8],
    ]
    assert [span["start"] for span in long_text_spans] == list(
        range(2, 55_000, 11)
    ) and null_text_spans == []


def test_handles_extra_columns_duplicate_rows_and_empty_input(spark):
    docs = made_up.documents(
        spark, ["a@b.c"] * 2, [None, None], made_up.CONFLICTING_COLUMN_NAMES
    )
    assert_rows(
        docs.withColumn("text", redact("text")),
        [(None, "<EMAIL>", *made_up.CONFLICTING_COLUMN_NAMES)] * 2,
    )
    assert made_up.evaluate_per_text(spark, [], find_pii_spans("text")) == []


def test_personal_data_spans_query_matches_reference_without_python_udfs_or_shuffle(
    spark, small_dir, capsys
):
    expected = []
    for doc in brute_force.table(small_dir, "documents"):
        spans = reference_spans(doc["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (doc["doc_id"], *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    report = queries.personal_data_spans(spark, small_dir)
    assert_rows(report.drop("spans"), expected)
    report.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
