"""Test the licence classifier on held-out and hand-written paragraphs."""

import numpy as np
import pyarrow as pa
import pytest

from gameshelf.llm import queries
from gameshelf.llm.licence_scan import (
    NO_LICENCE,
    UNKNOWN,
    default_model,
    detect_licences,
    generate_training_paragraphs,
)
from gameshelf.llm.licence_templates import TEMPLATES
from tests import brute_force
from tests.llm import made_up


def findings(text):
    (detections,) = default_model().findings(pa.array([text]))
    return [
        (position, family, confirmed)
        for position, family, _, _, confirmed in detections
    ]


def test_classifier_is_accurate_and_calibrated_on_held_out_paragraphs():
    texts, labels = zip(
        *generate_training_paragraphs(
            TEMPLATES, ["Frog Pond", "Marsh Research"], 60, seed=9
        ),
        strict=True,
    )
    predictions = [
        detections[0][1:3] if detections else (NO_LICENCE, 1.0)
        for detections in default_model().findings(pa.array(texts))
    ]
    families, probabilities = map(np.array, zip(*predictions, strict=True))
    assert (families == labels).mean() > 0.95
    for target_families in ([UNKNOWN], list(TEMPLATES)):
        mask = np.isin(families, target_families)
        mean_confidence = probabilities[mask].mean()
        accuracy = (families == labels)[mask].mean()
        assert mean_confidence == pytest.approx(accuracy, abs=0.07)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "A first line.\nThe toolkit is offered under the MIT licence.",
            [(1, "mit", True)],
        ),
        (
            "# Covered by the GNU Lesser\n# General Public License; see COPYING.",
            [(0, "lgpl", True)],
        ),
        (
            "Photos: CC BY-SA 4.0.\r\nAlle Rechte vorbehalten.",
            [(0, "cc-by-sa", True), (1, "proprietary", True)],
        ),
        ("Released under the Frog Pond License, Version 7.", [(0, UNKNOWN, False)]),
        ("Er kam mit dem Rad, because his driving license was lost.", []),
    ],
)
def test_classifies_hand_written_notices(text, expected):
    assert findings(text) == expected


def test_prediction_is_unconfirmed_without_template_match():
    truncated_notice = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    assert findings(truncated_notice) == [(0, "bsd", False)]


def test_handles_edge_cases_and_notice_at_end_of_long_text(spark):
    long_text = "Some words.\n" * 30_000 + "All rights reserved."
    texts = [long_text, long_text, *made_up.EDGE_CASE_TEXTS]
    docs = made_up.documents(
        spark, texts, [None] * len(texts), made_up.CONFLICTING_COLUMN_NAMES
    )
    rows = docs.withColumn("found", detect_licences("text")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [detection[:2] for detection in row.found] == [
            (30_000, "proprietary")
        ] * (row.text == long_text)
    assert (
        findings("")
        == made_up.evaluate_per_text(spark, [], detect_licences("text"))
        == []
    )


def test_document_licences_query_agrees_with_keyword_search(spark, sample_dir):
    keyword_by_family = {
        "apache": "Apache",
        "cc-by-nc": "BY-NC",
        "gpl": "GNU",
        "mit": "MIT License",
        "proprietary": "rights",
    }
    expected = [
        (
            doc["doc_id"],
            ",".join(
                family
                for family, keyword in keyword_by_family.items()
                if keyword in doc["text"]
            ),
        )
        for doc in brute_force.table(sample_dir, "documents")
    ]
    actual = set(
        map(
            tuple,
            queries.document_licences(spark, sample_dir)
            .select("doc_id", "families")
            .collect(),
        )
    )
    assert len(actual) == len(expected) and len(actual - set(expected)) <= 0.002 * len(
        expected
    )
