"""Test the label model against known labeller accuracies, and the quality classifier against held-out labels."""

import numpy as np
import pytest

from gameshelf.llm import quality, queries, tables
from gameshelf.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel
from tests import brute_force
from tests.compare import assert_rows
from tests.llm import made_up


def test_label_model_recovers_labeller_accuracies_from_votes():
    rng = np.random.default_rng(1)
    true_accuracies = np.array(
        [[0.95, 0.97], [0.7, 0.9], [0.4, 0.99], [0.6, 0.6], [0.55, 0.5]]
    )
    is_good = rng.random(60_000) < 0.7
    is_correct = rng.random((60_000, 5)) < true_accuracies.T[is_good.astype(int)]
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good[:, None], GOOD, BAD),
    )

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.03)
    assert model.shares == pytest.approx([0.3, 0.7], abs=0.02)
    model_predictions = model.posterior(votes)[:, 1] > 0.5
    majority_predictions = votes.sum(axis=1) >= 0
    assert (model_predictions == is_good).mean() > (
        majority_predictions == is_good
    ).mean() + 0.03


def test_filter_drops_only_low_quality_abusive_and_blank_texts(spark):
    # The low-quality and abusive texts are synthetic test data.
    corruptions = [
        str.upper,
        lambda word: f"{word}$$$",
        lambda word: f"{word} |",
        lambda word: " ".join([word] * 9),
    ]
    bad_texts = [
        " ".join(map(corrupt, made_up.words(40, seed)))
        for corrupt in corruptions
        for seed in range(10)
    ]
    bad_texts += [
        f"{made_up.generate_prose(60, seed)} You stupid, pathetic idiot."
        for seed in range(10)
    ]
    bad_texts += [None, "", " \n", "la " * 20_000]
    good_texts = [
        made_up.generate_prose(10 + 3 * seed, seed) for seed in range(100)
    ] + [made_up.generate_prose(40_000, 1), "Yes."]
    good_texts += good_texts[:3]
    docs = made_up.documents(
        spark,
        bad_texts + good_texts,
        [None] * len(bad_texts + good_texts),
        made_up.CONFLICTING_COLUMN_NAMES,
    )
    filtered_df = quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, training_docs=120)
    )
    assert_rows(
        filtered_df,
        [(None, text, *made_up.CONFLICTING_COLUMN_NAMES) for text in good_texts],
    )


def test_model_learns_defect_too_rare_for_uniform_sampling(spark):
    good_texts = [made_up.generate_prose(30, seed) for seed in range(3_000)]
    docs = made_up.documents(spark, [*good_texts, "BUY!!! NOW$$$ " * 30])
    filtered_df = quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, training_docs=100)
    )
    assert_rows(filtered_df.select("text"), [(text,) for text in good_texts])


@pytest.mark.parametrize("count", [0, 1, 30])
def test_filter_keeps_all_rows_of_clean_corpus(spark, count):
    docs = made_up.documents(
        spark, [made_up.generate_prose(50, seed) for seed in range(count)]
    )
    assert (
        quality.filter_by_quality(docs, quality.fit_quality_model(docs)).count()
        == count
    )


def test_mines_non_english_abusive_words_from_labels(spark, tmp_path):
    # The abusive word is made up for this test.
    docs = made_up.documents(
        spark,
        [
            made_up.generate_prose(30, seed) + " Grümpf!" * (seed < 8)
            for seed in range(100)
        ],
    )
    labels = docs.selectExpr(
        "nullif(doc_id, 50) AS doc_id",
        "if(doc_id = 60, null, int(doc_id < 8)) AS toxic",
    )
    default_words = set(quality.Heuristics().abusive_words)
    assert set(
        quality.mine_abusive_words(docs, labels).abusive_words
    ) == default_words | {"grümpf"}
    assert (
        set(
            quality.mine_abusive_words(
                docs, tables.labels(spark, str(tmp_path))
            ).abusive_words
        )
        == default_words
    )


def test_abusive_word_mining_counts_near_duplicates_once(spark):
    # The abusive word is made up for this test. One toxic text and one benign quotation each have many near duplicates.
    toxic_texts = [f"{made_up.generate_prose(30, seed)} Grümpf!" for seed in range(8)]
    toxic_duplicates = [
        made_up.apply_random_edits(made_up.generate_prose(300, "rant"), 2, seed)
        + " Grümpf!"
        for seed in range(150)
    ]
    benign_texts = [made_up.generate_prose(30, seed) for seed in range(100, 500)]
    benign_duplicates = [
        made_up.apply_random_edits(made_up.generate_prose(300, "essay"), 2, seed)
        + ' "Grümpf"'
        for seed in range(150)
    ]
    docs = made_up.documents(
        spark,
        toxic_texts
        + toxic_duplicates
        + benign_texts
        + benign_duplicates
        + made_up.EDGE_CASE_TEXTS,
    )
    labels = docs.selectExpr(
        "doc_id", f"int(doc_id < {len(toxic_texts + toxic_duplicates)}) AS toxic"
    )
    default_words = set(quality.Heuristics().abusive_words)
    assert set(
        quality.mine_abusive_words(docs, labels).abusive_words
    ) - default_words == {"grümpf"}


def test_document_quality_query_agrees_with_sample_labels(spark, sample_dir):
    predictions = {
        row.doc_id: row for row in queries.document_quality(spark, sample_dir).collect()
    }
    labels = brute_force.table(sample_dir, "labels")
    assert len(predictions) == len(brute_force.table(sample_dir, "documents"))
    assert (
        np.mean(
            [
                (predictions[label["doc_id"]].quality >= 0.5) == label["quality"]
                for label in labels
            ]
        )
        >= 0.98
    )
    assert (
        np.mean(
            [
                predictions[label["doc_id"]].keep
                for label in labels
                if label["quality"] and not label["toxic"]
            ]
        )
        >= 0.99
    )
    assert (
        np.mean(
            [predictions[label["doc_id"]].keep for label in labels if label["toxic"]]
        )
        <= 0.5
    )
