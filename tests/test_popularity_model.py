"""Test the popularity regression against exact solutions computed locally."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from gameshelf.ml.genre_features import model_rows
from gameshelf.ml.popularity import Hyperparameters, TrainingSet
from gameshelf.ml.splits import held_out
from gameshelf.plans import features, models
from gameshelf.plans.shared_sql import (
    COLUMNS,
    CSV_RECORDS,
    parse_decimal,
    popular,
    tokens,
)
from tests import brute_force, made_up
from tests.compare import LARGE_DATA_CONF, assert_rows, rows_of, settings

CSV_MODEL_ROWS = f"""
SELECT * FROM (SELECT appid, name, unnest({tokens("lower(genres)")}), {parse_decimal("price")}, {parse_decimal("achievements")},
                      {popular(parse_decimal("positive_ratings"), parse_decimal("negative_ratings"))}::INT
               FROM (SELECT {COLUMNS} FROM ({CSV_RECORDS})) WHERE COLUMNS(*) IS NOT NULL)
WHERE COLUMNS(*) IS NOT NULL"""


def assert_about_20_percent(flags):
    assert abs(np.mean(flags) - 0.2) <= 2 / math.sqrt(len(flags))


def assert_score_matches(row, expected):
    assert row["scored"] == (expected is not None)
    assert row["probability"] == (
        None if expected is None else pytest.approx(expected, abs=0.001)
    )
    assert row["prediction"] == (None if expected is None else row["probability"] > 0.5)


def test_weights_predictions_accuracy_and_calibration_are_consistent(spark, small_dir):
    weights = {
        row.feature: row
        for row in models.fit_logistic_regression(spark, small_dir).collect()
    }
    predictions = models.predict_popularity(spark, small_dir).collect()
    metrics = models.evaluate_accuracy(spark, small_dir).first()

    for row in predictions:
        values = {
            "price": row.price,
            "achievements": row.achievements,
            f"genre={row.genre}": 1,
        }
        terms = (
            values[name] * weights[name].weight / weights[name].deviation
            for name in values.keys() & weights
        )
        assert row.probability == pytest.approx(
            brute_force.sigmoid(weights["intercept"].weight + sum(terms))
        )
    assert metrics.test_rows == len(predictions)
    assert metrics.accuracy == pytest.approx(
        np.mean([row.prediction == row.label for row in predictions])
    )

    bins = defaultdict(list)
    for row in predictions:
        bins[int(row.probability * 10) * 10].append((row.probability, row.label))
    expected = [
        (bin_start, len(rows), *np.mean(rows, axis=0))
        for bin_start, rows in bins.items()
    ]
    assert_rows(models.popularity_calibration(spark, small_dir), expected)


def test_constant_features_get_no_weight(spark):
    games = [
        made_up.game(price=0.1, achievements=i % 2, positive_ratings=500 * (i % 2))
        for i in range(30)
    ]
    model = TrainingSet.of(model_rows(made_up.make_df(spark, games))).fit(
        Hyperparameters(penalty=0.01)
    )
    weights = {
        row.feature: (row.deviation, row.weight) for row in model.weights.collect()
    }
    assert weights["price"] == (0, 0)
    assert weights["genre=puzzle"] == (0, None)
    assert weights["achievements"][1] > 1


def test_training_on_empty_input_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="no usable rows"):
        models.score_new_releases(spark, empty_dir)


def test_splits_hold_out_20_percent_overall_and_per_genre(spark, sample_dir):
    split_df = features.train_test_split(spark, sample_dir)
    assert_rows(
        split_df.select(split_df.columns[:4]),
        features.explode_genres(spark, sample_dir).select(split_df.columns[:4]),
    )
    groups = defaultdict(list)
    for row in split_df.collect():
        groups[row.genre].append(row)
        groups[None].append(row)
    for rows in groups.values():
        game_assignments = {(row.appid, row.test_by_game) for row in rows}
        assert len(game_assignments) == len({row.appid for row in rows})
        assert_about_20_percent([is_test for _, is_test in game_assignments])
        assert_about_20_percent([row.test_by_row for row in rows])


def test_split_depends_only_on_seed(spark):
    def get_holdout_ids(df, seed):
        return {row.id for row in df.filter(held_out("id", seed=seed)).collect()}

    ids_df = spark.range(2_000)
    first_holdout = get_holdout_ids(ids_df, 1)
    second_holdout = get_holdout_ids(ids_df, 2)
    assert first_holdout == get_holdout_ids(
        ids_df.repartition(5).orderBy(F.desc("id")), 1
    )
    assert_about_20_percent([row_id in second_holdout for row_id in first_holdout])
