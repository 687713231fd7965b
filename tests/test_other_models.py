"""Test models with no prescribed algorithm on held-out games, against simple baselines and known synthetic effects."""

import math
import random

import numpy as np
import pytest

from gameshelf.functions.ratings import TIERS
from gameshelf.ml import additive, playtime, segments, tiers
from gameshelf.plans import models
from gameshelf.sources.tables import game_catalog
from tests import brute_force, made_up
from tests.compare import assert_rows


def column(rows, name):
    return np.array([row[name] for row in rows])


def multi_hot_encode(values_per_row):
    vocabulary = sorted(set().union(*values_per_row))
    return np.array(
        [[value in values for value in vocabulary] for values in values_per_row],
        dtype=float,
    )


def assert_one_value_per_key(pairs):
    pairs = set(pairs)
    assert len(pairs) == len({key for key, _ in pairs})


def test_popularity_log_loss_is_no_worse_than_linear_baseline(spark, sample_dir):
    rows = additive.predict_with_holdout(game_catalog(spark, sample_dir)).collect()
    is_test = column(rows, "is_test")
    labels = column(rows, "label")
    genres = [frozenset(brute_force.parse_genres(row)) for row in rows]
    features = np.column_stack(
        [multi_hot_encode(genres), column(rows, "price"), column(rows, "achievements")]
    )
    features = brute_force.standardise(features, ~is_test)
    intercept, weights = brute_force.fit_elastic_net(
        features[~is_test], labels[~is_test], 0.001, 0
    )

    linear_loss = brute_force.log_loss(
        labels[is_test], brute_force.sigmoid(intercept + features[is_test] @ weights)
    )
    assert (
        brute_force.log_loss(labels[is_test], column(rows, "probability")[is_test])
        <= linear_loss
    )
    assert_one_value_per_key(
        zip(map(tuple, features), column(rows, "probability"), strict=True)
    )


def test_explanations_recover_known_feature_effects(spark):
    rng = random.Random(3)

    def make_game(appid):
        price = rng.choice([0.0, 2.0, 10.0, 30.0, 60.0])
        genres = rng.choice(["Puzzle", "Racing", "Puzzle;Cozy"])
        log_odds = -1.5 + 3 * (price == 10) + 1.5 * ("Cozy" in genres)
        positive = 500 if rng.random() < brute_force.sigmoid(log_odds) else 5
        return made_up.game(
            appid=appid,
            price=price,
            genres=genres,
            achievements=appid % 50,
            positive_ratings=positive,
        )

    games = [
        *map(make_game, range(6_000)),
        made_up.game(appid=None, price=None, genres=None),
    ]
    *rows, null_row = additive.explain_popularity(
        made_up.make_df(spark, games)
    ).collect()

    by_price = {row.price: row.price_effect for row in rows}
    by_genres = {row.genres: row.genres_effect for row in rows}
    assert [
        by_price[10] - by_price[other] for other in (0, 2, 30, 60)
    ] == pytest.approx([3] * 4, abs=0.4)
    assert by_genres["Puzzle;Cozy"] - by_genres["Puzzle"] == pytest.approx(1.5, abs=0.3)
    assert np.abs(column(rows, "achievements_effect")).max() < 0.4
    assert [
        column(rows, effect).mean() for effect in additive.EFFECTS
    ] == pytest.approx([0, 0, 0], abs=1e-9)
    assert null_row.price_effect == 0


def test_popularity_model_learns_high_cardinality_genres(spark):
    def make_game(appid):
        label = appid % 2
        return made_up.game(
            appid=appid, genres=f"Genre {appid % 2_000}", positive_ratings=500 * label
        )

    rows = (
        additive.predict_with_holdout(
            made_up.make_df(spark, [*map(make_game, range(24_000))])
        )
        .filter("is_test")
        .collect()
    )
    assert (
        brute_force.log_loss(column(rows, "label"), column(rows, "probability")) < 0.02
    )


def test_models_learn_rare_genre_among_many_more_frequent_genres(spark):
    common = [
        made_up.game(appid=appid, genres=f"A{appid % 600};B{appid % 599}")
        for appid in range(18_000)
    ]
    popular_game = made_up.game(
        genres="Rare", positive_ratings=500, average_playtime=9_000
    )
    rare = [popular_game | {"appid": -appid} for appid in range(1, 16)]
    games = made_up.make_df(spark, common + rare)
    assert (
        additive.explain_popularity(games)
        .filter("genres = 'Rare'")
        .first()
        .genres_effect
        > 3
    )
    assert (
        playtime.estimate_playtime(games).filter("genres = 'Rare'").first().estimate
        > math.log1p(90) + 0.05
    )


def test_tier_model_learns_high_cardinality_platforms_and_small_price_differences(
    spark,
):
    def make_game(appid, **overrides):
        label = appid % 2
        return made_up.game(
            appid=appid,
            positive_ratings=50 * label,
            negative_ratings=50 - 50 * label,
            **overrides,
        )

    by_platform = [
        make_game(appid, platforms=f"console {appid % 1_500}")
        for appid in range(12_000)
    ]
    by_price = [make_game(appid, price=9.95 + appid % 2 / 20) for appid in range(400)]
    for games in (by_platform, by_price):
        predictions = tiers.predict_tiers(made_up.make_df(spark, games)).filter(
            "is_test"
        )
        assert (
            predictions.filter("predicted_category != rating_category").count()
            <= len(games) / 1_000
        )


def test_tier_accuracy_is_on_par_with_multinomial_regression_baseline(
    spark, sample_dir
):
    rows = tiers.predict_tiers(game_catalog(spark, sample_dir)).collect()
    is_test = column(rows, "is_test")
    labels = np.array([TIERS.index(row.rating_category) for row in rows])
    review_counts = column(rows, "positive_ratings") + column(rows, "negative_ratings")
    platforms = multi_hot_encode([{row.platforms} for row in rows])
    features = np.column_stack(
        [
            column(rows, "average_playtime"),
            column(rows, "price"),
            review_counts,
            platforms,
        ]
    )

    baseline = (brute_force.fit_predict_softmax(features, labels, ~is_test) == labels)[
        is_test
    ].mean()
    assert (column(rows, "predicted_category") == column(rows, "rating_category"))[
        is_test
    ].mean() >= baseline - 0.005
    assert_one_value_per_key(
        zip(map(tuple, features), column(rows, "predicted_category"), strict=True)
    )


def test_playtime_rmse_beats_owner_range_mean_baseline(spark, sample_dir):
    rows = (
        playtime.estimate_playtime(game_catalog(spark, sample_dir))
        .dropna(subset="log_playtime")
        .collect()
    )
    is_test, actual, owners = (
        column(rows, name) for name in ("is_test", "log_playtime", "owners")
    )
    means = {
        bucket: actual[~is_test & (owners == bucket)].mean()
        for bucket in set(owners[~is_test]) - {None}
    }
    baseline = np.array(
        [means.get(bucket, actual[~is_test].mean()) for bucket in owners]
    )

    def rmse(estimates):
        return np.sqrt(np.mean((estimates - actual)[is_test] ** 2))

    assert rmse(column(rows, "estimate")) < 0.97 * rmse(baseline)


@pytest.mark.parametrize(
    "prices",
    [
        [],
        [5.0] * 4,
        [1.0, 2.0, 2.0, 9.0],
        [1e6, *(10 + cents / 100 for cents in range(12))],
    ],
    ids=["none", "one_point", "three_points", "crowded_points"],
)
def test_segment_count_equals_distinct_point_count_up_to_limit(spark, prices):
    rows = segments.segment_games(
        made_up.make_df(spark, [made_up.game(price=price) for price in prices])
    ).collect()
    assert len(rows) == len(prices)
    assert {row.segment for row in rows} == set(range(min(len(set(prices)), 8)))
    assert_one_value_per_key((row.price, row.segment) for row in rows)
