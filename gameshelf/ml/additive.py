"""An explainable additive model of game-level popularity.

The log-odds are a sum of three terms: the game's genre weights, a spline of the price and a spline of the
achievement count. The splines are piecewise linear and need not be monotonic. Because the model is additive,
each term's deviation from its training mean is exactly that feature's Shapley value.
"""

from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.parsing import is_finite
from gameshelf.ml.encoding import (
    WEIGHT_COLUMN,
    to_weighted_rows,
    snap_to_log_grid,
    require_non_empty,
    weighted_mean,
)
from gameshelf.ml.genre_features import NUMERIC_FEATURES, has_finite_features
from gameshelf.ml.popularity import sigmoid, with_prediction
from gameshelf.ml.splits import DEFAULT_SEED, held_out
from gameshelf.ml.token_sets import (
    TOKENS_COLUMN,
    TokenIndicators,
    with_genre_set,
    with_token_weight_sum,
)
from gameshelf.operators.audience import with_popularity_label
from gameshelf.operators.cleaning import RATING_COLUMNS, drop_null_keys

SPLINE_SEGMENTS = 8
L2_PENALTY = 0.001
EFFECTS = ("genres_effect", "price_effect", "achievements_effect")

Interval = tuple[float, float]


def _compute_quantile_intervals(
    weighted_df: DataFrame, num_segments: int
) -> dict[str, list[Interval]]:
    """Split each numeric feature's range at its quantiles. The log grid keeps the histogram small at any cardinality."""
    probabilities = [i / num_segments for i in range(num_segments + 1)]
    quantiles = (
        F.percentile(
            snap_to_log_grid(F.col(name)), probabilities, F.col(WEIGHT_COLUMN)
        ).alias(name)
        for name in NUMERIC_FEATURES
    )
    knots = weighted_df.agg(*quantiles).first()
    return {name: list(pairwise(sorted(set(knots[name])))) for name in NUMERIC_FEATURES}


def _ramp(col_name: str, interval: Interval) -> Column:
    """Return a ramp basis function: 0 below the interval, 1 above it and linear within it."""
    low, high = interval
    return F.greatest(
        F.lit(0.0), F.least(F.lit(1.0), (F.col(col_name) - low) / (high - low))
    )


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: the intercept, genre weights, per-interval spline coefficients and each term's training mean."""

    intercept: float
    genre_weights: DataFrame
    curves: dict[str, dict[Interval, float]]
    means: tuple[float, ...] = (0.0,) * len(EFFECTS)

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        num_segments: int = SPLINE_SEGMENTS,
        penalty: float = L2_PENALTY,
    ) -> "AdditiveModel":
        """Fit on games with a ``label`` and finite numeric features, using roughly equal-frequency spline intervals."""
        weighted_df = require_non_empty(
            to_weighted_rows(
                with_genre_set(labelled_df), [TOKENS_COLUMN, *NUMERIC_FEATURES, "label"]
            )
        )
        intervals = _compute_quantile_intervals(weighted_df, num_segments)
        genre_encoder = TokenIndicators.fit(weighted_df)
        train_df = genre_encoder.for_fitting(
            weighted_df,
            [
                _ramp(name, interval)
                for name in intervals
                for interval in intervals[name]
            ],
        )
        lr_model = LogisticRegression(
            regParam=penalty, weightCol=WEIGHT_COLUMN, tol=1e-4
        ).fit(train_df)

        weights = iter(lr_model.coefficients.toArray().tolist())
        curves = {
            name: {interval: next(weights) for interval in intervals[name]}
            for name in intervals
        }
        model = cls(lr_model.intercept, genre_encoder.weights(list(weights)), curves)
        means = with_token_weight_sum(weighted_df, model.genre_weights, "_genres").agg(
            *map(weighted_mean, model._parts())
        )
        return replace(model, means=tuple(means.first()))

    def explain(self, games: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction``, plus the ``baseline`` and ``EFFECTS`` that sum to the log-odds.

        A missing price or achievement count has zero effect: its term is imputed with the training mean.
        """
        baseline = self.intercept + sum(self.means)
        effects = {
            name: F.coalesce(term - mean, F.lit(0.0))
            for name, term, mean in zip(EFFECTS, self._parts(), self.means, strict=True)
        }
        genre_scores_df = with_token_weight_sum(
            with_genre_set(games), self.genre_weights, "_genres"
        )
        effects_df = genre_scores_df.withColumns(
            {"baseline": F.lit(baseline), **effects}
        ).drop(TOKENS_COLUMN, "_genres")
        log_odds = sum(map(F.col, EFFECTS), F.col("baseline"))
        return with_prediction(effects_df.withColumn("probability", sigmoid(log_odds)))

    def _parts(self) -> list[Column]:
        spline_terms = (
            F.when(
                is_finite(F.col(name)),
                sum(
                    (
                        weight * _ramp(name, interval)
                        for interval, weight in curve.items()
                    ),
                    F.lit(0.0),
                ),
            )
            for name, curve in self.curves.items()
        )
        return [F.col("_genres"), *spline_terms]


def _prepare_labelled_rows(games: DataFrame) -> DataFrame:
    return with_popularity_label(
        drop_null_keys(games, RATING_COLUMNS).filter(has_finite_features())
    )


def predict_with_holdout(games: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Hold out 20% of the games (``is_test``), train on the rest and score every valid listing."""
    labelled_df = _prepare_labelled_rows(drop_null_keys(games, ["appid"])).withColumn(
        "is_test", held_out("appid", seed=seed)
    )
    return AdditiveModel.fit(labelled_df.filter(~F.col("is_test"))).explain(labelled_df)


def explain_popularity(games: DataFrame) -> DataFrame:
    """Train on the rated listings and explain every listing's predicted popularity."""
    return AdditiveModel.fit(_prepare_labelled_rows(games)).explain(games)
