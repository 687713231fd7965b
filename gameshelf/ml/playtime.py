"""Estimate playtime from a game's audience and other attributes, so games with missing playtime need not be dropped.

The model has two stages. The first ridge regression uses the mean playtime of the game's owner range along with
its price, achievements and reviews. The second fits the residuals on the game's genres. Both are trained on
group means, so each stage scans the catalog once.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.listing import MAX_PLAYTIME, clamped_playtime
from gameshelf.functions.parsing import is_finite
from gameshelf.ml.encoding import (
    WEIGHT_COLUMN,
    assemble_vector,
    for_fitting,
    require_non_empty,
    signed_log,
    weighted_mean,
)
from gameshelf.ml.splits import DEFAULT_SEED, held_out
from gameshelf.ml.token_sets import (
    TokenIndicators,
    with_genre_set,
    with_token_weight_sum,
)
from gameshelf.operators.cleaning import drop_null_keys
from gameshelf.operators.lookup import lookup_join
from gameshelf.sources.scratch import snapshot

RIDGE_PENALTY = 0.01
# The ridge penalty halves the effect of a genre with about this many training rows, and shrinks rarer ones more.
GENRE_PRIOR_ROWS = 50

_NUMERIC_FEATURES = ("price", "achievements", "positive_ratings", "negative_ratings")


def estimate_playtime(games: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``log_playtime`` (``ln(1 + minutes)``), ``is_test`` and an ``estimate`` that is always finite.

    Listings with a null appid are dropped because appid is the train/test split key.
    """
    df = drop_null_keys(games, ["appid"]).withColumns(
        {
            "log_playtime": F.log1p(clamped_playtime(F.col("average_playtime"))),
            "is_test": held_out("appid", seed=seed),
        }
    )
    baseline_df = _with_audience_estimate(df)
    intercept, weights_df = _fit_genre_effects(baseline_df)
    estimate = F.col("estimate") + intercept + F.col("by_genres")
    clamped_estimate = F.greatest(
        F.lit(0.0), F.least(estimate, F.log1p(F.lit(MAX_PLAYTIME)))
    )
    genre_effects_df = with_token_weight_sum(
        with_genre_set(baseline_df), weights_df, "by_genres"
    )
    return genre_effects_df.select(*df.columns, clamped_estimate.alias("estimate"))


def _filter_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_test") & F.col("average_playtime").isNotNull())


def _fit_ridge(
    train_df: DataFrame, penalty: float, standardise: bool
) -> tuple[float, list[float]]:
    """Fit a ridge regression on ``label``, weighted by group size, and return its intercept and coefficients."""
    model = LinearRegression(
        weightCol=WEIGHT_COLUMN, regParam=penalty, standardization=standardise
    ).fit(train_df)
    return model.intercept, model.coefficients.toArray().tolist()


def _with_audience_estimate(df: DataFrame) -> DataFrame:
    log_features = {
        f"log_{name}": F.when(is_finite(F.col(name)), signed_log(F.col(name)))
        for name in _NUMERIC_FEATURES
    }
    df = df.withColumns(log_features)
    grouped = _filter_training_rows(df).groupBy(
        "owners", *(F.rint(name).alias(f"cell_{name}") for name in log_features)
    )
    feature_means = [F.avg(name).alias(name) for name in log_features]
    binned_df = require_non_empty(
        snapshot(
            grouped.agg(
                F.avg("log_playtime").alias("label"),
                F.count("*").alias(WEIGHT_COLUMN),
                *feature_means,
            )
        )
    )

    label_mean = weighted_mean(F.col("label"))
    owner_means_df = snapshot(
        binned_df.groupBy("owners").agg(label_mean.alias("typical"))
    )
    features = {
        "typical": F.coalesce("typical", F.lit(binned_df.agg(label_mean).first()[0])),
        **{name: F.coalesce(name, F.lit(0.0)) for name in log_features},
        **{f"no_{name}": F.col(name).isNull().cast("double") for name in log_features},
    }
    train_df = assemble_vector(
        lookup_join(binned_df, owner_means_df, ["owners"]).withColumns(features),
        list(features),
        "features",
    )
    intercept, coefficients = _fit_ridge(
        for_fitting(train_df), RIDGE_PENALTY, standardise=True
    )
    terms = (
        coefficient * feature
        for coefficient, feature in zip(coefficients, features.values(), strict=True)
    )
    return lookup_join(df, owner_means_df, ["owners"]).withColumn(
        "estimate", sum(terms, F.lit(intercept))
    )


def _fit_genre_effects(baseline_df: DataFrame) -> tuple[float, DataFrame]:
    """Fit the residuals of the audience estimate and return the intercept and per-genre weights."""
    residual = F.col("log_playtime") - F.col("estimate")
    residuals_df = (
        _filter_training_rows(baseline_df)
        .groupBy("genres")
        .agg(F.avg(residual).alias("label"), F.count("*").alias(WEIGHT_COLUMN))
    )
    residuals_df = snapshot(with_genre_set(residuals_df))
    encoder = TokenIndicators.fit(residuals_df)
    num_rows = residuals_df.agg(F.sum(WEIGHT_COLUMN)).first()[0]
    intercept, coefficients = _fit_ridge(
        encoder.for_fitting(residuals_df),
        GENRE_PRIOR_ROWS / num_rows,
        standardise=False,
    )
    return intercept, encoder.weights(coefficients)
