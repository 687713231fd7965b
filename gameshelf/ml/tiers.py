"""Predict a game's review tier from its playtime, price, review count and platforms."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.parsing import is_finite
from gameshelf.functions.ratings import TIERS
from gameshelf.ml.encoding import (
    WEIGHT_COLUMN,
    Dictionary,
    assemble_vector,
    to_weighted_rows,
    for_fitting,
    require_non_empty,
    signed_log,
)
from gameshelf.ml.splits import DEFAULT_SEED, held_out
from gameshelf.operators.audience import with_review_tier
from gameshelf.operators.cleaning import (
    clamp_playtime,
    default_platform,
    drop_null_keys,
)

L2_PENALTY = 0.0001

_NUMERIC_FEATURES = ("average_playtime", "price", "reviews")


def _with_features(df: DataFrame, platform_encoder: Dictionary) -> DataFrame:
    derived_features = {
        f"{name}_log": signed_log(F.col(name)) for name in _NUMERIC_FEATURES
    }
    derived_features["free"] = (F.col("price") == 0).cast("double")
    indexed_df = platform_encoder.with_index(
        df.withColumns(derived_features), "platforms_index"
    )
    encoded_df = platform_encoder.with_indicators(
        indexed_df, "platforms_index", "systems"
    )
    return assemble_vector(
        encoded_df, [*_NUMERIC_FEATURES, *derived_features, "systems"], "features"
    )


def predict_tiers(games: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``rating_category``, ``is_test`` and ``predicted_category`` to games with reviews, playtime and a price.

    Fits a multinomial logistic regression on the training split. The features are the raw and log-transformed
    numeric columns, a free-game flag and the one-hot encoded platform list.
    """
    valid_df = drop_null_keys(games, ["appid", "average_playtime"]).filter(
        is_finite(F.col("price"))
    )
    df = (
        valid_df.withColumn(
            "reviews",
            F.col("positive_ratings").cast("double") + F.col("negative_ratings"),
        )
        .filter(F.col("reviews") > 0)
        .transform(default_platform)
        .transform(clamp_playtime)
        .transform(with_review_tier)
        .withColumn("is_test", held_out("appid", seed=seed))
    )

    train_df = df.filter(~F.col("is_test"))
    weighted_df = require_non_empty(
        to_weighted_rows(train_df, [*_NUMERIC_FEATURES, "platforms", "rating_category"])
    )
    tiers = F.lit(list(TIERS))
    platform_encoder = Dictionary.fit(weighted_df, "platforms")
    label = F.array_position(tiers, F.col("rating_category")) - 1
    labelled_df = _with_features(weighted_df, platform_encoder).withColumn(
        "label", label
    )
    classifier = LogisticRegression(
        family="multinomial", regParam=L2_PENALTY, weightCol=WEIGHT_COLUMN, tol=1e-3
    )
    predictions_df = classifier.fit(for_fitting(labelled_df)).transform(
        _with_features(df, platform_encoder)
    )
    predicted_category = F.get(tiers, F.col("prediction").cast("int"))
    return predictions_df.select(
        *games.columns,
        "rating_category",
        "is_test",
        predicted_category.alias("predicted_category"),
    )
