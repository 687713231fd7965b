"""Measure feature drift between the games to be scored and the catalog used to fit the encoders and models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.listing import achievement_band, price_band
from gameshelf.functions.lists import explode_named_arrays, distinct_lowercase_tokens
from gameshelf.operators.cleaning import default_platform
from gameshelf.sources.scratch import snapshot


def compute_feature_drift(catalog_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the game count and within-feature relative frequency of each ``feature`` and ``value`` in both inputs.

    ``distance``, repeated on every row of a feature, is the total variation distance between the two distributions:
    0 if they are identical and 1 if they have no value in common.
    """
    combined_df = catalog_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    features = {
        "genre": distinct_lowercase_tokens("genres"),
        "platforms": F.array("platforms"),
        "price_range": F.array(price_band(F.col("price"))),
        "achievement_band": F.array(
            achievement_band(F.col("achievements")).cast("string")
        ),
    }
    counts = snapshot(
        default_platform(combined_df)
        .select("is_new", explode_named_arrays(features).alias("feature", "values"))
        .withColumn("value", F.explode("values"))
        .groupBy("feature", "value")
        .agg(
            F.count_if(~F.col("is_new")).alias("catalog_games"),
            F.count_if("is_new").alias("new_games"),
        )
    )

    # Both broadcast tables are small: one row per feature.
    totals = counts.groupBy("feature").agg(
        F.sum("catalog_games").alias("catalog"), F.sum("new_games").alias("new")
    )
    shares = counts.join(F.broadcast(totals), "feature").select(
        *counts.columns,
        F.try_divide("catalog_games", "catalog").alias("catalog_share"),
        F.try_divide("new_games", "new").alias("new_share"),
    )
    distance = F.sum(F.abs(F.col("catalog_share") - F.col("new_share"))) / 2
    return shares.join(
        F.broadcast(shares.groupBy("feature").agg(distance.alias("distance"))),
        "feature",
    )
