"""Build the feature table: one-hot encoded platforms, scaled playtime, price and total ratings for each game."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameshelf.ml.encoding import Dictionary, Scale, assemble_vector
from gameshelf.operators.cleaning import clamp_playtime, default_platform
from gameshelf.parallel import run_in_parallel

VECTOR_COLUMNS = (
    "platformsIndex",
    "platformsVec",
    "average_playtime_vec",
    "scaled_playtime",
    "rawFeatures",
)

_NUMERIC_FEATURES = ("scaled_playtime", "price", "total_ratings")
_SUMMARY_SCHEMA = "size bigint, mean double, deviation double"
_PLATFORMS_SCHEMA = "platforms string, occurrences bigint, index int"


def _preprocess(games: DataFrame) -> DataFrame:
    return clamp_playtime(default_platform(games))


@dataclass(frozen=True)
class CatalogEncoder:
    """An index of platform combinations and a playtime scaler. Save it to keep features consistent across runs."""

    platforms: Dictionary
    playtime: Scale

    @classmethod
    def fit(cls, games: DataFrame) -> "CatalogEncoder":
        """Fit on all games; those with a null playtime still count towards the platform index."""
        games = _preprocess(games)
        fit_tasks = [
            lambda: Dictionary.fit(games, "platforms"),
            lambda: Scale.fit(games, "average_playtime"),
        ]
        return cls(*run_in_parallel(games.sparkSession, fit_tasks))

    def save(self, path: str) -> None:
        """Write the encoder to a new directory."""
        self.platforms.table.write.parquet(f"{path}/platforms")
        self.platforms.table.sparkSession.range(1, numPartitions=1).select(
            F.lit(self.platforms.size).cast("bigint").alias("size"),
            F.lit(self.playtime.mean).cast("double").alias("mean"),
            F.lit(self.playtime.deviation).cast("double").alias("deviation"),
        ).write.parquet(f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CatalogEncoder":
        """Load a saved encoder."""
        size, mean, stddev = (
            spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{path}/summary").first()
        )
        platforms_df = spark.read.schema(_PLATFORMS_SCHEMA).parquet(f"{path}/platforms")
        return cls(Dictionary("platforms", platforms_df, size), Scale(mean, stddev))

    @property
    def feature_count(self) -> int:
        """The length of the ``rawFeatures`` vector."""
        return len(_NUMERIC_FEATURES) + self.platforms.slots

    def encode(self, games: DataFrame) -> DataFrame:
        """Add ``platforms_index``, ``scaled_playtime``, ``centred_playtime`` and a ``usable`` flag.

        No rows are dropped: an unseen platform combination or a missing playtime is encoded as null.
        """
        playtime = F.col("average_playtime")
        return self.platforms.with_index(_preprocess(games), "platforms_index").select(
            *games.columns,
            "platforms_index",
            self.playtime.apply(playtime).alias("scaled_playtime"),
            self.playtime.apply(playtime, centre=True).alias("centred_playtime"),
            (F.col("platforms_index").isNotNull() & playtime.isNotNull()).alias(
                "usable"
            ),
        )

    def with_numbers(self, games: DataFrame) -> DataFrame:
        """Return the same games and features as ``with_vectors``, using scalar columns instead of vectors."""
        return self.encode(games.filter(F.col("average_playtime").isNotNull())).select(
            *games.columns,
            "platforms_index",
            self.platforms.slot(F.col("platforms_index")).alias("platform_slot"),
            "scaled_playtime",
            F.lit(self.feature_count).alias("feature_count"),
        )

    def with_vectors(self, games: DataFrame, centre: bool = False) -> DataFrame:
        """Drop games with a null playtime and add the ``VECTOR_COLUMNS``. Requires a ``total_ratings`` column.

        ``rawFeatures`` holds the scaled playtime, price, total ratings and one-hot encoded platforms, in that order.
        """
        features_df = self.encode(games.filter(F.col("average_playtime").isNotNull()))
        features_df = features_df.select(
            *games.columns,
            F.col("platforms_index").cast("double").alias("platformsIndex"),
            F.col("centred_playtime" if centre else "scaled_playtime").alias("_scaled"),
        )
        features_df = self.platforms.with_indicators(
            features_df, "platformsIndex", "platformsVec"
        )
        features_df = assemble_vector(
            features_df, ["average_playtime"], "average_playtime_vec"
        )
        features_df = assemble_vector(features_df, ["_scaled"], "scaled_playtime")
        features_df = assemble_vector(
            features_df, [*_NUMERIC_FEATURES, "platformsVec"], "rawFeatures"
        )
        return features_df.select(*games.columns, *VECTOR_COLUMNS)
