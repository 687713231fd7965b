"""Popularity model features: one labelled row per listing and genre, with one-hot genre, price and achievements."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import Interaction
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.lists import lower_tokens
from gameshelf.functions.parsing import is_finite, column_as_double
from gameshelf.ml.encoding import WEIGHT_COLUMN, Dictionary, Scale, assemble_vector
from gameshelf.operators.audience import with_popularity_label
from gameshelf.operators.cleaning import drop_incomplete_rows
from gameshelf.parallel import run_in_parallel

NUMERIC_FEATURES = ("price", "achievements")
FEATURE_SOURCES = ("genre", *NUMERIC_FEATURES)


def tokenize_genres(listings: DataFrame) -> DataFrame:
    """Add ``genre_tokens``: the non-empty genres, lowercased but not trimmed or deduplicated."""
    return listings.withColumn("genre_tokens", lower_tokens("genres"))


def explode_genres(tokenized: DataFrame) -> DataFrame:
    """Explode ``genre_tokens`` into ``genre`` and a one-based ``genre_no``, dropping listings with no tokens."""
    # With a non-outer explode, Spark infers a filter that splits every list a second time.
    exploded_df = tokenized.select(
        "*", F.posexplode_outer("genre_tokens").alias("genre_no", "genre")
    ).drop("genre_tokens")
    return exploded_df.filter(F.col("genre").isNotNull()).withColumn(
        "genre_no", F.col("genre_no") + 1
    )


def cast_numeric_features(listings: DataFrame) -> DataFrame:
    """Cast price and achievements to double. Unparseable values become null."""
    return listings.withColumns(
        {name: column_as_double(listings, name) for name in NUMERIC_FEATURES}
    )


def has_finite_features() -> Column:
    """Return a predicate that checks that price and achievements are both finite. It is never null."""
    return F.coalesce(
        is_finite(F.col("price")) & is_finite(F.col("achievements")), F.lit(False)
    )


def genre_rows(listings: DataFrame) -> DataFrame:
    """Label the complete listings and explode them by genre, without further cleaning or deduplication."""
    return (
        listings.transform(drop_incomplete_rows)
        .transform(with_popularity_label)
        .transform(cast_numeric_features)
        .transform(tokenize_genres)
        .transform(explode_genres)
    )


def model_rows(listings: DataFrame) -> DataFrame:
    """Return the ``genre_rows`` whose numeric features are finite."""
    return genre_rows(listings).filter(has_finite_features())


@dataclass(frozen=True)
class GenreEncoder:
    """A fitted genre dictionary and scalers for price and achievements.

    The dictionary table also stores each one-hot feature's standard deviation as ``deviation``.
    """

    genres: Dictionary
    price: Scale
    achievements: Scale

    @classmethod
    def fit(cls, weighted_df: DataFrame) -> "GenreEncoder":
        """Fit on weighted ``genre_rows``. Indexing uses all rows; scaling uses only those with finite features."""
        valid_df = weighted_df.filter(has_finite_features())
        counts_df = weighted_df.groupBy("genre").agg(
            F.sum(WEIGHT_COLUMN).alias("occurrences"),
            F.sum(
                F.when(has_finite_features(), F.col(WEIGHT_COLUMN)).otherwise(0)
            ).alias("ones"),
        )
        # The standard deviation of a binary feature can be derived from its count of ones.
        num_ones = F.col("ones")
        num_rows = valid_df.agg(F.sum(WEIGHT_COLUMN)).scalar()
        stddev = F.sqrt(
            F.try_divide(num_ones, num_rows)
            * F.try_divide(num_rows - num_ones, num_rows - 1)
        )
        genre_stats_df = counts_df.select(
            "genre", "occurrences", stddev.alias("deviation")
        )
        fit_tasks = [
            partial(Dictionary.from_counts, genre_stats_df, "genre"),
            *(
                partial(Scale.fit_collapsed, valid_df, name)
                for name in NUMERIC_FEATURES
            ),
        ]
        return cls(*run_in_parallel(weighted_df.sparkSession, fit_tasks))

    @property
    def feature_count(self) -> int:
        """The total number of one-hot genre features and numeric features."""
        return self.genres.slots + len(NUMERIC_FEATURES)

    def encode(self, df: DataFrame) -> DataFrame:
        """Keep rows with finite inputs and add their features, scaled to unit variance without centring.

        Adds the columns ``genre_index``, ``genre_slot``, ``scaled_genre``, ``scaled_price`` and
        ``scaled_achievements``, and the vectors ``genreVec``, ``rawFeatures`` (unscaled) and ``features`` (scaled).
        """
        has_slot = self.genres.slot(F.col("index")).isNotNull()
        scaled_genre = F.when(has_slot, F.try_divide(F.lit(1), "deviation")).alias(
            "scaled_genre"
        )
        df = self.genres.with_index(
            df.filter(has_finite_features()), "genre_index", scaled_genre
        ).withColumns(
            {
                "genre_slot": self.genres.slot(F.col("genre_index")),
                "scaled_genre": F.coalesce("scaled_genre", F.lit(0.0)),
                "scaled_price": self.price.apply(F.col("price")),
                "scaled_achievements": self.achievements.apply(F.col("achievements")),
            }
        )
        df = self.genres.with_indicators(df, "genre_index", "genreVec")
        df = Interaction(
            inputCols=["genreVec", "scaled_genre"], outputCol="_scaled_genres"
        ).transform(df)
        df = assemble_vector(df, ["genreVec", *NUMERIC_FEATURES], "rawFeatures")
        df = assemble_vector(
            df, ["_scaled_genres", "scaled_price", "scaled_achievements"], "features"
        )
        return df.drop("_scaled_genres")
