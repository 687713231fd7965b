"""The popularity model: an elastic-net logistic regression on a game's genre, price and achievements."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gameshelf.functions.lists import collection_literal, lower_tokens
from gameshelf.ml.encoding import (
    WEIGHT_COLUMN,
    to_weighted_rows,
    require_non_empty,
    token_weights,
)
from gameshelf.ml.genre_features import (
    FEATURE_SOURCES,
    NUMERIC_FEATURES,
    GenreEncoder,
    has_finite_features,
)
from gameshelf.operators.lookup import lookup_join
from gameshelf.sources.scratch import snapshot

INTERCEPT = "intercept"
GENRE_PREFIX = "genre="
THRESHOLD = 0.5

# Up to this many weights are inlined as literals in the scoring expression; larger models use a join.
MAX_INLINE_WEIGHTS = 1_000


@dataclass(frozen=True)
class Hyperparameters:
    """Regularisation strength, L1 ratio and solver stopping criteria."""

    penalty: float = 0.3
    l1_share: float = 0.8
    max_iterations: int = 200
    tolerance: float = 1e-8


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add ``prediction``: 1 if ``probability`` exceeds 0.5, otherwise 0."""
    return scored.withColumn(
        "prediction", (F.col("probability") > THRESHOLD).cast("int")
    )


@dataclass(frozen=True)
class PopularityModel:
    """A fitted model stored as a table of ``feature``, ``deviation`` (the scaling divisor) and ``weight``.

    The features are ``intercept``, ``price``, ``achievements`` and ``genre=<token>``. The least frequent genre
    is the reference category: it appears in the table but has no one-hot slot, so its weight is null.
    """

    weights: DataFrame
    inline_weights: int = MAX_INLINE_WEIGHTS

    def save(self, path: str) -> None:
        """Write the model, including its genres and scaling factors, to a new Parquet directory."""
        self.weights.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PopularityModel":
        """Read a saved model."""
        return cls(
            spark.read.schema(
                "feature string, deviation double, weight double"
            ).parquet(path)
        )

    def score(self, listings: DataFrame, genres_col: str = "genres") -> DataFrame:
        """Add ``unseen_genres``, ``scored``, ``probability`` and ``prediction`` to typed listings.

        The probability is averaged over the tokens in ``genres_col``; unseen genres are encoded as all zeros.
        Listings that lack genre tokens, achievements or a finite price are kept but not scored.
        """
        coefficients = self._slopes
        genre_terms = F.col("_terms")
        base_log_odds = sum(
            (F.col(name) * coefficients[name] for name in NUMERIC_FEATURES),
            F.lit(coefficients[INTERCEPT]),
        )
        probability_sum = F.aggregate(
            genre_terms,
            F.lit(0.0),
            lambda acc, term: acc + sigmoid(base_log_odds + F.zeroifnull(term)),
        )
        is_scorable = has_finite_features() & (F.size(genre_terms) > 0)
        empty_array = F.array().cast("array<double>")
        return (
            self._with_terms(listings, genres_col)
            .withColumn("_terms", F.coalesce(genre_terms, empty_array))
            .select(
                *listings.columns,
                F.size(F.filter(genre_terms, F.isnull)).alias("unseen_genres"),
                is_scorable.alias("scored"),
                F.when(is_scorable, probability_sum / F.size(genre_terms)).alias(
                    "probability"
                ),
            )
            .transform(with_prediction)
        )

    @property
    def _slope_table(self) -> DataFrame:
        """The coefficients on the original feature scale, in log-odds per unit."""
        coefficient = F.when(F.col("feature") == INTERCEPT, F.col("weight")).otherwise(
            F.try_divide("weight", "deviation")
        )
        return self.weights.select(
            "feature", F.coalesce(coefficient, F.lit(0.0)).alias("slope")
        )

    @cached_property
    def _slopes(self) -> dict[str, float]:
        """The coefficients collected to the driver, excluding genres if the model is too large to inline."""
        coefficients = self._slope_table.take(self.inline_weights + 1)
        if len(coefficients) > self.inline_weights:
            coefficients = self._slope_table.filter(
                F.col("feature").isin(INTERCEPT, *NUMERIC_FEATURES)
            ).collect()
        return dict(coefficients)

    def _with_terms(self, listings: DataFrame, genres_col: str) -> DataFrame:
        """Add ``_terms``: an array of each genre token's coefficient, with nulls for unseen genres."""
        inline_coefficients = {
            feature.removeprefix(GENRE_PREFIX): coefficient
            for feature, coefficient in self._slopes.items()
            if feature.startswith(GENRE_PREFIX)
        }
        if inline_coefficients:
            return listings.withColumn(
                "_terms", token_weights(lower_tokens(genres_col), inline_coefficients)
            )
        tokens_df = (
            listings.select(genres_col)
            .distinct()
            .withColumn("token", F.explode(lower_tokens(genres_col)))
        )
        tokens_df = tokens_df.withColumn(
            "feature", F.concat(F.lit(GENRE_PREFIX), "token")
        )
        coefficients = F.sort_array(F.collect_list(F.struct("slope")))["slope"]
        terms_df = (
            lookup_join(tokens_df, self._slope_table, ["feature"])
            .groupBy(genres_col)
            .agg(coefficients.alias("_terms"))
        )
        return lookup_join(listings, snapshot(terms_df), [genres_col])


@dataclass(frozen=True)
class TrainingSet:
    """Weighted, encoded training data, materialised for reuse across multiple fits."""

    encoder: GenreEncoder
    cells: DataFrame

    @classmethod
    def of(cls, df: DataFrame, extra_cols: Sequence[str] = ()) -> "TrainingSet":
        """Build a training set from ``genre_rows``, keeping ``extra_cols`` (such as a fold) to filter on when fitting."""
        weighted_df = to_weighted_rows(df, [*FEATURE_SOURCES, "label", *extra_cols])
        encoder = GenreEncoder.fit(weighted_df)
        return cls(
            encoder,
            snapshot(
                encoder.encode(weighted_df).select(*weighted_df.columns, "features")
            ),
        )

    def regression(
        self, params: Hyperparameters, condition: Column | None = None
    ) -> LogisticRegressionModel:
        """Fit a logistic regression on the rows matching ``condition``, or on all rows if it is None."""
        train_df = self.cells if condition is None else self.cells.filter(condition)
        # The features are already scaled. MLlib's standardisation would treat the weights as precisions, not counts.
        return LogisticRegression(
            regParam=params.penalty,
            elasticNetParam=params.l1_share,
            maxIter=params.max_iterations,
            tol=params.tolerance,
            standardization=False,
            weightCol=WEIGHT_COLUMN,
        ).fit(require_non_empty(train_df))

    def fit(
        self,
        params: Hyperparameters = Hyperparameters(),
        condition: Column | None = None,
    ) -> PopularityModel:
        """Run ``regression`` and return a model with the weights keyed by feature name."""
        model = self.regression(params, condition)
        *genre_weights, price_weight, achievements_weight = (
            model.coefficients.toArray().tolist()
        )

        def build_weight_struct(
            feature: str, stddev: float | None, weight: float
        ) -> Column:
            return F.struct(F.lit(feature), F.lit(stddev).cast("double"), F.lit(weight))

        non_genre_weights = F.array(
            build_weight_struct(INTERCEPT, None, model.intercept),
            build_weight_struct("price", self.encoder.price.deviation, price_weight),
            build_weight_struct(
                "achievements", self.encoder.achievements.deviation, achievements_weight
            ),
        )
        genres = self.encoder.genres
        genre_weights_df = genres.table.select(
            F.concat(F.lit(GENRE_PREFIX), "genre").alias("feature"),
            "deviation",
            F.get(
                collection_literal(genre_weights, "array<double>"),
                genres.slot(F.col("index")),
            ).alias("weight"),
        )
        return PopularityModel(
            genre_weights_df.union(
                self.cells.sparkSession.tvf.inline(non_genre_weights)
            )
        )
