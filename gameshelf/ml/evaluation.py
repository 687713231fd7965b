"""Popularity model evaluation: accuracy, threshold metrics, regularisation paths and cross-validation."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import product
from statistics import fmean

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gameshelf.ml.encoding import WEIGHT_COLUMN, to_weighted_rows, weighted_mean
from gameshelf.ml.genre_features import (
    FEATURE_SOURCES,
    genre_rows,
    has_finite_features,
    model_rows,
)
from gameshelf.ml.popularity import PopularityModel, Hyperparameters, TrainingSet
from gameshelf.ml.splits import DEFAULT_SEED, assign_fold, held_out
from gameshelf.parallel import run_in_parallel

PENALTIES = (0.3, 0.03, 0.003)
L1_RATIOS = (0.2, 0.8)
THRESHOLD_PERCENTS = tuple(range(5, 100, 5))
FIRST_TEST_YEAR = 2022
QUICK_ITERATIONS = 10

# The loss converges long before the coefficients do, so fits that are only compared by loss can stop early.
_LOSS_TOLERANCE = 1e-3


def _weighted_count_if(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(WEIGHT_COLUMN))), F.lit(0))


def accuracy(predictions_df: DataFrame) -> DataFrame:
    """Aggregate weighted predictions into one row with the row count, accuracy and majority-class baseline."""
    label = F.col("label")
    total_weight = F.sum(WEIGHT_COLUMN)
    return predictions_df.agg(
        _weighted_count_if(F.lit(True)).alias("test_rows"),
        (_weighted_count_if(label == F.col("prediction")) / total_weight).alias(
            "accuracy"
        ),
        (
            F.greatest(_weighted_count_if(label == 0), _weighted_count_if(label == 1))
            / total_weight
        ).alias("majority_share"),
    )


def calibration_table(predictions_df: DataFrame) -> DataFrame:
    """Return the weighted mean probability and observed positive rate in ten equal-width probability bins."""
    bin_index = F.least(F.floor(F.col("probability") * 10), F.lit(9))
    return predictions_df.groupBy((bin_index * 10).cast("int").alias("from_pct")).agg(
        F.sum(WEIGHT_COLUMN).alias("test_rows"),
        weighted_mean(F.col("probability")).alias("mean_probability"),
        weighted_mean(F.col("label")).alias("popular_share"),
    )


@dataclass(frozen=True)
class HoldOut:
    """Holdout evaluation of the popularity model on an 80/20 train/test split."""

    rows: DataFrame
    training: TrainingSet
    model: PopularityModel

    @classmethod
    def run(
        cls,
        listings: DataFrame,
        id_col: str,
        seed: int = DEFAULT_SEED,
        max_iterations: int = QUICK_ITERATIONS,
    ) -> "HoldOut":
        """Split the data and fit a model. ``id_col`` identifies each listing, so duplicates are split independently."""
        df = genre_rows(listings).withColumn(
            "is_test", held_out(id_col, "genre_no", seed=seed)
        )
        training_set = TrainingSet.of(df, ["is_test"])
        training_set.encoder.genres.require_choice()
        model = training_set.fit(
            Hyperparameters(max_iterations=max_iterations), ~F.col("is_test")
        )
        return cls(df.filter(has_finite_features()), training_set, model)

    @cached_property
    def predictions(self) -> DataFrame:
        """All training and test rows with ``is_test``, ``probability`` and ``prediction``."""
        return self.model.score(self.rows, "genre")

    @cached_property
    def tested(self) -> DataFrame:
        """The weighted test rows with their ``features`` and predictions."""
        return self.model.score(self.training.cells.filter("is_test"), "genre")

    @cached_property
    def figures(self) -> Row:
        """The ``accuracy`` metrics for the test set."""
        return accuracy(self.tested).first()


def threshold_table(
    predictions_df: DataFrame, threshold_pcts: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Compute confusion counts and accuracy at each threshold, plus the exact area under the ROC curve.

    ``predictions_df`` holds weighted rows with a ``label`` and a ``probability``. Undefined metrics are null.
    """
    is_positive = F.col("label") == 1
    probability = F.col("probability")
    num_rows, num_positives = predictions_df.agg(
        _weighted_count_if(F.lit(True)), _weighted_count_if(is_positive)
    ).first()
    num_negatives = num_rows - num_positives
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol=WEIGHT_COLUMN, numBins=0
    )
    auc = (
        evaluator.evaluate(predictions_df) if num_positives and num_negatives else None
    )

    def count_at_threshold(threshold_pct: int) -> Column:
        above_threshold = probability > threshold_pct / 100
        return F.struct(
            F.lit(threshold_pct).alias("threshold_pct"),
            _weighted_count_if(above_threshold & is_positive).alias("true_positives"),
            _weighted_count_if(above_threshold & ~is_positive).alias("false_positives"),
        )

    counts_df = predictions_df.agg(
        F.array(*map(count_at_threshold, threshold_pcts)).alias("counts")
    ).select(F.inline("counts"))
    return counts_df.select(
        "threshold_pct",
        F.lit(num_rows).cast("bigint").alias("test_rows"),
        F.lit(num_positives).cast("bigint").alias("positives"),
        F.try_divide(F.lit(max(num_positives, num_negatives)), F.lit(num_rows)).alias(
            "majority_share"
        ),
        "true_positives",
        "false_positives",
        F.try_divide(
            F.col("true_positives") + num_negatives - F.col("false_positives"),
            F.lit(num_rows),
        ).alias("accuracy"),
        F.lit(auc).cast("double").alias("auc"),
    )


def evaluate_on_later_releases(
    games: DataFrame,
    first_test_year: int = FIRST_TEST_YEAR,
    params: Hyperparameters = Hyperparameters(),
) -> DataFrame:
    """Train only on releases before ``first_test_year`` and return the ``threshold_table`` for that year onwards."""
    df = model_rows(games)
    is_test = F.year("release_date") >= first_test_year
    model, test_df = run_in_parallel(
        games.sparkSession,
        [
            lambda: TrainingSet.of(df.filter(~is_test)).fit(params),
            lambda: to_weighted_rows(df.filter(is_test), [*FEATURE_SOURCES, "label"]),
        ],
    )
    return threshold_table(model.score(test_df, "genre"))


def weights_by_penalty(
    games: DataFrame, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Return the model weights for each ``penalty``. Weaker regularisation leaves more non-zero weights."""
    training_set = TrainingSet.of(model_rows(games))

    def fit_weights(penalty: float) -> DataFrame:
        weights_df = training_set.fit(Hyperparameters(penalty)).weights
        return weights_df.filter(F.col("weight").isNotNull()).select(
            F.lit(float(penalty)).alias("penalty"), "*"
        )

    weights_dfs = run_in_parallel(
        games.sparkSession, (partial(fit_weights, penalty) for penalty in penalties)
    )
    return reduce(DataFrame.union, weights_dfs)


def cross_validate(
    games: DataFrame,
    penalties: Sequence[float] = PENALTIES,
    l1_ratios: Sequence[float] = L1_RATIOS,
    folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the mean validation log loss for each hyperparameter combination and flag the best one.

    All rows of a game are assigned to the same fold.
    """
    spark = games.sparkSession
    training_set = TrainingSet.of(
        model_rows(games).withColumn(
            "fold", assign_fold("appid", folds=folds, seed=seed)
        ),
        ["fold"],
    )
    fold_sizes = dict(
        training_set.cells.groupBy("fold").agg(F.sum(WEIGHT_COLUMN)).collect()
    )
    if len(fold_sizes) < 2:
        raise ValueError("there are too few games to cross-validate")

    def evaluate_fold(params: Hyperparameters, fold: int) -> float:
        in_fold = F.col("fold") == fold
        predictions_df = training_set.regression(params, ~in_fold).transform(
            training_set.cells.filter(in_fold)
        )
        # Log loss is the softplus ln(1 + e^x) of the wrong class's log-odds. This form avoids overflow.
        wrong_class_log_odds = F.get(
            vector_to_array("rawPrediction"), 1 - F.col("label")
        )
        loss = F.greatest(wrong_class_log_odds, F.lit(0.0)) + F.log1p(
            F.exp(-F.abs(wrong_class_log_odds))
        )
        return (
            predictions_df.agg(F.sum(loss * F.col(WEIGHT_COLUMN))).first()[0]
            / fold_sizes[fold]
        )

    param_grid = [
        Hyperparameters(*values, tolerance=_LOSS_TOLERANCE)
        for values in product(penalties, l1_ratios)
    ]
    trials = list(product(param_grid, fold_sizes))
    losses = dict(
        zip(
            trials,
            run_in_parallel(
                spark, (partial(evaluate_fold, *trial) for trial in trials)
            ),
            strict=True,
        )
    )
    mean_losses = {
        params: fmean(losses[params, fold] for fold in fold_sizes)
        for params in param_grid
    }
    best_params = min(param_grid, key=mean_losses.get)

    def build_result_struct(params: Hyperparameters) -> Column:
        return F.struct(
            F.lit(float(params.penalty)).alias("penalty"),
            F.lit(float(params.l1_share)).alias("l1_share"),
            F.lit(sum(fold_sizes.values())).cast("bigint").alias("model_rows"),
            F.lit(mean_losses[params]).alias("log_loss"),
            F.lit(params == best_params).alias("is_best"),
        )

    return spark.tvf.inline(F.array(*map(build_result_struct, param_grid)))
