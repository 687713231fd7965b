"""Model training, evaluation and scoring queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameshelf.jobs import popularity as popularity_job
from gameshelf.ml import additive, evaluation, playtime, segments, tiers
from gameshelf.ml.genre_features import FEATURE_SOURCES, NUMERIC_FEATURES, model_rows
from gameshelf.ml.popularity import PopularityModel, TrainingSet
from gameshelf.schema import GAME_KEY
from gameshelf.sources.csv_lines import split_records
from gameshelf.sources.scratch import new_scratch_path, scratch_table
from gameshelf.sources.tables import (
    catalog_lines,
    game_catalog,
    new_releases,
    raw_catalog,
)

_PREDICTION_COLUMNS = ("label", "is_test", "probability", "prediction")


def _run_holdout(spark: SparkSession, data_dir: str) -> evaluation.HoldOut:
    return evaluation.HoldOut.run(raw_catalog(spark, data_dir), "row_id")


def saved_popularity_model(spark: SparkSession, data_dir: str) -> str:
    """Train the popularity model on the full catalog, save it to a scratch directory and return its path."""
    model_path = new_scratch_path(spark)
    TrainingSet.of(model_rows(game_catalog(spark, data_dir))).fit().save(model_path)
    return model_path


def popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model job on the archived CSV files and return predictions per record and genre, with test accuracy."""
    records_df = popularity_job.select_model_fields(
        split_records(catalog_lines(spark, data_dir)), "line_id"
    )
    holdout = popularity_job.fit_and_evaluate(scratch_table(records_df), "line_id")
    accuracy = F.lit(holdout.figures.accuracy).cast("double").alias("test_accuracy")
    return holdout.predictions.select(
        *GAME_KEY, *FEATURE_SOURCES, *_PREDICTION_COLUMNS, accuracy
    )


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default model on an 80% training split of the raw catalog's model rows and return its weights."""
    return _run_holdout(spark, data_dir).model.weights.dropna(subset="weight")


def predict_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default model's predictions for the 20% test split of the raw catalog's model rows."""
    test_df = _run_holdout(spark, data_dir).predictions.filter("is_test")
    return test_df.select(
        "row_id", "genre_no", *FEATURE_SOURCES, "label", "probability", "prediction"
    )


def evaluate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default model's test accuracy on the raw catalog with the majority-class baseline."""
    return evaluation.accuracy(_run_holdout(spark, data_dir).tested)


def popularity_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default model's test set calibration table. Regularization narrows its range of probabilities."""
    return evaluation.calibration_table(_run_holdout(spark, data_dir).tested)


def popularity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre, price and achievement weights for three regularization settings."""
    return evaluation.weights_by_penalty(game_catalog(spark, data_dir))


def popularity_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier releases and evaluate on later releases at each classification threshold."""
    return evaluation.evaluate_on_later_releases(game_catalog(spark, data_dir))


def popularity_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validated log loss for six regularization settings. The default shrinks most weights to zero."""
    return evaluation.cross_validate(game_catalog(spark, data_dir))


def score_new_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each announced game's probability of being popular, using a saved model trained on the catalog."""
    model = PopularityModel.load(spark, saved_popularity_model(spark, data_dir))
    scores_df = model.score(new_releases(spark, data_dir))
    return scores_df.select(
        *GAME_KEY, "unseen_genres", "scored", "probability", "prediction"
    )


def popularity_model_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction per listing from all its genres, with the train/test split grouped by game."""
    return additive.predict_with_holdout(game_catalog(spark, data_dir)).select(
        *GAME_KEY, *_PREDICTION_COLUMNS
    )


def popularity_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contributions of genres, price and achievements to each listing's log-odds of being popular."""
    explanations_df = additive.explain_popularity(game_catalog(spark, data_dir))
    return explanations_df.select(
        *GAME_KEY,
        "genres",
        *NUMERIC_FEATURES,
        "baseline",
        *additive.EFFECTS,
        "probability"
    )


def rating_tier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewed game's actual tier and the tier predicted from playtime, price, review count and platforms."""
    predictions_df = tiers.predict_tiers(game_catalog(spark, data_dir))
    return predictions_df.select(
        *GAME_KEY, "rating_category", "is_test", "predicted_category"
    )


def playtime_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate log-scale playtime for each listing with a non-null ID."""
    estimates_df = playtime.estimate_playtime(game_catalog(spark, data_dir))
    return estimates_df.select(*GAME_KEY, "log_playtime", "is_test", "estimate")


def game_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into eight market segments by price, achievements, playtime and review count."""
    segments_df = segments.segment_games(game_catalog(spark, data_dir))
    return segments_df.select(
        *GAME_KEY, *segments.CLUSTER_FEATURES, "segment", "distance"
    )
