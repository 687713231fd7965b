"""Training job: fit a popularity model on a directory of CSV files and report its predictions and accuracy."""

from pyspark.sql import DataFrame, SparkSession

from gameshelf.jobs import intake
from gameshelf.jobs.display import show
from gameshelf.ml.evaluation import QUICK_ITERATIONS, HoldOut
from gameshelf.ml.genre_features import FEATURE_SOURCES, NUMERIC_FEATURES
from gameshelf.ml.splits import DEFAULT_SEED
from gameshelf.operators.cleaning import RATING_COLUMNS, drop_incomplete_rows
from gameshelf.operators.reports import PREVIEW_ROWS
from gameshelf.schema import GAME_KEY
from gameshelf.sources import csv_files, csv_lines
from gameshelf.sources.scratch import scratch_table

NUM_PREVIEW_PREDICTIONS = 5


def run(
    spark: SparkSession,
    input_path: str,
    seed: int = DEFAULT_SEED,
    max_iterations: int = QUICK_ITERATIONS,
    csv_options: csv_files.Options | None = None,
    by_header: bool = False,
) -> HoldOut:
    """Run ``fit_and_evaluate`` on CSV files, mapping columns by position, or by name if ``by_header`` is set.

    The train/test split is keyed on each record's row number, so the same files and seed give the same split.
    """
    if by_header:
        records = scratch_table(
            select_model_fields(
                intake.read_by_header(spark, input_path, csv_options), "row_no"
            )
        )
    else:
        records = csv_lines.number_rows(
            select_model_fields(csv_files.read_records(spark, input_path, csv_options))
        )
    return fit_and_evaluate(records, "row_no", seed, max_iterations)


def select_model_fields(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop incomplete records and select the model's input columns plus ``extra_columns``."""
    return drop_incomplete_rows(records).select(
        *GAME_KEY, "genres", *RATING_COLUMNS, *NUMERIC_FEATURES, *extra_columns
    )


def fit_and_evaluate(
    records: DataFrame,
    id_column: str,
    seed: int = DEFAULT_SEED,
    max_iterations: int = QUICK_ITERATIONS,
) -> HoldOut:
    """Fit on materialized ``select_model_fields`` output; preview scaled rows, holdout predictions and accuracy."""
    holdout = HoldOut.run(records, id_column, seed, max_iterations)
    scaled = holdout.training.cells.select(*FEATURE_SOURCES, "label", "features")
    show("scaled rows", scaled.columns, scaled.take(PREVIEW_ROWS))
    predictions = holdout.tested.select("prediction", "label", "features")
    show(
        "held-out predictions",
        predictions.columns,
        predictions.take(NUM_PREVIEW_PREDICTIONS),
    )
    show("held-out accuracy", list(holdout.figures.asDict()), [holdout.figures])
    return holdout
