"""The command line. Master, memory and ``spark.checkpoint.dir`` come from ``spark-submit`` or Spark's defaults."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from gameshelf.jobs import intake as intake_job
from gameshelf.jobs import popularity, preparation, report_suite
from gameshelf.jobs.developer_report import DeveloperReport
from gameshelf.jobs.price_history import PriceHistory
from gameshelf.jobs.stored_catalog import StoredCatalog
from gameshelf.jobs.validated_load import ValidatedLoad
from gameshelf.ml.evaluation import QUICK_ITERATIONS
from gameshelf.ml.splits import DEFAULT_SEED
from gameshelf.plans import named_queries
from gameshelf.schema import CATALOG_SCHEMA, CATALOG_UPDATES_SCHEMA
from gameshelf.streaming.clean_catalog import CleanCatalog
from gameshelf.streaming.csv_reports import CsvReports
from gameshelf.streaming.daily_updates import DailyUpdates
from gameshelf.streaming.live_catalog import CurrentGames, LiveGenreCounts
from gameshelf.streaming.scoring import PopularityScores
from gameshelf.streaming.tier_changes import TierChanges

Command = Callable[[SparkSession, Namespace], None]

MERGE_JOBS = {
    "catalog": StoredCatalog,
    "developers": DeveloperReport,
    "prices": PriceHistory,
}
STREAM_JOBS = {
    "csv-reports": CsvReports,
    "clean-catalog": CleanCatalog,
    "current-games": CurrentGames,
    "genre-counts": LiveGenreCounts,
    "daily-updates": DailyUpdates,
    "tier-changes": TierChanges,
    "scores": PopularityScores,
}


def reports(spark: SparkSession, given: Namespace) -> None:
    """Compute, show and save the thirteen standard reports."""
    report_suite.run(
        spark, given.input, given.output, given.single_file, by_header=given.by_header
    )


def features(spark: SparkSession, given: Namespace) -> None:
    """Profile and clean the catalog, and export its feature table."""
    preparation.run(
        spark, given.input, given.output, given.single_file, by_header=given.by_header
    )


def model(spark: SparkSession, given: Namespace) -> None:
    """Fit the popularity model and show its held-out accuracy."""
    trial = popularity.run(
        spark, given.input, given.seed, given.max_iterations, by_header=given.by_header
    )
    if given.save:
        trial.model.save(given.save)


def intake(spark: SparkSession, given: Namespace) -> None:
    """Load CSV files of differing layouts into one typed table, binding their columns by header name."""
    intake_job.run(spark, given.input, given.output)


def load(spark: SparkSession, given: Namespace) -> None:
    """Load new CSV records into a typed table and quarantine the damaged ones."""
    job = ValidatedLoad(spark, given.store)
    job.load_folder(given.input)
    job.result().groupBy("problem").count().orderBy("problem").show()


def merge(spark: SparkSession, given: Namespace) -> None:
    """Merge one batch of updates into a stored catalog, developer report or price history."""
    job = MERGE_JOBS[given.job](spark, given.store)
    if given.catalog:
        job.start_from(spark.read.schema(CATALOG_SCHEMA).parquet(given.catalog))
    job.apply(
        spark.read.schema(CATALOG_UPDATES_SCHEMA).parquet(given.updates), given.batch_id
    )
    job.result().show()


def stream(spark: SparkSession, given: Namespace) -> None:
    """Start or resume a stream job on the files that land in a folder."""
    saved_model = [given.model] if given.model else []
    job = STREAM_JOBS[given.job](spark, given.store, *saved_model)
    every = timedelta(seconds=given.every) if given.every else None
    job.start(given.inbox, every, given.max_files).awaitTermination()
    if given.flush:
        job.flush()
    job.result().show()


def query(spark: SparkSession, given: Namespace) -> None:
    """Run a named query on a folder of catalog tables."""
    result = named_queries()[given.name](spark, given.data)
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show()


def parse(arguments: Sequence[str] | None = None) -> Namespace:
    """Read the arguments. ``run`` in the result is the command's function."""
    parser = ArgumentParser(
        prog="gameshelf",
        description="Analytics for video game catalogs on Apache Spark.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Command, **required: str) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name, meaning in required.items():
            options.add_argument(
                f"--{name.replace('_', '-')}", required=True, help=meaning
            )
        return options

    csv_input = "a CSV file or a folder of them"
    store = "the folder in which the job keeps its tables"
    by_header = "bind columns by header name, not by position, and refuse files that do not name each once"
    for run, output in (
        (reports, "where each <report>.csv folder is replaced"),
        (features, "the folder to replace"),
    ):
        options = command(run, input=csv_input, output=output)
        options.add_argument(
            "--single-file", action="store_true", help="write one file per folder"
        )
        options.add_argument("--by-header", action="store_true", help=by_header)

    options = command(model, input=csv_input)
    options.add_argument("--by-header", action="store_true", help=by_header)
    options.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="decides which rows are held out"
    )
    options.add_argument(
        "--max-iterations",
        type=int,
        default=QUICK_ITERATIONS,
        help="the solver's limit",
    )
    options.add_argument("--save", help="a new folder for the fitted model")

    command(
        intake,
        input=csv_input,
        output="a new folder for the catalog and the list of refused files",
    )
    command(load, input=csv_input, store=store)

    options = command(
        merge,
        updates="the batch, as Parquet",
        batch_id="its name; each is taken once",
        store=store,
    )
    options.add_argument("job", choices=MERGE_JOBS)
    options.add_argument(
        "--catalog",
        help="the opening catalog, as Parquet; needed only with the first batch",
    )

    options = command(stream, inbox="the folder to watch", store=store)
    options.add_argument("job", choices=STREAM_JOBS)
    options.add_argument(
        "--every",
        type=float,
        help="seconds between batches; without it the job ends when done",
    )
    options.add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )
    options.add_argument("--model", help="the saved model, for the scores job")
    options.add_argument(
        "--flush",
        action="store_true",
        help="the feed has ended: settle all waiting tier changes",
    )

    options = command(query, data="the folder that holds the Parquet tables")
    options.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    options.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it some rows are shown",
    )

    given = parser.parse_args(arguments)
    if given.run is stream and bool(given.model) != (given.job == "scores"):
        parser.error("--model is needed for the scores job, and only for it")
    if given.run is stream and given.flush and given.job != "tier-changes":
        parser.error("only the tier-changes job has anything to --flush")
    if given.run is merge and given.catalog and given.job == "prices":
        parser.error("the price history starts from nothing and takes no --catalog")
    return given


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in a session of its own."""
    given = parse(arguments)
    builder = (
        SparkSession.builder.appName(f"gameshelf {given.run.__name__}")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    with builder.getOrCreate() as spark:
        given.run(spark, given)
