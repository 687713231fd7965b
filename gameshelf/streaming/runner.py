"""Base class for starting, resuming and backfilling streaming jobs."""

from abc import ABC, abstractmethod
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gameshelf.schema import CATALOG_UPDATES_SCHEMA
from gameshelf.sources.batch_store import BatchStore, Version
from gameshelf.sources.batches import NUM_BACKFILL_BATCHES, split_into_equal_batches


class StreamJob(ABC):
    """Updates the tables in ``store_dir`` as files land in an inbox (by default, Parquet files from the update feed).

    Spark's checkpoint replays a micro-batch with the same ID and files, and the store commits each ID only
    once. A job stopped at any point therefore resumes without losing or double-counting input.
    """

    schema = CATALOG_UPDATES_SCHEMA
    arrival = "received_at"
    output_mode = "append"

    def __init__(self, spark: SparkSession, store_dir: str):
        self.store = BatchStore(spark, store_dir)

    def start(
        self, inbox: str, every: timedelta | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Run until stopped if ``every`` is set, otherwise until the inbox is processed."""
        options = {"maxFilesPerTrigger": str(max_files)} if max_files else {}
        # By default Spark ignores files over a week older than the newest one, which can exclude copied files.
        stream_df = self._watch(
            inbox, {"maxFileAge": "36500d", "recursiveFileLookup": "true", **options}
        )
        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if every
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._take)
            .start()
        )

    def backfill(
        self, log_df: DataFrame, inbox: str, num_batches: int = NUM_BACKFILL_BATCHES
    ) -> None:
        """Replay a stored log in arrival order, resuming the stream after each batch is written to the inbox."""
        for batch_df in split_into_equal_batches(
            log_df, self.arrival, num_batches
        ).values():
            self.deliver(batch_df, inbox)
            self.start(inbox).awaitTermination()

    def deliver(self, df: DataFrame, inbox: str) -> None:
        """Write rows to the inbox in the job's input format."""
        df.write.mode("append").parquet(inbox)

    def _watch(self, inbox: str, options: dict[str, str]) -> DataFrame:
        return self._prepare(
            self.store.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(inbox)
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply filters and projections. They are pushed down to the file scan here, but not inside a micro-batch."""
        return stream_df

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        is_new = self.store.once(f"stream-{batch_id}", partial(self._update, batch_df))
        if not is_new:
            # Spark only saves streaming state when a batch is evaluated, so force evaluation of replayed batches.
            batch_df.write.format("noop").mode("append").save()

    @abstractmethod
    def _update(self, batch_df: DataFrame, tables: Version) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed micro-batch."""
