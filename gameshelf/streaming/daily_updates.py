"""Daily health metrics for the update feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.feed import is_late_arrival, utc_day
from gameshelf.operators.batch_keys import not_yet_in
from gameshelf.operators.cleaning import drop_null_keys
from gameshelf.parallel import run_in_parallel
from gameshelf.sources.batch_store import Table, Version
from gameshelf.streaming.runner import StreamJob

_METRIC_COLUMNS = ("updates", "redeliveries", "games", "delistings", "late_updates")

MESSAGES = Table(
    "messages",
    "update_id bigint, day date, delisted boolean, late boolean",
    sorted_by="update_id",
)
GAME_DAYS = Table("game_days", "appid bigint, day date", sorted_by="appid")
DAYS = Table(
    "days", ", ".join(["day date", *(f"{name} bigint" for name in _METRIC_COLUMNS)])
)


class DailyUpdates(StreamJob):
    """Counts messages by UTC event date, no matter how late they arrive.

    Unbounded lateness rules out a watermark, so previously seen IDs are kept in tables instead of streaming state.
    """

    def _prepare(self, updates: DataFrame) -> DataFrame:
        day = utc_day("changed_at").alias("day")
        is_late = is_late_arrival().alias("late")
        return updates.select("update_id", "appid", "delisted", day, is_late)

    def _update(self, batch_df: DataFrame, tables: Version) -> None:
        first_day = F.date_from_unix_date(
            F.lit(batch_df.agg(F.min(F.unix_date("day"))).first()[0])
        )

        def append_new_rows(table: Table, key_cols: list[str]) -> DataFrame:
            incoming = drop_null_keys(batch_df, key_cols).select(table.schema.names)
            # Prune files from before the batch's earliest day so the scan does not grow with the table's history.
            recent = tables.read(table).filter(F.col("day") >= first_day)
            return tables.append(table, not_yet_in(recent, incoming, key_cols))

        new_messages, new_games = run_in_parallel(
            self.store.spark,
            [
                lambda: append_new_rows(MESSAGES, ["update_id"]),
                lambda: append_new_rows(GAME_DAYS, ["appid", "day"]),
            ],
        )

        def to_metric_deltas(df: DataFrame, **deltas: Column | int) -> DataFrame:
            return df.select(
                "day",
                *(
                    F.lit(deltas.get(name, 0)).cast("bigint")
                    for name in _METRIC_COLUMNS
                ),
            )

        flags = {"delistings": F.col("delisted"), "late_updates": F.col("late")}
        # Count every row as a redelivery, then subtract one for each message's first delivery.
        metrics = (
            tables.read(DAYS)
            .union(to_metric_deltas(batch_df, redeliveries=1))
            .union(to_metric_deltas(new_messages, updates=1, redeliveries=-1, **flags))
            .union(to_metric_deltas(new_games, games=1))
        )
        tables.replace(
            DAYS,
            metrics.groupBy("day").agg(
                *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
            ),
        )

    def result(self) -> DataFrame:
        """Return counts of distinct updates, redeliveries, affected games, delistings and late updates per ``day``."""
        return self.store.read(DAYS)
