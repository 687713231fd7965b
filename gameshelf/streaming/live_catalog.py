"""Streaming jobs that maintain current listings and per-genre game counts from the update feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.ratings import is_popular
from gameshelf.jobs.game_states import (
    define_changes_table,
    to_signed_deltas,
    get_state_columns,
    upsert_updates,
    define_updates_table,
)
from gameshelf.operators.changes import latest_updates, listed
from gameshelf.operators.cleaning import RATING_COLUMNS
from gameshelf.operators.genres import explode_by_genre
from gameshelf.schema import CATALOG_COLUMNS
from gameshelf.sources.batch_store import Table, Version
from gameshelf.streaming.runner import StreamJob


class CurrentGames(StreamJob):
    """Keeps each game's latest update. Delistings remain as tombstones so a late, older message cannot undo them."""

    UPDATES = define_updates_table(*CATALOG_COLUMNS)

    def _prepare(self, updates: DataFrame) -> DataFrame:
        return updates.select(self.UPDATES.schema.names)

    def _update(self, updates: DataFrame, tables: Version) -> None:
        tables.append(self.UPDATES, latest_updates(updates))

    def result(self) -> DataFrame:
        """Return the listed games, each with the ``update_id`` and ``changed_at`` of its latest update."""
        return listed(self.store.read(self.UPDATES)).select(
            *CATALOG_COLUMNS, "update_id", "changed_at"
        )


class LiveGenreCounts(StreamJob):
    """Counts games per genre incrementally by retracting each updated game's old state and adding its new state."""

    UPDATES = define_changes_table("appid", "genres", *RATING_COLUMNS)
    COUNTS = Table("counts", "genre string, games bigint, popular_games bigint")

    def _prepare(self, updates: DataFrame) -> DataFrame:
        return updates.select(get_state_columns(self.UPDATES))

    def _update(self, updates: DataFrame, tables: Version) -> None:
        deltas = explode_by_genre(
            to_signed_deltas(upsert_updates(self.UPDATES, updates, tables))
        )
        counts = (
            tables.read(self.COUNTS)
            .union(
                deltas.select("genre", "sign", F.col("sign") * is_popular().cast("int"))
            )
            .groupBy("genre")
            .agg(
                F.sum("games").alias("games"),
                F.sum("popular_games").alias("popular_games"),
            )
        )
        tables.replace(self.COUNTS, counts.filter(F.col("games") > 0))

    def result(self) -> DataFrame:
        """Return the ``games`` and ``popular_games`` counts for each non-empty ``genre``."""
        return self.store.read(self.COUNTS)
