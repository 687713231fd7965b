"""Price history per game as validity periods (SCD Type 2), corrected for late-arriving updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameshelf.jobs.incremental import IncrementalJob
from gameshelf.operators.batch_keys import BatchKeys
from gameshelf.operators.changes import get_latest_per_key, price_periods, price_points
from gameshelf.operators.lookup import lookup_join
from gameshelf.sources.batch_store import Table, Version
from gameshelf.sources.scratch import snapshot

PRICE_POINTS = Table(
    "points",
    "appid bigint, changed_at timestamp, update_id bigint, delisted boolean, price double",
    price_points,
    sorted_by="appid",
)
# Each batch writes a new version (``edition``) of the periods it recomputes; ``stands = false`` marks a tombstone.
PRICE_PERIODS = Table(
    "periods",
    "appid bigint, valid_from timestamp, valid_to timestamp, price double, edition bigint, stands boolean",
    lambda periods: get_latest_per_key(
        periods, ["appid", "valid_from"], F.struct("edition", "stands")
    ),
    sorted_by="appid",
)


def _get_recompute_inputs(
    new_points: DataFrame, tables: Version
) -> tuple[DataFrame, DataFrame]:
    """Return the stored periods that the new price points may affect, and the points needed to recompute them."""
    games = snapshot(
        new_points.groupBy("appid").agg(F.min("changed_at").alias("since"))
    )
    since = F.col("since")
    affected_keys = BatchKeys(games, "appid")
    stored = (
        affected_keys.narrowed(tables.unresolved(table))
        for table in (PRICE_PERIODS, PRICE_POINTS)
    )
    periods, points = (lookup_join(df, games, ["appid"], "inner") for df in stored)

    is_affected = F.col("valid_to").isNull() | (F.col("valid_to") >= since)
    outdated = snapshot(
        PRICE_PERIODS.resolve(periods).filter(F.col("stands") & is_affected)
    )
    # A period that started before the earliest change seeds the recomputation, so older points are not needed.
    seed_points = outdated.filter(F.col("valid_from") < since).select(
        "appid",
        F.col("valid_from").alias("changed_at"),
        F.lit(False).alias("delisted"),
        "price",
    )
    recent_points = price_points(points.filter(F.col("changed_at") >= since))
    return outdated, seed_points.unionByName(recent_points.drop("update_id"))


class PriceHistory(IncrementalJob):
    """Maintains the price periods table. A batch recomputes only its own games, from each one's earliest change."""

    def _update(self, updates: DataFrame, tables: Version) -> None:
        new_points = tables.append(PRICE_POINTS, price_points(updates))
        outdated, points = (
            _get_recompute_inputs(new_points, tables)
            if tables.batches
            else (tables.read(PRICE_PERIODS), new_points)
        )
        recomputed = price_periods(points).withColumn("stands", F.lit(True))
        tombstones = outdated.withColumn("stands", F.lit(False)).select(
            recomputed.columns
        )
        tables.append(
            PRICE_PERIODS,
            PRICE_PERIODS.resolve(
                recomputed.union(tombstones).withColumn(
                    "edition", F.lit(tables.batches)
                )
            ),
        )

    def result(self) -> DataFrame:
        """Return one row per ``appid`` and period, with ``valid_from``, ``valid_to`` (null if open) and ``price``."""
        return self.store.read(PRICE_PERIODS).filter("stands").drop("edition", "stands")
