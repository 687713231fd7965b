"""A materialized report of listing count and mean price per developer, maintained incrementally from update batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.parsing import is_finite
from gameshelf.jobs.game_states import (
    define_changes_table,
    to_signed_deltas,
    upsert_updates,
)
from gameshelf.jobs.incremental import IncrementalJob
from gameshelf.operators.batch_keys import BatchKeys
from gameshelf.operators.changes import get_latest_per_key
from gameshelf.sources.batch_store import Table, Version

# A double is an exact integer multiple of a unit this many bits below its leading bit, or of the smallest subnormal.
_UNIT_PLACES, _LEAST_EXPONENT = 54, -1074


def _sum_aggregates(tallies: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("games", "units"))
    return tallies.groupBy("key", "developer", "exponent").agg(*sums)


def _merge_nonzero_aggregates(tallies: DataFrame) -> DataFrame:
    return _sum_aggregates(tallies).filter(
        (F.col("games") != 0) | (F.col("units") != 0)
    )


def _to_price_deltas(listings: DataFrame, sign: Column) -> DataFrame:
    """Encode each price as a signed delta of ``units * 2**exponent``. The exponent is null for non-finite prices."""
    price = F.when(is_finite(F.col("price")), F.col("price"))
    leading_bit = F.floor(F.log2(F.abs(price)))
    exponent = F.when(
        price.isNotNull(),
        F.greatest(leading_bit - _UNIT_PLACES, F.lit(_LEAST_EXPONENT)),
    )
    units = F.zeroifnull((price / F.pow(2, exponent)).cast("bigint")) * sign
    # Hashing makes the join key null-safe. A collision only refreshes one extra report row.
    key = F.xxhash64("developer")
    return listings.select(
        key, "developer", exponent, sign, units.cast("decimal(38, 0)")
    ).toDF(*PRICE_AGGREGATES.schema.names)


INITIAL_LISTINGS = Table(
    "opening", "appid bigint, developer string, price double", sorted_by="appid"
)
UPDATES = define_changes_table("appid", "developer", "price")
PRICE_AGGREGATES = Table(
    "tallies",
    "key bigint, developer string, exponent bigint, games bigint, units decimal(38, 0)",
    _merge_nonzero_aggregates,
    "key",
)
REPORT = Table(
    "report",
    "developer string, count bigint, avg_price double, edition bigint",
    lambda df: get_latest_per_key(df, ["developer"], "edition"),
)


class DeveloperReport(IncrementalJob):
    """Incremental report that reads and rewrites only the games and developers affected by a batch.

    Each developer's prices are stored as integer sums, one per power of two. This makes additions and retractions
    exact, whereas a floating-point sum would accumulate rounding error from every price it ever included.
    """

    def start_from(self, catalog: DataFrame) -> None:
        """Initialize the report from the catalog, before any update batch. No-op if already initialized."""

        def initialize(tables: Version) -> None:
            listings = tables.replace(INITIAL_LISTINGS, catalog)
            self._publish(
                tables.replace(
                    PRICE_AGGREGATES,
                    _merge_nonzero_aggregates(_to_price_deltas(listings, F.lit(1))),
                ),
                tables,
            )

        self._open(initialize)

    def _update(self, updates: DataFrame, tables: Version) -> None:
        changes = upsert_updates(UPDATES, updates, tables)
        replaced = BatchKeys(changes.filter(F.col("before").isNull()), "appid").rows_of(
            tables.read(INITIAL_LISTINGS)
        )
        deltas = _to_price_deltas(to_signed_deltas(changes), F.col("sign")).union(
            _to_price_deltas(replaced, F.lit(-1))
        )
        net_deltas = tables.append(PRICE_AGGREGATES, _merge_nonzero_aggregates(deltas))
        self._publish(
            BatchKeys(net_deltas, "key").rows_of(tables.unresolved(PRICE_AGGREGATES)),
            tables,
        )

    def _publish(self, tallies: DataFrame, tables: Version) -> None:
        """Append report rows computed from all aggregates of the affected developers. A count of 0 is a tombstone."""
        games = F.col("games")
        exponent = F.col("exponent")
        price_sum = F.sum(F.col("units") * F.pow(2, exponent))
        price_count = F.sum(F.when(exponent.isNotNull(), games))
        # Each developer has few aggregate rows regardless of game count, so both aggregations can share one shuffle.
        per_developer = _sum_aggregates(tallies.repartition("developer")).groupBy(
            "developer"
        )
        report = per_developer.agg(
            F.sum(games).alias("count"),
            F.try_divide(price_sum, price_count).alias("avg_price"),
        )
        tables.append(REPORT, report.withColumn("edition", F.lit(tables.batches)))

    def result(self) -> DataFrame:
        """Return the game ``count`` and mean finite price for each ``developer`` with at least one game."""
        return self.store.read(REPORT).filter(F.col("count") > 0).drop("edition")
