"""State tables holding the latest update per game, which jobs use to compute a batch's net changes."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gameshelf.functions.feed import update_sort_key
from gameshelf.operators.batch_keys import BatchKeys
from gameshelf.operators.changes import latest_updates, listed
from gameshelf.schema import CATALOG_UPDATES_SCHEMA
from gameshelf.sources.batch_store import Table, Version

_VERSION_COLUMNS = ("update_id", "changed_at", "delisted")


def define_updates_table(*columns: str) -> Table:
    """Define a table of each game's latest update, including delistings, with the given catalog columns."""
    fields = [CATALOG_UPDATES_SCHEMA[name] for name in (*_VERSION_COLUMNS, *columns)]
    return Table("updates", StructType(fields), latest_updates)


def define_changes_table(*columns: str) -> Table:
    """Define an updates table with an extra ``before`` column holding each game's state prior to the batch."""
    table = define_updates_table(*columns)
    return replace(
        table,
        columns=StructType([*table.schema, StructField("before", table.schema)]),
        sorted_by="appid",
    )


def get_state_columns(table: Table) -> list[str]:
    """Return the feed columns stored in a changes table."""
    return table.schema["before"].dataType.names


def upsert_updates(table: Table, updates: DataFrame, tables: Version) -> DataFrame:
    """Upsert a batch into a changes table and return the affected games' rows; ``before`` is null for a new game."""
    columns = get_state_columns(table)
    candidates = updates.filter(F.col("appid").isNotNull()).select(
        *columns, F.lit(False).alias("was_stored")
    )
    if tables.size(table):
        stored = BatchKeys(updates, "appid").rows_of(tables.unresolved(table))
        candidates = candidates.union(stored.select(*columns, F.lit(True)))
    state = F.struct(*columns)
    changes = candidates.groupBy("appid").agg(
        F.max_by(state, F.when(F.col("was_stored"), update_sort_key())).alias("before"),
        F.max_by(state, update_sort_key()).alias("after"),
    )
    return tables.append(table, changes.select("after.*", "before"))


def to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Convert ``upsert_updates`` output to listing deltas: ``sign`` is -1 for the old state and 1 for the new."""
    after = F.struct(*changes.drop("before").columns)
    states = F.array(
        F.col("before").withField("sign", F.lit(-1)), after.withField("sign", F.lit(1))
    )
    return listed(changes.select(F.inline(states)))
