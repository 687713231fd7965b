"""A stored catalog, maintained incrementally from batches of new, changed and delisted games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameshelf.jobs.game_states import define_updates_table
from gameshelf.jobs.incremental import IncrementalJob
from gameshelf.operators.changes import latest_updates, listed
from gameshelf.operators.lookup import lookup_join
from gameshelf.schema import CATALOG_COLUMNS
from gameshelf.sources.batch_store import Table, Version

# Recent updates are compacted into the base table once they reach this fraction of its size.
REWRITE_SHARE = 0.5

RECENT_UPDATES = define_updates_table(*CATALOG_COLUMNS)
# Initial catalog rows have a null update_id. Delisted games stay as tombstones, so older updates cannot restore them.
BASE_CATALOG = Table("main", RECENT_UPDATES.schema)


def _merged(tables: Version) -> DataFrame:
    base = tables.read(BASE_CATALOG)
    recent = tables.unresolved(RECENT_UPDATES)
    unchanged = lookup_join(base, recent.select("appid"), ["appid"], "left_anti")
    # Any update supersedes an initial row, but a stored update (at most one per game) must be compared for recency.
    stored_updates = base.filter(F.col("update_id").isNotNull()).join(
        recent, "appid", "left_semi"
    )
    return unchanged.unionByName(latest_updates(recent.unionByName(stored_updates)))


class StoredCatalog(IncrementalJob):
    """A merge-on-read catalog of all updates so far, independent of batch order and batch boundaries.

    A batch writes only the affected games, superseding their older rows. Recent updates are periodically compacted
    into the base table, which keeps both small batches and reads cheap.
    """

    def start_from(self, catalog: DataFrame) -> None:
        """Store the initial catalog, before any update batch. No-op if already initialized."""
        initial = catalog.withColumns(
            {
                "update_id": F.lit(None),
                "changed_at": F.lit(None),
                "delisted": F.lit(False),
            }
        )
        self._open(lambda tables: tables.replace(BASE_CATALOG, initial))

    def _update(self, updates: DataFrame, tables: Version) -> None:
        tables.append(
            RECENT_UPDATES, latest_updates(updates.select(RECENT_UPDATES.schema.names))
        )
        if tables.size(RECENT_UPDATES) >= REWRITE_SHARE * tables.size(BASE_CATALOG):
            tables.replace(BASE_CATALOG, _merged(tables))
            tables.clear(RECENT_UPDATES)

    def result(self) -> DataFrame:
        """Return the 18 catalog columns. Rows without updates are unchanged, including duplicates and null ids."""
        return listed(_merged(self.store.latest())).select(*CATALOG_COLUMNS)
