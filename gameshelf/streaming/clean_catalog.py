"""Streaming job that incrementally builds the cleaned catalog from raw listings."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gameshelf.operators import cleaning
from gameshelf.schema import CLEANED_CATALOG_SCHEMA, RAW_CATALOG_SCHEMA
from gameshelf.sources.batch_store import Table, Version
from gameshelf.streaming.runner import StreamJob

_deduplicate_listings = partial(cleaning.first_listings, position="row_id")

GAMES = Table(
    "games",
    StructType([RAW_CATALOG_SCHEMA["row_id"], *CLEANED_CATALOG_SCHEMA]),
    _deduplicate_listings,
)


class CleanCatalog(StreamJob):
    """Cleans and deduplicates listings, keeping each game's lowest ``row_id`` across all batches.

    A first listing with an out-of-range date is stored and only filtered on read, so it suppresses later duplicates.
    """

    schema = RAW_CATALOG_SCHEMA
    arrival = "row_id"

    def _update(self, raw_df: DataFrame, tables: Version) -> None:
        tables.append(
            GAMES,
            cleaning.repair_values(
                cleaning.with_release_year(_deduplicate_listings(raw_df))
            ),
        )

    def result(self) -> DataFrame:
        """Return the equivalent of running ``cleaning.clean_catalog`` on all listings processed so far."""
        return cleaning.filter_year_range(self.store.read(GAMES)).drop("row_id")
