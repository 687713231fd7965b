"""Streaming job that emits an event whenever a game's review tier changes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gameshelf.functions.feed import MAX_ARRIVAL_DELAY, is_late_arrival, to_microseconds
from gameshelf.operators.audience import with_review_tier
from gameshelf.operators.batch_keys import BatchKeys
from gameshelf.operators.changes import latest_updates, listed
from gameshelf.operators.cleaning import RATING_COLUMNS
from gameshelf.operators.ordering import with_running_totals_and_lags
from gameshelf.schema import CATALOG_UPDATES_SCHEMA
from gameshelf.sources.batch_store import Table, Version
from gameshelf.streaming.runner import StreamJob

_UPDATE = "update_id bigint, appid bigint, changed_at timestamp"

PENDING_UPDATES = Table("waiting", f"{_UPDATE}, rating_category string")
TIERS = Table(
    "tiers", f"{_UPDATE}, rating_category string", latest_updates, sorted_by="appid"
)
EVENTS = Table("events", f"{_UPDATE}, old_category string, new_category string")
QUARANTINED_UPDATES = Table(
    "set_aside",
    CATALOG_UPDATES_SCHEMA,
    lambda messages: messages.dropDuplicates(["update_id"]),
)
FINALIZED_UPDATES = Table("settled", "update_id bigint")
# On-time messages that arrived behind the watermark. These are redeliveries unless the feed was out of order.
LATE_UPDATES = Table("behind", PENDING_UPDATES.columns)

_MIN_TIMESTAMP = -(1 << 63)


def _filter_relevant_updates(updates: DataFrame) -> DataFrame:
    return listed(updates).filter(F.col("appid").isNotNull())


def _get_on_time_updates(updates: DataFrame) -> DataFrame:
    on_time = _filter_relevant_updates(updates).filter(~is_late_arrival())
    return with_review_tier(on_time.fillna(0, RATING_COLUMNS)).select(
        PENDING_UPDATES.schema.names
    )


class TierChanges(StreamJob):
    """Compares each game's updates in event-time order and emits each tier change once.

    Deliveries are expected in ``received_at`` order, but files within the inbox may be in any order. An update stays
    pending until the feed is 24 hours past its event time and no unprocessed file contains an earlier update. After
    that, no on-time message can precede it. Messages delayed by more than 24 hours are quarantined.

    Pending updates are stored in a table because per-game streaming state would put all messages for a
    frequently updated game (a hot key) into a single task and state row.
    """

    # The inbox path, set only when a micro-batch may leave some of its files unprocessed.
    _backlog: str | None = None

    def start(
        self, inbox: str, every: timedelta | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query. See ``StreamJob.start``."""
        self._backlog = inbox if max_files or every else None
        return super().start(inbox, every, max_files)

    def _update(self, updates: DataFrame, tables: Version) -> None:
        on_time = _get_on_time_updates(updates)
        appends = {
            QUARANTINED_UPDATES: QUARANTINED_UPDATES.resolve(
                _filter_relevant_updates(updates).filter(is_late_arrival())
            )
        }
        is_pending = F.lit(True)
        if "watermark" in tables.notes:
            is_pending = F.col("changed_at") >= F.timestamp_micros(
                F.lit(tables.notes["watermark"])
            )
            appends[LATE_UPDATES] = on_time.filter(~is_pending)
        tables.append_all(appends)
        pending = tables.replace(
            PENDING_UPDATES,
            tables.read(PENDING_UPDATES).union(on_time).filter(is_pending).distinct(),
        )

        max_received_expr = F.greatest(
            F.max(F.unix_micros("received_at")), F.lit(tables.notes.get("newest"))
        )
        max_received_at = updates.agg(max_received_expr).first()[0]
        if max_received_at is not None:
            tables.notes["newest"] = max_received_at
            self._settle(
                tables,
                self._short_of_unread(
                    max_received_at - to_microseconds(MAX_ARRIVAL_DELAY),
                    is_pending,
                    pending,
                ),
            )

    def _short_of_unread(
        self, watermark: int, is_pending: Column, pending: DataFrame
    ) -> int:
        """Cap the watermark at the event time of the earliest unprocessed on-time update in the inbox."""
        if self._backlog is None:
            return watermark
        inbox_df = self.store.spark.read.schema(self.schema).parquet(
            self._backlog, recursiveFileLookup=True
        )
        before_watermark = inbox_df.filter(
            is_pending & (F.col("changed_at") < F.timestamp_micros(F.lit(watermark)))
        )
        unprocessed = (
            _get_on_time_updates(before_watermark)
            .select("update_id", "changed_at")
            .distinct()
            .join(pending, "update_id", "left_anti")
        )
        return unprocessed.agg(
            F.least(F.min(F.unix_micros("changed_at")), F.lit(watermark))
        ).first()[0]

    def flush(self) -> None:
        """Finalize all pending updates once the feed has ended. Only call this while the stream is stopped."""
        max_changed_at = (
            self.store.read(PENDING_UPDATES)
            .agg(F.max(F.unix_micros("changed_at")))
            .first()[0]
        )
        if max_changed_at is not None:
            self.store.once(
                f"flush-{max_changed_at}",
                lambda tables: self._settle(tables, max_changed_at + 1),
            )

    def _settle(self, tables: Version, watermark: int) -> None:
        """Advance the watermark and emit tier change events for the updates it finalizes."""
        previous_watermark = tables.notes.get("watermark", _MIN_TIMESTAMP)
        if watermark <= previous_watermark:
            return
        tables.notes["watermark"] = watermark
        ready_updates = tables.read(PENDING_UPDATES).filter(
            F.unix_micros("changed_at").between(previous_watermark, watermark - 1)
        )
        previous_tiers = BatchKeys(ready_updates, "appid").rows_of(
            tables.unresolved(TIERS)
        )
        history = ready_updates.unionByName(latest_updates(previous_tiers))
        tier = F.col("rating_category")
        history = with_running_totals_and_lags(
            history,
            ["appid"],
            ["changed_at", "update_id"],
            previous={"old_category": tier},
        )
        events = history.filter(F.col("old_category") != tier).withColumn(
            "new_category", tier
        )
        tables.append_all(
            {
                EVENTS: events,
                TIERS: latest_updates(ready_updates),
                FINALIZED_UPDATES: ready_updates,
            }
        )

    def set_aside(self) -> DataFrame:
        """Return the deduplicated messages that were quarantined for arriving too late."""
        return self.store.read(QUARANTINED_UPDATES)

    def out_of_order(self) -> DataFrame:
        """Return on-time updates excluded from events because they were delivered after the watermark passed them."""
        tables = self.store.latest()
        return (
            tables.read(LATE_UPDATES)
            .distinct()
            .join(tables.read(FINALIZED_UPDATES), "update_id", "left_anti")
        )

    def result(self) -> DataFrame:
        """Return one row per finalized tier change, with ``old_category`` and ``new_category``."""
        return self.store.read(EVENTS)
