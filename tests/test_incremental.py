"""Test incrementally maintained tables with replayed, out-of-order and interrupted batches."""

import os
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gameshelf import schema
from gameshelf.jobs import stored_catalog
from gameshelf.jobs.developer_report import REPORT, DeveloperReport
from gameshelf.jobs.price_history import PriceHistory
from gameshelf.jobs.stored_catalog import StoredCatalog
from gameshelf.sources import batches, tables
from gameshelf.sources.folders import Folder
from gameshelf.streaming.live_catalog import LiveGenreCounts
from gameshelf.streaming.tier_changes import TierChanges
from tests import brute_force, made_up
from tests.compare import assert_rows, rows_of, count_scanned_rows, settings
from tests.made_up import START_TIME, game, update

LATE_MESSAGES = """
SELECT DISTINCT * FROM catalog_updates
WHERE appid IS NOT NULL AND NOT delisted AND epoch(received_at) - epoch(changed_at) > 86400
"""


class SimulatedCrash(Exception):
    pass


def inject_publish_failure(monkeypatch, after_publishing):
    """Simulate a crash immediately before or after a store publishes a batch."""
    original_publish = Folder.publish_text

    def failing_publish(folder, name, text):
        if after_publishing:
            original_publish(folder, name, text)
        raise SimulatedCrash

    monkeypatch.setattr(Folder, "publish_text", failing_publish)


def make_updates_df(spark, *updates):
    return made_up.make_df(spark, list(updates), schema.CATALOG_UPDATES_SCHEMA)


def split_into_three_batches(spark, data_dir, table_name, order_by=None):
    rows = brute_force.table(data_dir, table_name)
    random.Random(11).shuffle(rows)
    if order_by:
        rows.sort(key=lambda row: row[order_by])
    batch_size = len(rows) // 3
    chunks = rows[:batch_size], rows[batch_size:-batch_size], rows[-batch_size:]
    return [
        made_up.make_df(spark, chunk, made_up.TABLE_SCHEMAS[table_name])
        for chunk in chunks
    ]


def test_stream_publishes_after_each_micro_batch(spark, tmp_path):
    job = LiveGenreCounts(spark, str(tmp_path / "store"))
    input_dir = str(tmp_path / "inbox")
    job.deliver(make_updates_df(spark, update(1, 0, genres="Puzzle;Racing")), input_dir)
    query = job.start(input_dir, every=timedelta(milliseconds=100), max_files=1)
    try:
        query.processAllAvailable()
        assert_rows(job.result(), [("puzzle", 1, 0), ("racing", 1, 0)])
        job.deliver(
            make_updates_df(spark, update(2, 5, genres="Puzzle", positive_ratings=900)),
            input_dir,
        )
        query.processAllAvailable()
        assert_rows(job.result(), [("puzzle", 1, 1)])
    finally:
        query.stop()


def test_tier_changes_wait_for_watermark_and_quarantine_only_late_messages(
    spark, tmp_path
):
    job = TierChanges(spark, str(tmp_path / "store"))
    input_dir = str(tmp_path / "inbox")

    def process_batch(*updates):
        job.deliver(make_updates_df(spark, *updates), input_dir)
        job.start(input_dir).awaitTermination()
        return sorted(row.update_id for row in job.result().collect())

    delayed = update(3, 5, delay=24, positive_ratings=1)
    assert process_batch(update(1, 0), update(2, 10), update(8, 29, appid=2)) == []
    assert process_batch(delayed, update(9, 30, appid=2)) == [3]
    assert process_batch(
        delayed,
        update(10, 99, appid=2),
        update(11, 70, delay=25),
        update(12, 1, appid=3),
    ) == [2, 3]
    assert [row.update_id for row in job.set_aside().collect()] == [11]
    assert [row.update_id for row in job.out_of_order().collect()] == [12]


@pytest.mark.parametrize("job_type", [DeveloperReport, PriceHistory])
def test_small_batch_scans_small_fraction_of_large_store(spark, tmp_path, job_type):
    num_games = 600_000
    history_df = spark.range(num_games, numPartitions=1).selectExpr(
        "id AS update_id",
        "id AS appid",
        "timestamp'2024-01-01' AS changed_at",
        "false AS delisted",
        "string(id) AS developer",
        "double(id % 50) AS price",
    )
    job = job_type(spark, str(tmp_path))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        job.apply(history_df, "history")
    batch_df = make_updates_df(
        spark, *(update(num_games + i, 0, appid=i * num_games // 10) for i in range(10))
    )
    assert (
        count_scanned_rows(spark, lambda: job.apply(batch_df, "today")) < num_games / 10
    )


@pytest.mark.parametrize(
    "rewrite_share", [0, 1e9], ids=["rewritten_every_time", "never_rewritten"]
)
def test_stale_update_does_not_overwrite_or_undelete_rows(
    spark, tmp_path, monkeypatch, rewrite_share
):
    monkeypatch.setattr(stored_catalog, "REWRITE_SHARE", rewrite_share)
    catalog = StoredCatalog(spark, str(tmp_path))
    catalog.start_from(
        made_up.make_df(
            spark, [game(appid=appid, price=1.0) for appid in (1, 1, 2, 3, 3, None)]
        )
    )
    unchanged_rows = [(3, 1.0), (3, 1.0), (None, 1.0)]

    catalog.apply(
        make_updates_df(
            spark,
            update(1, 9, appid=1, price=2.0),
            update(2, 9, appid=2, delisted=True),
        ),
        "timely",
    )
    catalog.apply(
        make_updates_df(
            spark, update(3, 5, appid=1, price=3.0), update(4, 5, appid=2, price=3.0)
        ),
        "late",
    )
    assert_rows(catalog.result().select("appid", "price"), [(1, 2.0), *unchanged_rows])
    catalog.apply(make_updates_df(spark, update(5, 20, appid=2, price=4.0)), "return")
    assert_rows(
        catalog.result().select("appid", "price"), [(1, 2.0), (2, 4.0), *unchanged_rows]
    )
    assert catalog.store.read(stored_catalog.RECENT_UPDATES).isEmpty() == (
        rewrite_share == 0
    )


def test_initial_load_is_rejected_after_first_batch(spark, tmp_path):
    catalog = StoredCatalog(spark, str(tmp_path))
    catalog.apply(make_updates_df(spark, update(1, 0)), "first")
    with pytest.raises(ValueError, match="before the first batch"):
        catalog.start_from(made_up.make_df(spark, [game()]))


def test_developer_report_rewrites_only_affected_rows_and_fully_retracts_old_values(
    spark, tmp_path
):
    report = DeveloperReport(spark, str(tmp_path))
    developer_prices = [("Idle", 5.0), ("Gone", 3.0), (None, 0.1), (None, 1e300)]
    catalog = [
        game(appid=appid, developer=name, price=price)
        for appid, (name, price) in enumerate(developer_prices)
    ]
    reassigned = update(1, 0, appid=1, developer="New", price=2.0)
    delisted = update(2, 0, appid=3, delisted=True)
    report.start_from(made_up.make_df(spark, catalog))
    report.apply(make_updates_df(spark, reassigned, delisted), "one")

    assert_rows(report.result(), [("Idle", 1, 5.0), ("New", 1, 2.0), (None, 1, 0.1)])
    rewritten_df = report.store.read(REPORT).filter(F.col("edition") > 0)
    assert {row.developer for row in rewritten_df.collect()} == {"Gone", "New", None}


def test_late_updates_split_and_merge_stored_price_periods(spark, tmp_path):
    history = PriceHistory(spark, str(tmp_path))

    def assert_periods(*periods):
        def to_timestamp(hour):
            return None if hour is None else START_TIME + timedelta(hours=hour)

        assert_rows(
            history.result(),
            [
                (1, to_timestamp(start), to_timestamp(end), price)
                for start, end, price in periods
            ],
        )

    history.apply(
        make_updates_df(spark, update(1, 0, price=5.0), update(2, 20, price=5.0)),
        "timely",
    )
    assert_periods((0, None, 5.0))
    history.apply(
        make_updates_df(spark, update(3, 10, delay=99, delisted=True)), "late"
    )
    assert_periods((0, 10, 5.0), (20, None, 5.0))
    history.apply(
        make_updates_df(spark, update(4, 10, delay=200, price=5.0)), "correction"
    )
    assert_periods((0, None, 5.0))
