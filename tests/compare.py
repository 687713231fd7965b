"""Compare Spark's results with DuckDB's or with plain Python rows."""

import math
from contextlib import contextmanager
from uuid import uuid4

import duckdb
import pyarrow as pa

from gameshelf.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.made_up import TABLE_SCHEMAS

# Forces small tables through the large-data code paths: many tasks, multiple partitions and no broadcast joins.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.files.maxPartitionBytes": "8192",
}
_SPILL_SETTING = "spark.shuffle.spill.numElementsForceSpillThreshold"


@contextmanager
def settings(spark, values):
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def spilling(spark, rows=50):
    """Force every sort and shuffle in the local application to spill after ``rows`` rows, to simulate large tasks."""
    conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    conf.set(_SPILL_SETTING, str(rows))
    try:
        yield
    finally:
        conf.remove(_SPILL_SETTING)


def get_job_ids(spark, action):
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(job_group)


def count_scanned_rows(spark, action):
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    stages = {
        stage
        for job in get_job_ids(spark, action)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def measure_shuffle_bytes(spark, action):
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    stages = {
        stage
        for job in get_job_ids(spark, action)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def run_duckdb_query(query, data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def rows_of(table):
    """Return the rows of a Spark DataFrame or an Arrow table as tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(actual, expected):
    """Assert that both inputs contain the same multiset of rows, within a floating-point tolerance."""
    actual, expected = (
        rows if isinstance(rows, list) else rows_of(rows) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


def assert_matches_sql(df, query, data_dir):
    actual = df.toArrow()
    expected = run_duckdb_query(query, data_dir)

    def get_dtypes(table):
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"{get_dtypes(actual)} != {get_dtypes(expected)}"
    assert_rows(actual, expected)
