"""Test the skew-resistant join, scan and graph operators that distribute hot keys across tasks."""

import random
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Window
from pyspark.sql import functions as F

from gameshelf.operators.components import connected_components
from gameshelf.operators.leaders import filter_top_k_candidates
from gameshelf.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    lookup_join,
)
from gameshelf.operators.ordering import find_run_starts, with_running_totals_and_lags
from gameshelf.plans.market import metric_correlations
from gameshelf.sources import scratch
from gameshelf.sources.folders import Folder
from gameshelf.sources.sizes import get_table_size
from tests.compare import LARGE_DATA_CONF, assert_rows, get_job_ids, settings


@pytest.fixture
def skewed(spark):
    """Return 6,000 skewed rows: half have key 0 and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 3 != 0, row_id % 199)
    return spark.range(6_000, numPartitions=12).withColumns(
        {"key": key, "value": F.nullif(row_id % 5, F.lit(3))}
    )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, skewed, either_route, how):
    lookup_df = spark.range(0, 300, 3).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("extra")
    )
    assert_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(300).select(F.col("id").alias("key"))
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "24"}):
        assert max_partition_fraction(skewed.join(lookup_df, "key", "left")) >= 0.5
        assert max_partition_fraction(lookup_join(skewed, lookup_df, ["key"])) < 0.2


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(
            spark.range(1).select(
                F.struct(F.array(F.repeat(F.lit("x"), 20_000)).alias("texts"))
            )
        )


@pytest.mark.parametrize("store", [scratch.snapshot, scratch.scratch_table])
def test_size_check_does_not_rescan_materialised_table(spark, store):
    df = spark.range(10).selectExpr(
        "id AS `a.b`", "array(array('x', null)) AS texts", "binary(string(id)) AS raw"
    )
    materialised_df = store(df)
    assert get_table_size(materialised_df) == get_table_size(df) == (10, 580)
    assert get_job_ids(spark, lambda: fits_broadcast(materialised_df)) == []


def test_materialising_tables_does_not_break_mllib_models(spark):
    df = scratch.snapshot(
        scratch.scratch_table(
            spark.range(8, numPartitions=1).selectExpr("id", "id % 2 AS label")
        )
    )
    vectors = VectorAssembler(inputCols=["id"], outputCol="features").transform(df)
    assert (
        len(LogisticRegression(maxIter=1).fit(vectors).transform(vectors).collect())
        == 8
    )


def test_chained_lookups_are_not_recomputed_when_broadcast_is_disabled(
    spark, small_dir
):
    def count_jobs():
        return len(
            get_job_ids(spark, lambda: metric_correlations(spark, small_dir).collect())
        )

    jobs_with_broadcast = count_jobs()
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        assert count_jobs() <= 2 * jobs_with_broadcast


@pytest.mark.parametrize("groups", [["key"], []], ids=["grouped", "whole_table"])
def test_running_totals_and_lags_match_window_functions(skewed, either_route, groups):
    value = F.col("value")
    window = Window.partitionBy(*groups).orderBy(F.desc("id"))
    running_total = F.zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    actual = with_running_totals_and_lags(
        skewed,
        groups,
        [-F.col("id")],
        totals={"earlier": value},
        previous={"last": value},
    )
    assert_rows(actual, skewed.select("*", running_total, F.lag(value).over(window)))


def test_running_totals_carry_across_scratch_files(spark, skewed):
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), scratch.scratch_scope(spark):
        assert (
            with_running_totals_and_lags(
                skewed, [], ["id"], totals={"earlier": F.lit(1)}
            )
            .filter("earlier != id")
            .isEmpty()
        )


def test_running_totals_spread_hot_key_across_partitions(spark, skewed):
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "24"}):
        numbered_df = with_running_totals_and_lags(
            skewed, ["key"], ["id"], totals={"earlier": F.lit(1)}
        )
        assert max_partition_fraction(numbered_df.filter(F.col("earlier") >= 0)) < 0.25


@pytest.mark.parametrize("groups", [["key"], []], ids=["grouped", "whole_table"])
@pytest.mark.parametrize(
    "value",
    ["value", "nullif(id div 2500, 1)", "if(id % 997 < 3, double('NaN'), 0d)"],
    ids=["short_runs", "runs_over_many_slices", "rare_interruptions"],
)
@pytest.mark.parametrize("slices", [1, 24])
def test_find_run_starts_matches_window_functions(spark, skewed, groups, value, slices):
    df = skewed.withColumn("value", F.expr(value))
    window = Window.partitionBy(*groups).orderBy("id")
    flagged_df = df.withColumn(
        "same", F.struct("value").eqNullSafe(F.lag(F.struct("value")).over(window))
    )
    expected = flagged_df.filter("NOT same").select(
        *df.columns, F.lead("id").over(window)
    )
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": str(slices)}
    ):
        assert_rows(find_run_starts(df, groups, "id", "value", until="end"), expected)


def test_find_run_starts_spreads_hot_key_across_partitions(spark, skewed):
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "24"}
    ), scratch.scratch_scope(spark):
        assert (
            max_partition_fraction(
                find_run_starts(skewed, ["key"], "id", "value", until="end")
            )
            < 0.25
        )


def test_top_k_candidates_include_all_top_keys_and_few_others(skewed):
    # The top 1,000 rows share one key, so taking only the top rows would not yield ten distinct keys.
    df = skewed.select(
        F.least("id", F.lit(5_000)).alias("game"), F.col("id").alias("score")
    )
    games = {
        row.game
        for row in filter_top_k_candidates(df, [], ["game"], "score", 10).collect()
    }
    assert games >= set(range(4_991, 5_001))
    assert len(games) < 30


def test_connected_components_on_chain_star_and_random_graphs(spark, either_route):
    rng = random.Random(5)
    chain = list(pairwise(rng.sample(range(300), 300)))
    star = [(1_000, leaf) for leaf in range(1_001, 1_400)]
    random_edges = [
        (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400)) for _ in range(250)
    ]
    edges = [*chain, *star, *random_edges, *chain[:5], (9_000, 9_000), (9_001, None)]

    expected = {}
    for a, b in edges:
        if b not in (a, None):
            merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
            expected.update(dict.fromkeys(merged, merged))

    components = connected_components(spark.createDataFrame(edges, "a int, b int"))
    actual = components.groupBy("component").agg(F.collect_list("node"))
    assert sorted(sorted(nodes) for _, nodes in actual.collect()) == sorted(
        map(sorted, set(expected.values()))
    )


def test_scratch_path_is_under_checkpoint_dir_and_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        scratch_path = scratch.new_scratch_path(spark)
        spark.range(3).write.parquet(scratch_path)
        assert scratch_path.startswith(
            f"file:{spark.conf.get(scratch.CHECKPOINT_DIR_SETTING)}/"
        )
        assert Folder(spark, scratch_path).names()
    assert not Folder(spark, scratch_path).names()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
