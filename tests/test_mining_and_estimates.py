"""Test grouping, frequent itemsets and approximate aggregates against exact counts computed in plain Python."""

import pytest
from pyspark.sql import functions as F

from gameshelf.operators import baskets, sketches
from gameshelf.plans import estimates
from gameshelf.schema import CATALOG_COLUMNS
from gameshelf.sources.tables import game_catalog
from tests import made_up
from tests.compare import assert_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def approx_count(count):
    return pytest.approx(count, rel=0.04, abs=1)


def test_itemset_with_exactly_one_percent_support_is_frequent(spark, either_route):
    categories = ["Solo"] * 687 + ["Co-op;Saves"] * 7 + ["Rare"] * 6
    itemsets = baskets.frequent_category_sets(
        made_up.make_df(spark, [made_up.game(categories=text) for text in categories])
    )
    assert {row.category_set for row in itemsets.collect()} == {
        "Solo",
        "Co-op",
        "Saves",
        "Co-op;Saves",
    }


def test_tag_pairs_are_independent_of_block_size(spark, small_dir):
    games = game_catalog(spark, small_dir)
    assert_rows(baskets.tag_pairs(games, block=2), baskets.tag_pairs(games))


def test_quantile_estimates_stay_within_tolerance_when_sketches_are_full(spark):
    games = spark.range(1_000_000, numPartitions=16).select(
        F.lit("Puzzle").alias("genres"), F.col("id").alias("price")
    )
    for row in sketches.estimate_genre_quantiles(games, ["price"]).collect():
        assert row.estimate == pytest.approx(row.percentile * 10_000, abs=1_000)


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counters(spark):
    bucket = F.col("id") % 10_000
    studio = (
        F.when(bucket < 3_000, "huge")
        .when(bucket < 3_020, "just in")
        .when(bucket < 3_029, "just out")
    )
    unique_name = F.col("id").cast("string")
    studios = spark.range(1_000_000, numPartitions=16).select(
        studio.otherwise(unique_name).alias("studio")
    )
    actual = {
        row.studio: row.count_estimate
        for row in sketches.find_heavy_hitters(studios, "studio").collect()
    }
    assert actual == pytest.approx({"huge": 300_000, "just in": 2_000}, abs=500)
