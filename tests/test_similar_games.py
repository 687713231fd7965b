"""Test similar-game recommendations against a brute-force pairwise comparison."""

import random
import time
from pathlib import Path

import numpy as np
import pytest

from gameshelf.operators import similar
from gameshelf.plans import market
from gameshelf.sources import scratch
from tests.compare import measure_shuffle_bytes, rows_of


def generate_random_games(num_games, tag_counts, vocab_size):
    rng = random.Random(5)
    tags = [f"tag {i}" for i in range(vocab_size)]
    return {
        appid: set(rng.sample(tags, rng.choice(tag_counts)))
        for appid in range(num_games)
    }


def make_listings_df(spark, games):
    rows = [(appid, None, ";".join(sorted(tags))) for appid, tags in games.items()]
    return spark.createDataFrame(
        rows, "appid bigint, genres string, steamspy_tags string"
    )


def find_most_similar_brute_force(games):
    rows = []
    for appid, tags in games.items():
        scored = [
            (-len(tags & other_tags) / len(tags | other_tags), other_id)
            for other_id, other_tags in games.items()
            if other_id != appid
        ]
        rows += [
            (appid, rank, other_id, -score)
            for rank, (score, other_id) in enumerate(sorted(scored)[:10], 1)
            if score
        ]
    return sorted(rows)


def test_empty_catalog_has_no_recommendations(spark, empty_dir):
    assert market.similar_games(spark, empty_dir).collect() == []


def test_games_are_not_shuffled_once_per_tag_subset(spark):
    games = generate_random_games(400, [10], 40)
    actual_rows = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual_rows.extend(
            rows_of(similar.similar_games(make_listings_df(spark, games)))
        ),
    )
    assert sorted(actual_rows) == find_most_similar_brute_force(games)
    assert 0 < shuffle_bytes / len(games) < 4000


def test_matches_brute_force_with_skewed_tags_and_multiple_passes(spark):
    games = {
        appid: tags | {"common"}
        for appid, tags in generate_random_games(600, range(5), 12).items()
    }
    games |= {-appid: {"common", "tag 1"} for appid in range(1, 200)}
    games |= {
        2**40 + size: {f"rare {i}" for i in range(size)} for size in (11, 12, 300)
    }
    actual_df = similar.similar_games(make_listings_df(spark, games), task_subsets=600)
    assert sorted(rows_of(actual_df)) == find_most_similar_brute_force(games)


def test_shuffle_files_are_cleaned_up_between_batches(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).rglob("shuffle_*.data")
        }

    def generate_batches():
        for start in (0, 50):
            yield spark.range(start, start + 50).repartition(3)
            # Spark removes shuffle files asynchronously.
            deadline = time.monotonic() + 10
            while list_shuffle_files() - initial_files and time.monotonic() < deadline:
                time.sleep(0.05)
            assert list_shuffle_files() <= initial_files

    initial_files = list_shuffle_files()
    initial_setting = spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING)
    assert sorted(
        rows_of(scratch.materialize_union(spark, generate_batches(), "id bigint"))
    ) == [(i,) for i in range(100)]
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == initial_setting
