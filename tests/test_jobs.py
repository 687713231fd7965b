"""Test the batch jobs and their CLI end to end on small synthetic files."""

from datetime import date

import pytest

from gameshelf import cli, schema
from gameshelf.jobs import report_suite
from gameshelf.ml.catalog_features import VECTOR_COLUMNS
from gameshelf.operators import audience, reports
from gameshelf.plans import features, models
from gameshelf.sources.tables import game_catalog
from gameshelf.streaming.tier_changes import TierChanges
from tests import made_up
from tests.compare import LARGE_DATA_CONF, assert_rows, rows_of, settings, spilling
from tests.made_up import game

RATING_FEATURES = ["total_ratings", "rating_ratio", "rating_category", "label"]
FEATURE_COLUMNS = [
    *schema.CLEANED_CATALOG_SCHEMA.names,
    *RATING_FEATURES,
    *VECTOR_COLUMNS,
]
RANKED_REPORTS = [report for report in report_suite.REPORTS if report.ranked_by]


@pytest.fixture
def run(spark):
    def run_command(*args):
        parsed_args = cli.parse(list(map(str, args)))
        parsed_args.run(spark, parsed_args)

    return run_command


@pytest.mark.parametrize("report", RANKED_REPORTS, ids=lambda report: report.name)
def test_reports_sort_descending_with_nulls_last(spark, small_dir, report):
    unpriced = made_up.make_df(
        spark, [game(developer="Unpriced", categories="Unpriced", price=None)]
    )
    values = [
        row[report.ranked_by]
        for row in report.build(
            game_catalog(spark, small_dir).union(unpriced)
        ).collect()
    ]
    non_null_values = [value for value in values if value is not None]
    assert values == sorted(non_null_values, reverse=True) + [None] * values.count(None)


def test_owner_ranges_rank_differently_as_text_and_as_numbers(spark):
    ranges = ["8", "5000000-10000000", "100000000-200000000", None]
    games = made_up.make_df(
        spark, [game(appid=appid, owners=owners) for appid, owners in enumerate(ranges)]
    )
    assert [row.owners for row in reports.top_owners(games).collect()] == ranges
    assert {
        row.appid: row.place for row in audience.top_games_by_owners(games).collect()
    } == {2: 1, 1: 2}


def test_top_games_include_all_ties_at_rank_ten(spark):
    ranges = [f"{low}-100" for low in range(99, 90, -1)] + ["5-9"] * 300 + ["5-8"]
    games = made_up.make_df(
        spark,
        [game(appid=appid, owners=owners) for appid, owners in enumerate(ranges)] * 2,
    )
    assert sorted(
        row.place for row in audience.top_games_by_owners(games).collect()
    ) == [*range(1, 10), *[10] * 300]


def test_jobs_resolve_columns_by_name_and_reject_files_with_missing_columns(
    spark, run, tmp_path, capsys
):
    games = [
        game(appid=appid, genres="Puzzle;Racing", platforms=f"os {appid % 2}")
        for appid in range(20)
    ]
    reversed_csv = [
        schema.CATALOG_COLUMNS[::-1],
        *(list(map(str, row.values()))[::-1] for row in games),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/backwards.csv").write_text("\n".join(map(",".join, reversed_csv)))
    (tmp_path / "in/lacking.csv").write_text(
        "\n".join(",".join(row[1:]) for row in reversed_csv)
    )

    def run_on_input(command, *args):
        run(command, "--input", tmp_path / "in", *args)
        stdout = capsys.readouterr().out
        assert "lacking.csv  price" in stdout
        return stdout

    run_on_input("intake", "--output", tmp_path / "intake")
    loaded_df = spark.read.parquet(str(tmp_path / "intake/catalog")).select(
        *schema.CATALOG_COLUMNS
    )
    assert_rows(loaded_df, [tuple(row.values()) for row in games])
    run_on_input("reports", "--output", tmp_path / "reports", "--by-header")
    counts = made_up.read_csv_folder(
        tmp_path / "reports/developer_counts.csv", ["developer", "count"]
    )
    assert counts == [("Reed Works", "20")]
    run_on_input("features", "--output", tmp_path / "features", "--by-header")
    assert [
        row[1]
        for row in made_up.read_csv_folder(tmp_path / "features", FEATURE_COLUMNS)
    ] == ["Pond Patrol"] * 20
    assert (
        "racing" in run_on_input("model", "--by-header").partition("== scaled rows")[2]
    )


@pytest.mark.parametrize("query", [features.feature_table, models.popularity_model])
def test_job_results_are_unchanged_when_sorts_spill(spark, small_dir, query):
    in_memory_rows = rows_of(query(spark, small_dir).drop("probability"))
    with settings(spark, LARGE_DATA_CONF), spilling(spark):
        assert_rows(query(spark, small_dir).drop("probability"), in_memory_rows)


def assert_same_vectors(actual, expected, key_cols, vector_cols):
    expected_by_key = {
        row[: len(key_cols)]: row
        for row in expected.select(*key_cols, *vector_cols).collect()
    }
    for row in actual.select(*key_cols, *vector_cols).collect():
        expected_row = expected_by_key.pop(row[: len(key_cols)])
        for name in vector_cols:
            assert row[name].toArray() == pytest.approx(expected_row[name].toArray())
    assert not expected_by_key


def test_flush_emits_pending_tier_changes_at_end_of_feed(spark, run, tmp_path):
    updates = [made_up.update(1, 0), made_up.update(2, 1, positive_ratings=0)]
    made_up.make_df(spark, updates, schema.CATALOG_UPDATES_SCHEMA).write.parquet(
        str(tmp_path / "inbox")
    )
    run(
        "stream",
        "tier-changes",
        "--inbox",
        tmp_path / "inbox",
        "--store",
        tmp_path / "store",
        "--flush",
    )
    assert [
        row.update_id
        for row in TierChanges(spark, str(tmp_path / "store")).result().collect()
    ] == [2]
