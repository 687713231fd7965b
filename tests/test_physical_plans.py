"""Tests for the physical plan properties that large-scale runs depend on."""

import re

import pytest

from gameshelf.plans import cleaning, estimates, features, market, models, reports


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain_query(query):
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def get_scanned_columns(plan):
    return {
        name
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", fields)
    }


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (reports.genre_counts, {"genres"}),
        (reports.category_avg_price, {"categories", "price"}),
        (market.genre_year_trends, {"genres", "release_date"}),
        (
            estimates.approx_genre_quantiles,
            {"genres", "price", "average_playtime", "positive_ratings"},
        ),
        (cleaning.price_summary, {"row_id", "appid", "name", "release_date", "price"}),
    ],
)
def test_scan_prunes_unused_columns(plan, query, columns):
    assert get_scanned_columns(plan(query)) == columns


def test_filters_are_pushed_down(plan):
    assert "EqualTo(english,1)" in plan(reports.english_games)
    assert "GreaterThanOrEqual(release_date,1990-01-01)" in plan(
        market.platform_support_by_year
    )


@pytest.mark.parametrize(
    "query",
    [reports.rating_efficiency, features.rating_features, features.train_test_split],
)
def test_row_level_queries_do_not_shuffle(plan, query):
    assert "Exchange" not in plan(query)


def test_deduplication_shuffles_once_with_partial_aggregation(plan):
    physical_plan = plan(cleaning.dedupe_by_key)
    assert (
        physical_plan.count("hashpartitioning") == 1 and "partial_min" in physical_plan
    )


def test_top_n_queries_limit_rows_per_partition(plan):
    assert "TakeOrderedAndProject" in plan(reports.top_owners)
    assert "row_number(), 10, Partial" in plan(market.top_games_per_genre)


def test_genre_price_position_does_not_shuffle_listings(plan):
    assert "hashpartitioning" not in plan(market.genre_price_position)


def test_scoring_is_a_projection_with_inlined_weights(plan):
    physical_plan = plan(models.score_new_releases)
    assert not re.search("Exchange|UDF|from_json|JsonToStructs", physical_plan)
