"""DuckDB reference SQL for the standard reports."""

from gameshelf.plans.shared_sql import CSV_RECORDS, parse_decimal, price_range


def _report_statements(table: str) -> dict[str, tuple[str, str]]:
    """Map each report name to its header and SQL query. The table's numeric columns must already be cast."""
    review_columns = "name,positive_ratings,negative_ratings"
    ratio = "positive_ratings / nullif(negative_ratings, 0)"

    def build_aggregate(expr: str, alias: str, measure: str) -> tuple[str, str]:
        agg_expr = "count(*)" if measure == "count" else "avg(price)"
        subquery = f"SELECT {expr} AS {alias}, price FROM {table}"
        return (
            f"{alias},{measure}",
            f"SELECT {alias}, {agg_expr} AS {measure} FROM ({subquery}) GROUP BY 1",
        )

    def build_select(header: str, clauses: str = "") -> tuple[str, str]:
        return header, f"SELECT {header} FROM {table} {clauses}"

    def build_review_metric(expr: str, alias: str) -> tuple[str, str]:
        return (
            f"{review_columns},{alias}",
            f"SELECT {review_columns}, {expr} AS {alias} FROM {table}",
        )

    return {
        "genre_counts": build_aggregate(
            "unnest(string_split(genres, ';'))", "genre", "count"
        ),
        "platform_counts": build_aggregate(
            "unnest(string_split(platforms, ';'))", "platform", "count"
        ),
        "price_ranges": build_aggregate(price_range(), "price_range", "count"),
        "developer_counts": build_aggregate("developer", "developer", "count"),
        "release_years": build_aggregate(
            "substring(release_date, 1, 4)", "year", "count"
        ),
        "developer_avg_price": build_aggregate("developer", "developer", "avg_price"),
        "category_avg_price": build_aggregate(
            "unnest(string_split(categories, ';'))", "category", "avg_price"
        ),
        "top_owners": build_select(
            "name,owners", "ORDER BY owners DESC NULLS LAST, name NULLS LAST LIMIT 10"
        ),
        "rating_ratio": build_review_metric(ratio, "ratio"),
        "rating_efficiency": build_review_metric(
            f"if(negative_ratings = 0, 100000, {ratio})", "efficiency"
        ),
        "owner_playtime": build_select("name,owners,average_playtime"),
        "english_games": build_select("name", "WHERE english = 1"),
        "achievement_ratings": build_select(
            "name,achievements,positive_ratings,negative_ratings"
        ),
    }


def _get_report_sql(name: str, table: str = "game_catalog") -> str:
    return _report_statements(table)[name][1]


def _control_totals(name: str, header: str, statement: str) -> str:
    sum_column = (
        "NULL" if name in ("top_owners", "english_games") else header.split(",")[-1]
    )
    return f"""SELECT '{name}' AS report, '{header}' AS header, count(*) AS row_count,
        sum({sum_column}::DOUBLE) AS last_column_sum FROM ({statement})"""


GENRE_COUNTS = _get_report_sql("genre_counts")
PLATFORM_COUNTS = _get_report_sql("platform_counts")
PRICE_RANGES = _get_report_sql("price_ranges")
DEVELOPER_COUNTS = _get_report_sql("developer_counts")
RELEASE_YEARS = _get_report_sql("release_years", "raw_catalog")
DEVELOPER_AVG_PRICE = _get_report_sql("developer_avg_price")
CATEGORY_AVG_PRICE = _get_report_sql("category_avg_price")
TOP_OWNERS = _get_report_sql("top_owners")
RATING_RATIO = _get_report_sql("rating_ratio")
RATING_EFFICIENCY = _get_report_sql("rating_efficiency")
OWNER_PLAYTIME = _get_report_sql("owner_playtime")
ENGLISH_GAMES = _get_report_sql("english_games")
ACHIEVEMENT_RATINGS = _get_report_sql("achievement_ratings")

_NUMERIC_COLUMNS = (
    "english",
    "positive_ratings",
    "negative_ratings",
    "average_playtime",
    "price",
)
REPORT_SUITE = f"""
WITH games AS (SELECT * REPLACE ({", ".join(f"{parse_decimal(name)} AS {name}" for name in _NUMERIC_COLUMNS)}) FROM ({CSV_RECORDS}))
""" + " UNION ALL ".join(
    _control_totals(name, *report)
    for name, report in _report_statements("games").items()
)

PRICE_BAND = (
    f"SELECT appid, name, price, {price_range()} AS price_range FROM game_catalog"
)

SORT_BY_MEASURE = "SELECT appid, name, positive_ratings FROM game_catalog ORDER BY positive_ratings DESC, appid, name"

PREVIEW = "SELECT * FROM game_catalog ORDER BY ALL LIMIT 20"
