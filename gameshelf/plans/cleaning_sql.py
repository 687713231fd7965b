"""DuckDB reference SQL for the profiling, cleaning and audit queries."""

from gameshelf.plans.shared_sql import (
    CLAMPED_PLAYTIME,
    COLUMNS,
    RAW_YEAR,
    REPAIRED_PRICE,
    cleaned_games,
    parse_decimal,
    deduplicated_games,
    parse_review_count,
)
from gameshelf.schema import CATALOG_COLUMNS

CLEAN_CATALOG = cleaned_games()


def _count_needs_repair(column: str) -> str:
    return f"({parse_decimal(column)}) IS DISTINCT FROM {parse_review_count(column)}::DOUBLE"


_REPAIR_CONDITIONS = {
    **{
        name: f"{name} IS NULL"
        for name in ("required_age", "developer", "publisher", "platforms")
    },
    **{
        name: _count_needs_repair(name)
        for name in ("positive_ratings", "negative_ratings")
    },
    "price": f"({parse_decimal('price')}) IS DISTINCT FROM {REPAIRED_PRICE}",
    "average_playtime": "average_playtime NOT BETWEEN 0 AND 100000",
    "no_playtime": "average_playtime IS NULL",
}
_RULE_CONDITIONS = {
    **{
        verdict: f"verdict = '{verdict}'"
        for verdict in ("null_key", "duplicate", "bad_date", "year_range", "kept")
    },
    **{
        name: f"verdict = 'kept' AND {condition}"
        for name, condition in _REPAIR_CONDITIONS.items()
    },
}
CLEANING_AUDIT = f"""
WITH judged AS (
    SELECT *, CASE WHEN appid IS NULL OR name IS NULL THEN 'null_key'
                   WHEN row_id > min(row_id) OVER (PARTITION BY appid, name) THEN 'duplicate'
                   WHEN {RAW_YEAR} IS NULL THEN 'bad_date'
                   WHEN {RAW_YEAR} NOT BETWEEN 1990 AND 2023 THEN 'year_range' ELSE 'kept' END AS verdict
    FROM raw_catalog)
""" + " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) AS row_count FROM judged WHERE {condition}"
    for rule, condition in _RULE_CONDITIONS.items()
)

DESCRIBE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS count, avg(number) AS mean, stddev_samp(number) AS stddev,
               min({name})::VARCHAR AS min, max({name})::VARCHAR AS max
        FROM (SELECT {name}, {parse_decimal(name + "::VARCHAR")} AS number FROM raw_catalog)"""
    for name in CATALOG_COLUMNS
)

NULL_COUNTS = f"WITH cleaned AS ({CLEAN_CATALOG}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, (SELECT count(*) FROM raw_catalog WHERE {name} IS NULL) AS raw_nulls,
               (SELECT count(*) FROM cleaned WHERE {name} IS NULL) AS cleaned_nulls"""
    for name in CATALOG_COLUMNS
)

PLAYTIME_OUTLIER_COUNTS = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS row_count, count(*) FILTER (average_playtime < 0) AS negative_playtime,
               count(*) FILTER (average_playtime > 100000) AS excessive_playtime FROM ({subquery})"""
    for stage, subquery in (
        ("raw", "FROM raw_catalog"),
        ("kept", deduplicated_games()),
        ("cleaned", CLEAN_CATALOG),
    )
)

PRICE_SUMMARY = f"""
SELECT count(*) AS games, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM ({CLEAN_CATALOG})"""

_ORDER_BY_ALL_COLUMNS = ", ".join(f"{name} NULLS FIRST" for name in CATALOG_COLUMNS)
DEDUPE_BY_KEY = f"""
SELECT *, count(*) OVER (PARTITION BY appid, name) AS copies
FROM game_catalog WHERE appid IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY appid, name ORDER BY {_ORDER_BY_ALL_COLUMNS}) = 1"""

_CONFLICTING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in CATALOG_COLUMNS
)
APPID_CONFLICTS = f"""
SELECT appid, count(*) AS row_count, count(DISTINCT row({COLUMNS})) AS versions, count(DISTINCT name) AS names,
       concat_ws(';', {_CONFLICTING_COLUMNS}) AS differing_columns
FROM game_catalog WHERE appid IS NOT NULL GROUP BY appid HAVING count(*) > 1"""


def _spelling_variants(source: str, column: str, within: str = "") -> str:
    return f"""
SELECT *, (sum(games) OVER form)::BIGINT AS merged_games,
       first_value({column}) OVER (form ORDER BY games DESC, {column}) AS preferred
FROM (SELECT {within} {column}, regexp_replace(trim(lower({column}), ' '), ' +', ' ', 'g') AS normal_form, count(*) AS games
      FROM {source} WHERE trim({column}, ' ') <> '' GROUP BY ALL)
WINDOW form AS (PARTITION BY {within} normal_form)
QUALIFY count(*) OVER form > 1"""


STUDIO_SPELLING_VARIANTS = _spelling_variants("game_catalog", "developer")

_LIST_TOKENS = """(SELECT list_column, unnest(string_split(text, ';')) AS token
    FROM game_catalog UNPIVOT (text FOR list_column IN (platforms, categories, genres, steamspy_tags)))"""
TOKEN_SPELLING_VARIANTS = _spelling_variants(
    _LIST_TOKENS, "token", within="list_column,"
)

DROP_NULL_KEYS = (
    "SELECT * FROM raw_catalog WHERE appid IS NOT NULL AND name IS NOT NULL"
)

DROP_INCOMPLETE_ROWS = "SELECT * FROM raw_catalog WHERE COLUMNS(*) IS NOT NULL"


def _select_from_raw(**columns: str) -> str:
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return f"SELECT row_id, appid, name, {select_list} FROM raw_catalog"


FILL_REQUIRED_AGE = _select_from_raw(required_age="coalesce(required_age, 0)")

FILL_UNKNOWN_STUDIO = _select_from_raw(
    developer="coalesce(developer, 'Unknown')",
    publisher="coalesce(publisher, 'Unknown')",
)

DEFAULT_PLATFORM = _select_from_raw(platforms="coalesce(platforms, 'windows')")

COERCE_RATINGS = _select_from_raw(
    positive_ratings=parse_review_count("positive_ratings"),
    negative_ratings=parse_review_count("negative_ratings"),
)

COERCE_PRICE = _select_from_raw(price=REPAIRED_PRICE)

CLAMP_PLAYTIME = _select_from_raw(average_playtime=CLAMPED_PLAYTIME)

PARSE_RELEASE_YEAR = _select_from_raw(
    release_date="release_date", release_year=RAW_YEAR
)

FILTER_YEAR_RANGE = (
    f"SELECT * FROM ({PARSE_RELEASE_YEAR}) WHERE release_year BETWEEN 1990 AND 2023"
)
