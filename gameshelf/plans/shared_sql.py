"""DuckDB SQL expressions and subqueries shared by the ``*_sql`` modules."""

from gameshelf.schema import CATALOG_SCHEMA, CATALOG_COLUMNS

COLUMNS = ", ".join(CATALOG_COLUMNS)


def parse_decimal(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite DOUBLE, or NULL if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def cast_text(expr: str, dtype: str) -> str:
    """Return SQL that casts a string to a catalog column type, or NULL if invalid."""
    if dtype == "string":
        return expr
    if dtype == "double":
        return parse_decimal(expr)
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}" if dtype == "date" else " *[+-]?[0-9]+ *"
    year_check = f" AND {expr} NOT LIKE '0000%'" if dtype == "date" else ""
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}'){year_check} THEN TRY_CAST({expr} AS {dtype}) END"


def typed_columns(string_columns: tuple[str, ...] = ()) -> str:
    """Return a select list that casts fields to the catalog schema, leaving ``string_columns`` as strings."""
    dtypes = {
        field.name: (
            "string" if field.name in string_columns else field.dataType.simpleString()
        )
        for field in CATALOG_SCHEMA
    }
    return ", ".join(
        f"{cast_text(name, dtype)} AS {name}" for name, dtype in dtypes.items()
    )


def parse_review_count(expr: str) -> str:
    """Return SQL that parses a string as an integer review count, defaulting to 0."""
    return f"coalesce({cast_text(expr, 'bigint')}, TRY_CAST(trunc({parse_decimal(expr)}) AS BIGINT), 0)"


def tokens(expr: str) -> str:
    """Return SQL that splits a semicolon-delimited string into nonempty tokens."""
    return f"list_filter(string_split({expr}, ';'), lambda token: token <> '')"


def token_set(expr: str) -> str:
    """Return SQL that splits a semicolon-delimited string into distinct nonempty tokens."""
    return f"list_distinct({tokens(expr)})"


def popular(
    positive: str = "positive_ratings", negative: str = "negative_ratings"
) -> str:
    """Return a SQL predicate for a positive-to-negative review ratio above 10, false if the ratio is undefined."""
    return f"coalesce({positive} / nullif({negative}, 0) > 10, false)"


def share(
    positive: str = "positive_ratings", negative: str = "negative_ratings"
) -> str:
    """Return SQL for the share of reviews that are positive."""
    return f"({positive} / nullif({positive}::DOUBLE + {negative}, 0))"


def tier(ratio: str) -> str:
    """Return SQL that maps a positive review share to a review tier."""
    return f"""CASE WHEN {ratio} >= 0.95 THEN '好评如潮' WHEN {ratio} >= 0.8 THEN '特别好评'
        WHEN {ratio} >= 0.7 THEN '多半好评' WHEN {ratio} >= 0.4 THEN '褒贬不一'
        WHEN {ratio} >= 0.2 THEN '多半差评' ELSE '差评如潮' END"""


def price_range(price: str = "price") -> str:
    """Return SQL that buckets a price into a price range."""
    return f"CASE WHEN {price} <= 10 THEN '0-10' WHEN {price} <= 50 THEN '10-50' ELSE '50+' END"


def scaled(expr: str) -> str:
    """Return SQL that divides a value by its sample standard deviation over all rows, or 0 if undefined."""
    return f"coalesce({expr} / nullif(stddev_samp({expr}) OVER (), 0), 0)"


def frequency_index(table: str, column: str) -> str:
    """Return SQL for a column's values with ``occurrences``, index ``idx``, one-hot ``slot`` and cardinality ``k``."""
    return f"""SELECT *, nullif(idx, k - 1) AS slot FROM (
        SELECT {column}, count(*) AS occurrences, (count(*) OVER ())::INT AS k,
               (row_number() OVER (ORDER BY count(*) DESC, {column}) - 1)::INT AS idx
        FROM {table} GROUP BY {column})"""


EXPLODED_GENRE = f"unnest({token_set('lower(genres)')})"
RELEASE_YEAR_IN_RANGE = "year(release_date) BETWEEN 1990 AND 2023"
RAW_YEAR = f"year({cast_text('release_date', 'date')})::INT"
REVIEW_TOTAL = "TRY_CAST(positive_ratings::HUGEINT + negative_ratings AS BIGINT)"
CLAMPED_PLAYTIME = "if(average_playtime IS NULL, NULL, least(greatest(average_playtime, 0), 100000))::DOUBLE"
REPAIRED_PRICE = f"greatest({parse_decimal('price')}, 0)"
ACHIEVEMENT_BAND = """CASE WHEN achievements = 0 THEN 0
    WHEN achievements > 0 THEN rpad('1', length(achievements::VARCHAR)::INT, '0')::BIGINT END"""

GAMES_WITH_OWNER_BOUNDS = """
SELECT * EXCLUDE (low, high), if(low <= high, low, NULL) AS owners_low, if(low <= high, high, NULL) AS owners_high
FROM (SELECT *, TRY_CAST(regexp_extract(owners, '^([0-9]{1,12})-([0-9]{1,12})$', 1) AS BIGINT) AS low,
                TRY_CAST(regexp_extract(owners, '^([0-9]{1,12})-([0-9]{1,12})$', 2) AS BIGINT) AS high
      FROM game_catalog)"""

_FIELDS = ", ".join(
    f"nullif(fields[{index}], '') AS {name}"
    for index, name in enumerate(CATALOG_COLUMNS, 1)
)
CSV_RECORDS = f"""
SELECT line_id, file_name, line_no, len(fields)::INT AS field_count, {_FIELDS}
FROM (SELECT *, list_transform(
                  regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                  lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
      FROM catalog_lines WHERE line_no <> 1 AND trim(line, ' ') <> '')"""


def deduplicated_games(table: str = "raw_catalog") -> str:
    """Return SQL that deduplicates games, keeping the first row, then drops invalid or out-of-range release dates."""
    return f"""
SELECT *, {RAW_YEAR} AS release_year
FROM (SELECT * FROM {table} WHERE appid IS NOT NULL AND name IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY appid, name ORDER BY row_id) = 1)
WHERE {RAW_YEAR} BETWEEN 1990 AND 2023"""


def cleaned_games(table: str = "raw_catalog") -> str:
    """Return SQL for the deduplicated games with defaults filled, numbers parsed, and price and playtime clamped."""
    return f"""
SELECT * EXCLUDE (row_id) REPLACE (
    coalesce(required_age, 0) AS required_age, coalesce(platforms, 'windows') AS platforms,
    coalesce(developer, 'Unknown') AS developer, coalesce(publisher, 'Unknown') AS publisher,
    {parse_review_count("positive_ratings")} AS positive_ratings, {parse_review_count("negative_ratings")} AS negative_ratings,
    {REPAIRED_PRICE} AS price, {CLAMPED_PLAYTIME} AS average_playtime)
FROM ({deduplicated_games(table)})"""


LATEST_UPDATES = """
SELECT * FROM catalog_updates WHERE appid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY changed_at DESC, update_id DESC) = 1"""
