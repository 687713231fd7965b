"""DuckDB reference SQL for the feature engineering queries."""

from gameshelf.plans.shared_sql import (
    ACHIEVEMENT_BAND,
    CLAMPED_PLAYTIME,
    COLUMNS,
    EXPLODED_GENRE,
    CSV_RECORDS,
    REVIEW_TOTAL,
    cleaned_games,
    parse_decimal,
    frequency_index,
    popular,
    price_range,
    scaled,
    share,
    tier,
    tokens,
    typed_columns,
)
from gameshelf.schema import UNPARSED_COLUMNS

_RATING_FEATURES = f"""{REVIEW_TOTAL} AS total_ratings, {share()} AS rating_ratio,
    {tier(share())} AS rating_category, {popular()}::INT AS label"""
_TOKENS = tokens("lower(genres)")
_PLATFORM_INDEX_CTE = f"platform_index AS ({frequency_index('games', 'platforms')})"
_CLEANED_GAMES_CTE = f"WITH games AS ({cleaned_games()}), {_PLATFORM_INDEX_CTE}"

FEATURE_TABLE = f"""
WITH raw AS (SELECT line_id AS row_id, {typed_columns(UNPARSED_COLUMNS)} FROM ({CSV_RECORDS})),
     games AS ({cleaned_games("raw")}), {_PLATFORM_INDEX_CTE}
SELECT {COLUMNS}, release_year, {_RATING_FEATURES}, idx AS platforms_index, slot AS platform_slot,
       {scaled("average_playtime")} AS scaled_playtime, k + 2 AS feature_count
FROM games JOIN platform_index USING (platforms) WHERE average_playtime IS NOT NULL"""

_SELECT_FEATURE_INPUTS = f"SELECT appid, name, coalesce(platforms, 'windows') AS platforms, {CLAMPED_PLAYTIME} AS playtime"
NEW_RELEASE_FEATURES = f"""
WITH games AS ({_SELECT_FEATURE_INPUTS} FROM game_catalog), {_PLATFORM_INDEX_CTE},
     scale AS (SELECT coalesce(avg(playtime), 0) AS mean, coalesce(1 / nullif(stddev_samp(playtime), 0), 0) AS factor
               FROM games)
SELECT appid, name, idx AS platforms_index, playtime * (SELECT factor FROM scale) AS scaled_playtime,
       (playtime - (SELECT mean FROM scale)) * (SELECT factor FROM scale) AS centred_playtime,
       idx IS NOT NULL AND playtime IS NOT NULL AS usable
FROM ({_SELECT_FEATURE_INPUTS} FROM new_releases) LEFT JOIN platform_index USING (platforms)"""

NEW_RELEASE_DRIFT = f"""
WITH games AS (SELECT *, false AS is_new FROM game_catalog UNION ALL SELECT *, true FROM new_releases),
     features AS (SELECT is_new, 'genre' AS feature, {EXPLODED_GENRE} AS value FROM games
                  UNION ALL SELECT is_new, 'platforms', coalesce(platforms, 'windows') FROM games
                  UNION ALL SELECT is_new, 'price_range', {price_range()} FROM games
                  UNION ALL SELECT is_new, 'achievement_band', ({ACHIEVEMENT_BAND})::VARCHAR FROM games),
     shares AS (SELECT *, catalog_games / nullif(sum(catalog_games) OVER (PARTITION BY feature), 0) AS catalog_share,
                       new_games / nullif(sum(new_games) OVER (PARTITION BY feature), 0) AS new_share
                FROM (SELECT feature, value, count(*) FILTER (NOT is_new) AS catalog_games,
                             count(*) FILTER (is_new) AS new_games FROM features GROUP BY 1, 2))
SELECT *, sum(abs(catalog_share - new_share)) OVER (PARTITION BY feature) / 2 AS distance FROM shares"""

RATING_FEATURES = f"""
SELECT appid, name, {_RATING_FEATURES}
FROM (SELECT appid, name, coalesce(positive_ratings, 0) AS positive_ratings,
             coalesce(negative_ratings, 0) AS negative_ratings FROM game_catalog)"""

GENRE_ENCODING = f"""
WITH genre_rows AS (SELECT unnest({_TOKENS}) AS genre FROM game_catalog
                    WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(price))
SELECT genre, occurrences, idx AS genre_index, slot, k - 1 AS slot_count
FROM ({frequency_index("genre_rows", "genre")})"""

_GENRE_ROWS_CTE = f"""
WITH genre_rows AS (
         SELECT row_id, unnest(range(1, len({_TOKENS}) + 1))::INT AS genre_no, unnest({_TOKENS}) AS genre, appid, name,
                {popular(parse_decimal("positive_ratings"), parse_decimal("negative_ratings"))}::INT AS label,
                {parse_decimal("price")} AS price, achievements::DOUBLE AS achievements
         FROM raw_catalog WHERE COLUMNS(*) IS NOT NULL),
     indexed AS (FROM genre_rows JOIN ({frequency_index("genre_rows", "genre")}) USING (genre)),
     usable AS (FROM indexed WHERE price IS NOT NULL),
     deviations AS (SELECT slot, (SELECT stddev_samp((idx = slots.slot)::INT) FROM usable) AS deviation
                    FROM (SELECT DISTINCT slot FROM usable) slots),
     features AS (SELECT *, coalesce(1 / nullif(deviation, 0), 0) AS scaled_genre, {scaled("price")} AS scaled_price,
                         {scaled("achievements")} AS scaled_achievements
                  FROM usable LEFT JOIN deviations USING (slot))"""

MODEL_FEATURES = f"""{_GENRE_ROWS_CTE}
SELECT row_id, genre_no, genre, label, slot AS genre_slot, scaled_genre, scaled_price, scaled_achievements,
       k + 1 AS feature_count
FROM features"""

EXPLODE_GENRES = f"{_GENRE_ROWS_CTE} SELECT row_id, genre_no, genre, appid, name, label FROM genre_rows"

INDEX_GENRES = (
    f"{_GENRE_ROWS_CTE} SELECT row_id, genre_no, genre, idx AS genre_index FROM indexed"
)

ONEHOT_GENRES = f"{_GENRE_ROWS_CTE} SELECT row_id, genre_no, genre, slot, k - 1 AS slot_count FROM indexed"


def _nonzero_entries(key_columns: str, indices: str, values: str, source: str) -> str:
    entries = f"SELECT {key_columns}, unnest([{indices}]) AS slot, unnest([{values}]::DOUBLE[]) AS value FROM {source}"
    return f"SELECT * FROM ({entries}) WHERE slot IS NOT NULL AND value <> 0"


ASSEMBLE_MODEL_FEATURES = _GENRE_ROWS_CTE + _nonzero_entries(
    "row_id, genre_no", "slot, k - 1, k", "1, price, achievements", "features"
)

SCALE_MODEL_FEATURES = _GENRE_ROWS_CTE + _nonzero_entries(
    "row_id, genre_no",
    "slot, k - 1, k",
    "scaled_genre, scaled_price, scaled_achievements",
    "features",
)

_GAMES_WITH_PLAYTIME = f"""(SELECT *, {scaled("average_playtime")} AS scaled_playtime
    FROM games JOIN platform_index USING (platforms) WHERE average_playtime IS NOT NULL)"""

ASSEMBLE_CATALOG_FEATURES = _CLEANED_GAMES_CTE + _nonzero_entries(
    "appid, name",
    "0, 1, 2, 3 + slot",
    f"scaled_playtime, price, coalesce({REVIEW_TOTAL}, 'NaN'::DOUBLE), 1",
    _GAMES_WITH_PLAYTIME,
)

SCALE_PLAYTIME = f"{_CLEANED_GAMES_CTE} SELECT appid, name, average_playtime, scaled_playtime FROM {_GAMES_WITH_PLAYTIME}"

VECTORIZE_PLAYTIME = f"{_CLEANED_GAMES_CTE} SELECT appid, name, [average_playtime]::VARCHAR AS average_playtime_vec FROM {_GAMES_WITH_PLAYTIME}"

INDEX_PLATFORMS = f"""{_CLEANED_GAMES_CTE}
SELECT appid, name, platforms, idx AS platforms_index FROM games JOIN platform_index USING (platforms)"""

ONEHOT_PLATFORMS = f"""{_CLEANED_GAMES_CTE}
SELECT appid, name, platforms, slot, k - 1 AS slot_count FROM games JOIN platform_index USING (platforms)"""

_SELECT_REVIEWS = "SELECT appid, name, positive_ratings, negative_ratings"

TOTAL_RATINGS = f"{_SELECT_REVIEWS}, {REVIEW_TOTAL} AS total_ratings FROM game_catalog"

POSITIVE_SHARE = f"{_SELECT_REVIEWS}, {share()} AS rating_ratio FROM game_catalog"

RATING_CATEGORY = (
    f"{_SELECT_REVIEWS}, {tier(share())} AS rating_category FROM game_catalog"
)

POPULARITY_LABEL = f"{_SELECT_REVIEWS}, {popular()}::INT AS label FROM game_catalog"

CAST_NUMERIC_FEATURES = f"""
SELECT row_id, {parse_decimal("price")} AS price, achievements::DOUBLE AS achievements FROM raw_catalog"""

TOKENIZE_GENRES = f"""
SELECT row_id, trim(regexp_replace(lower(genres), ';+', ';', 'g'), ';') AS genres, len({_TOKENS})::INT AS genre_count
FROM raw_catalog"""
