"""DuckDB reference SQL for the streaming jobs' results after all input has been processed."""

from gameshelf.plans.shared_sql import (
    COLUMNS,
    EXPLODED_GENRE,
    LATEST_UPDATES,
    CSV_RECORDS,
    cleaned_games,
    parse_decimal,
    popular,
    price_range,
    share,
    tier,
)

_IS_LATE = "(epoch_us(received_at) - epoch_us(changed_at) > 86400000000)"

STREAM_CSV_REPORTS = f"""
WITH records AS ({CSV_RECORDS})
SELECT report, value, count(*) AS count
FROM (SELECT 'genre_counts' AS report, unnest(string_split(genres, ';')) AS value FROM records
      UNION ALL SELECT 'platform_counts', unnest(string_split(platforms, ';')) FROM records
      UNION ALL SELECT 'price_ranges', {price_range(parse_decimal("price"))} FROM records
      UNION ALL SELECT 'release_years', substring(release_date, 1, 4) FROM records)
GROUP BY 1, 2"""

STREAM_CLEAN_CATALOG = cleaned_games()

STREAM_CURRENT_GAMES = f"SELECT {COLUMNS}, update_id, changed_at FROM ({LATEST_UPDATES}) WHERE NOT delisted"

STREAM_LIVE_GENRE_COUNTS = f"""
SELECT genre, count(*) AS games, count(*) FILTER ({popular()}) AS popular_games
FROM (SELECT *, {EXPLODED_GENRE} AS genre FROM ({STREAM_CURRENT_GAMES})) GROUP BY genre"""

STREAM_DAILY_UPDATES = f"""
SELECT make_timestamp(epoch_us(changed_at))::DATE AS day, count(DISTINCT update_id) AS updates,
       count(*) - updates AS redeliveries, count(DISTINCT appid) AS games,
       count(DISTINCT update_id) FILTER (delisted) AS delistings,
       count(DISTINCT update_id) FILTER ({_IS_LATE}) AS late_updates
FROM catalog_updates GROUP BY 1"""

_TIER = tier(share("coalesce(positive_ratings, 0)", "coalesce(negative_ratings, 0)"))
STREAM_TIER_CHANGES = f"""
SELECT update_id, appid, changed_at,
       lag(new_category) OVER (PARTITION BY appid ORDER BY changed_at, update_id) AS old_category, new_category
FROM (SELECT DISTINCT update_id, appid, changed_at, {_TIER} AS new_category
      FROM catalog_updates WHERE appid IS NOT NULL AND NOT delisted AND NOT {_IS_LATE})
QUALIFY old_category <> new_category"""
