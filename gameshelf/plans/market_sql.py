"""DuckDB reference SQL for the market analyses."""

from itertools import combinations

from gameshelf.plans.shared_sql import (
    ACHIEVEMENT_BAND,
    CLAMPED_PLAYTIME,
    EXPLODED_GENRE,
    GAMES_WITH_OWNER_BOUNDS,
    RELEASE_YEAR_IN_RANGE,
    cleaned_games,
    popular,
    price_range,
    share,
    tier,
    token_set,
)

_POOLED_SHARE = share("sum(positive_ratings)", "sum(negative_ratings)")
_POPULAR_GAME_COUNT = f"count(*) FILTER ({popular()})"

TOP_OWNERS_NUMERIC = f"""
SELECT *, (rank() OVER (ORDER BY owners_low DESC, owners_high DESC))::INT AS place
FROM (SELECT DISTINCT ON (appid, name) appid, name, owners_low, owners_high FROM ({GAMES_WITH_OWNER_BOUNDS})
      WHERE appid IS NOT NULL AND name IS NOT NULL AND owners_low IS NOT NULL
      ORDER BY owners_low DESC, owners_high DESC)
QUALIFY place <= 10"""

OWNER_PLAYTIME_STATS = f"""
SELECT owners_low, owners_high, count(*) AS games, count(playtime) AS timed_games, avg(playtime) AS mean_playtime,
       quantile_cont(playtime, 0.5) AS p50_playtime, quantile_cont(playtime, 0.9) AS p90_playtime
FROM (SELECT *, {CLAMPED_PLAYTIME} AS playtime FROM ({GAMES_WITH_OWNER_BOUNDS})) GROUP BY 1, 2"""

ACHIEVEMENT_RATING_BANDS = f"""
SELECT {ACHIEVEMENT_BAND} AS band_from,
       count(*) AS games, count({share()}) AS rated_games, {_POOLED_SHARE} AS pooled_share,
       avg({share()}) AS mean_share, {_POPULAR_GAME_COUNT} AS popular_games
FROM game_catalog WHERE achievements >= 0 AND positive_ratings >= 0 AND negative_ratings >= 0 GROUP BY 1"""

_MEASURES = (
    "achievements",
    "average_playtime",
    "negative_ratings",
    "owners",
    "positive_ratings",
    "price",
)
_RANKS = ", ".join(
    f"rank() OVER (ORDER BY {name}) + (count(*) OVER (PARTITION BY {name}) - 1) / 2 AS rank_{name}"
    for name in _MEASURES
)
METRIC_CORRELATIONS = f"""
WITH measured AS (SELECT achievements, average_playtime, negative_ratings, owners_low AS owners, positive_ratings, price
                  FROM ({GAMES_WITH_OWNER_BOUNDS})),
     ranked AS (SELECT *, {_RANKS} FROM (FROM measured WHERE COLUMNS(*) IS NOT NULL AND isfinite(price)))
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS games, nullif(corr({a}, {b}), 'NaN') AS pearson,
               nullif(corr(rank_{a}, rank_{b}), 'NaN') AS spearman FROM ranked"""
    for a, b in combinations(_MEASURES, 2)
)

CLEANED_CATALOG_CUBE = f"""
SELECT release_year, price_range, rating_category, count(*) AS games, count(DISTINCT developer) AS developers,
       avg(price) AS avg_price
FROM (SELECT *, {price_range()} AS price_range, {tier(share())} AS rating_category FROM ({cleaned_games()}))
GROUP BY CUBE (release_year, price_range, rating_category) HAVING count(*) > 0"""

GENRE_POPULARITY = f"""
WITH rated AS (FROM game_catalog WHERE positive_ratings >= 0 AND negative_ratings >= 0)
SELECT genre, count(*) AS games, {_POPULAR_GAME_COUNT} AS popular_games, popular_games / games AS popular_share,
       popular_share / (SELECT nullif(avg({popular()}::INT), 0) FROM rated) AS lift, {_POOLED_SHARE} AS positive_share
FROM (SELECT *, {EXPLODED_GENRE} AS genre FROM rated) GROUP BY genre"""

_RELEASES_CTE = f"""releases AS (
    SELECT *, year(release_date)::INT AS release_year, count(*) OVER (PARTITION BY year(release_date)) AS released
    FROM game_catalog WHERE {RELEASE_YEAR_IN_RANGE})"""

GENRE_YEAR_TRENDS = f"""
WITH {_RELEASES_CTE},
     counts AS (SELECT release_year, genre, count(*) AS games, count(*) / min(released) AS share
                FROM (SELECT *, {EXPLODED_GENRE} AS genre FROM releases) GROUP BY 1, 2)
SELECT now.*, (rank() OVER (PARTITION BY now.release_year ORDER BY now.games DESC))::INT AS place,
       coalesce(earlier.games, 0) AS previous_games, (now.games - earlier.games) / earlier.games AS growth
FROM counts now LEFT JOIN counts earlier ON earlier.genre = now.genre AND earlier.release_year = now.release_year - 1"""

_PLATFORM_SET = token_set("lower(coalesce(platforms, 'windows'))")
PLATFORM_SUPPORT_BY_YEAR = f"""
WITH {_RELEASES_CTE}
SELECT release_year, platform, count(*) AS games, count(*) FILTER (systems = 1) AS exclusives,
       count(*) / min(released) AS share,
       (sum(count(*)) OVER (PARTITION BY platform ORDER BY release_year))::BIGINT AS games_to_date
FROM (SELECT *, unnest({_PLATFORM_SET}) AS platform, len({_PLATFORM_SET}) AS systems FROM releases) GROUP BY 1, 2"""

TOP_GAMES_PER_GENRE = f"""
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY best DESC, appid, name))::INT AS place, appid, name,
       best AS positive_ratings
FROM (SELECT genre, appid, name, max(positive_ratings) AS best FROM (SELECT *, {EXPLODED_GENRE} AS genre FROM game_catalog)
      WHERE appid IS NOT NULL AND name IS NOT NULL AND positive_ratings IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10"""

GENRE_PRICE_POSITION = f"""
SELECT appid, name, genre, price, median(price) OVER peers AS genre_median,
       (rank() OVER (peers ORDER BY price) - 1) / count(*) OVER peers AS cheaper_share
FROM (SELECT *, {EXPLODED_GENRE} AS genre FROM game_catalog WHERE price > 0 AND isfinite(price))
WINDOW peers AS (PARTITION BY genre)"""

DEVELOPER_SCORECARD = f"""
WITH credited AS (SELECT *, unnest({token_set("coalesce(developer, 'Unknown')")}) AS studio FROM game_catalog),
     main AS (SELECT studio, genre AS main_genre FROM (SELECT studio, {EXPLODED_GENRE} AS genre FROM credited) GROUP BY 1, 2
              QUALIFY row_number() OVER (PARTITION BY studio ORDER BY count(*) DESC, genre) = 1)
SELECT studio, count(*) AS games, count(DISTINCT publisher) AS publishers, min(release_date) AS first_release,
       max(release_date) AS last_release, avg(price) FILTER (price >= 0 AND isfinite(price)) AS avg_price,
       {_POPULAR_GAME_COUNT} AS popular_games, min(main_genre) AS main_genre
FROM credited LEFT JOIN main USING (studio) GROUP BY studio"""

PUBLISHER_OWNER_SHARE = f"""
WITH per_game AS (SELECT coalesce(publisher, 'Unknown') AS publisher, appid,
                         max((owners_low + owners_high) / 2) AS owned
                  FROM ({GAMES_WITH_OWNER_BOUNDS}) WHERE appid IS NOT NULL AND owners_low IS NOT NULL GROUP BY 1, 2)
SELECT *, rank() OVER biggest AS place, est_owners / nullif(sum(est_owners) OVER (), 0) AS share,
       sum(est_owners) OVER biggest / nullif(sum(est_owners) OVER (), 0) AS cumulative_share
FROM (SELECT publisher, count(*) AS games, sum(owned) AS est_owners FROM per_game GROUP BY publisher)
WINDOW biggest AS (ORDER BY est_owners DESC)"""

DEVELOPER_RELEASE_HISTORY = f"""
SELECT *, row_number() OVER history AS release_no,
       (release_date - lag(release_date) OVER history)::INT AS days_since_previous,
       (sum(label) OVER history - label)::BIGINT AS earlier_popular
FROM (SELECT developer, appid, min(release_date) AS release_date, max({popular()}::INT) AS label
      FROM game_catalog WHERE developer IS NOT NULL AND appid IS NOT NULL AND {RELEASE_YEAR_IN_RANGE} GROUP BY 1, 2)
WINDOW history AS (PARTITION BY developer ORDER BY release_date, appid)"""

TAG_PAIRS = f"""
WITH tagged AS (SELECT listing, unnest({token_set("lower(steamspy_tags)")}) AS tag, {popular()} AS popular
                FROM (SELECT *, row_number() OVER () AS listing FROM game_catalog)),
     counted AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY tag) AS listings FROM tagged)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS games, min(a.listings) AS games_a, min(b.listings) AS games_b,
       games * (SELECT count(DISTINCT listing) FROM counted) / (games_a * games_b) AS lift,
       count(*) FILTER (a.popular) AS popular_games
FROM counted a JOIN counted b ON a.listing = b.listing AND a.tag < b.tag GROUP BY 1, 2"""
