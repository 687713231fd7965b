"""Expected results of the batch queries on the update feed, expressed in DuckDB SQL."""

from gameshelf.plans.shared_sql import COLUMNS, LATEST_UPDATES, price_range
from gameshelf.schema import CATALOG_COLUMNS

CATALOG_UPSERT = f"""
WITH latest AS ({LATEST_UPDATES})
SELECT {COLUMNS} FROM game_catalog ANTI JOIN latest USING (appid)
UNION ALL SELECT {COLUMNS} FROM latest WHERE NOT delisted"""

INCREMENTAL_DEVELOPER_REPORT = f"""
SELECT developer, count(*) AS count, avg(price) FILTER (isfinite(price)) AS avg_price
FROM ({CATALOG_UPSERT}) GROUP BY developer"""

PRICE_HISTORY = """
WITH points AS (SELECT * FROM catalog_updates WHERE appid IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY appid, changed_at ORDER BY update_id DESC) = 1),
     turns AS (SELECT * FROM points WINDOW game AS (PARTITION BY appid ORDER BY changed_at)
               QUALIFY delisted OR lag(delisted, 1, true) OVER game OR price IS DISTINCT FROM lag(price) OVER game)
SELECT appid, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY appid ORDER BY changed_at) AS valid_to, price
FROM turns QUALIFY NOT delisted"""

_CHANGED_COLUMNS_SQL = ", ".join(
    f"if(bool_or(g.{name} IS DISTINCT FROM u.{name}), '{name}', NULL)"
    for name in CATALOG_COLUMNS
)
CATALOG_CHANGES = f"""
SELECT appid,
       CASE WHEN NOT known THEN if(delisted, 'never_listed', 'added') WHEN delisted THEN 'removed'
            WHEN differing <> '' THEN 'changed' ELSE 'unchanged' END AS status,
       if(status = 'changed', differing, NULL) AS changed_columns
FROM (SELECT u.appid, u.delisted, count(g.appid) > 0 AS known, concat_ws(';', {_CHANGED_COLUMNS_SQL}) AS differing
      FROM ({LATEST_UPDATES}) u LEFT JOIN game_catalog g ON g.appid = u.appid GROUP BY 1, 2)"""

MONTH_END_PRICE_RANGES = f"""
WITH feed AS (SELECT *, date_trunc('month', make_timestamp(epoch_us(changed_at)))::DATE AS changed_in
              FROM catalog_updates WHERE appid IS NOT NULL),
     months AS (SELECT DISTINCT changed_in AS month_start FROM feed),
     latest AS (SELECT * FROM months JOIN feed ON changed_in <= month_start
                QUALIFY row_number() OVER (PARTITION BY month_start, appid
                                           ORDER BY changed_at DESC, update_id DESC) = 1),
     opening AS (SELECT appid, price, unnest((SELECT list(month_start) FROM months)) AS month_start FROM game_catalog)
SELECT month_start, {price_range()} AS price_range, count(*) AS count
FROM (SELECT month_start, price FROM opening ANTI JOIN latest USING (month_start, appid)
      UNION ALL SELECT month_start, price FROM latest WHERE NOT delisted)
GROUP BY 1, 2"""
