"""DuckDB reference SQL for the CSV queries."""

from gameshelf.plans.reports_sql import GENRE_COUNTS
from gameshelf.plans.shared_sql import COLUMNS, CSV_RECORDS, cast_text, typed_columns
from gameshelf.schema import CATALOG_SCHEMA

CSV_SCAN = f"SELECT {typed_columns()} FROM ({CSV_RECORDS})"

_TYPE_MATCH_CASES = " ".join(
    f"WHEN count({cast_text('value', dtype)}) = count(value) THEN '{dtype}'"
    for dtype in ("int", "bigint", "double", "date")
)
_INFERRED_TYPE = (
    f"CASE WHEN count(value) = 0 THEN 'string' {_TYPE_MATCH_CASES} ELSE 'string' END"
)
CSV_SCHEMA_INFERENCE = f"""
WITH cells AS (FROM ({CSV_RECORDS}) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({COLUMNS})))
SELECT file_name, column_name, filled, inferred_type, overall_type
FROM (SELECT file_name, column_name, count(value) AS filled, {_INFERRED_TYPE} AS inferred_type FROM cells GROUP BY 1, 2)
JOIN (SELECT column_name, {_INFERRED_TYPE} AS overall_type FROM cells GROUP BY 1) USING (column_name)"""

_CAST_EXPRESSIONS = {
    field.name: cast_text(field.name, field.dataType.simpleString())
    for field in CATALOG_SCHEMA
}
_CAST_FAILURE_CASES = " ".join(
    f"WHEN {name} IS NOT NULL AND ({expr}) IS NULL THEN '{name}'"
    for name, expr in _CAST_EXPRESSIONS.items()
)
CSV_VALIDATED_LOAD = f"""
SELECT line_id, file_name, line_no, field_count,
       CASE WHEN field_count <> 18 THEN 'field_count' {_CAST_FAILURE_CASES}
            WHEN appid IS NULL OR name IS NULL THEN 'missing_key' END AS problem
FROM ({CSV_RECORDS})"""

CSV_EXPORT = (
    "SELECT nullif(COLUMNS(* EXCLUDE (price))::VARCHAR, ''), price FROM game_catalog"
)

CSV_SINK = (
    f"SELECT nullif(genre, '') AS genre, count::VARCHAR AS count FROM ({GENRE_COUNTS})"
)
