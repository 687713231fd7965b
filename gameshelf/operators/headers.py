"""Map CSV fields to catalog columns using each file's header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.lists import SEPARATOR
from gameshelf.operators.lookup import lookup_join
from gameshelf.schema import CATALOG_COLUMNS, LINEAGE_COLUMNS
from gameshelf.sources.csv_lines import all_fields


def detect_file_layouts(lines: DataFrame) -> DataFrame:
    """Return the ``header_id`` (first non-blank line) and column indexes (``places``) for each ``file_name``.

    Header matching ignores case, surrounding spaces and a byte order mark. ``bad_columns`` lists missing or
    duplicated columns and is null for files with a valid header.
    """
    first_line = F.min(F.struct("line_no", "line_id", "line")).alias("header")
    headers = _drop_blank_lines(lines).groupBy("file_name").agg(first_line)
    fields = all_fields(F.regexp_replace("header.line", "^\ufeff", ""))
    normalized_headers = headers.withColumn(
        "names", F.transform(fields, lambda field: F.lower(F.trim(field)))
    )

    def is_missing_or_duplicated(column: Column) -> Column:
        return F.size("names") - F.size(F.array_remove("names", column)) != 1

    expected_cols = F.lit(list(CATALOG_COLUMNS))
    return normalized_headers.select(
        "file_name",
        F.col("header.line_id").alias("header_id"),
        F.transform(
            expected_cols,
            lambda column: F.array_position("names", column).cast("int") - 1,
        ).alias("places"),
        F.nullif(
            F.array_join(F.filter(expected_cols, is_missing_or_duplicated), SEPARATOR),
            F.lit(""),
        ).alias("bad_columns"),
    )


def refused_files(layouts: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``bad_columns`` of files rejected for an invalid header."""
    return layouts.filter(F.col("bad_columns").isNotNull()).select(
        "file_name", "bad_columns"
    )


def parse_records_by_header(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return each record's lineage, its file's ``bad_columns`` and the 18 fields as strings (null if empty or missing).

    A rejected file has no recognized header, so all its non-blank lines are returned with every field set to null.
    """
    has_valid_header = F.col("bad_columns").isNull()
    lines_with_layout = lookup_join(_drop_blank_lines(lines), layouts, ["file_name"])
    records = lines_with_layout.filter(
        ~has_valid_header | (F.col("line_id") != F.col("header_id"))
    )
    fields = (
        F.nullif(F.get("fields", F.col("places")[i]), F.lit("")).alias(name)
        for i, name in enumerate(CATALOG_COLUMNS)
    )
    # The explode blocks predicate pushdown, so each line is split once rather than again for every downstream filter.
    parsed = records.withColumn(
        "fields",
        F.explode_outer(F.array(F.when(has_valid_header, all_fields(F.col("line"))))),
    )
    return parsed.select(*LINEAGE_COLUMNS, "bad_columns", *fields)


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.trim("line") != "")
