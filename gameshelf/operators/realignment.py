"""Realign CSV records whose fields were shifted right by an unquoted comma in a title or studio name.

Dates, flags, counts and owner ranges have recognizable patterns and serve as anchor fields. Their positions show
how many extra fields came from the title and how many from the two studio names combined. There is no anchor
between developer and publisher, so the split is chosen to yield names that also appear in valid records.
"""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.operators.cleaning import STUDIO_COLUMNS
from gameshelf.operators.lookup import lookup_join
from gameshelf.operators.records import with_problem
from gameshelf.schema import CATALOG_COLUMNS
from gameshelf.sources import csv_lines
from gameshelf.sources.scratch import scratch_table, snapshot

_EXPECTED_FIELD_COUNT = len(CATALOG_COLUMNS)
_COLUMN_INDEX = {name: index for index, name in enumerate(CATALOG_COLUMNS)}
_LINEAGE_COLUMNS = ("line_id", "file_name", "line_no", "field_count")

_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
_PATTERNS_AFTER_TITLE = {
    "release_date": r"[0-9]{1,4}([-/.][0-9]{1,4}){1,2}( [0-9:]+)?",
    "english": r"-?[0-9]",
}
_PATTERNS_AFTER_STUDIOS = {
    "required_age": r"[0-9]{1,2}",
    "achievements": _NUMBER_PATTERN,
    "positive_ratings": _NUMBER_PATTERN,
    "negative_ratings": _NUMBER_PATTERN,
    "average_playtime": _NUMBER_PATTERN,
    "median_playtime": _NUMBER_PATTERN,
    "owners": r"[0-9,]+ *- *[0-9,]+",
    "price": _NUMBER_PATTERN,
}

# A shift must reach this score and beat the unshifted record by as much, so one anomalous value cannot trigger it.
_MIN_ALIGNMENT_SCORE = 3


def _score_alignment(patterns: Mapping[str, str], shift: Column) -> Column:
    """Score the anchor fields at offset ``shift``: +1 per match, -1 per mismatch, 0 if empty or missing."""

    def score_field(name: str, pattern: str) -> Column:
        value = F.get("fields", shift + _COLUMN_INDEX[name])
        return (
            F.when(value.rlike(rf"\A *(?:{pattern}) *\z"), 1)
            .when(value != "", -1)
            .otherwise(0)
        )

    return reduce(
        add, (score_field(name, pattern) for name, pattern in patterns.items())
    )


def _best_shift(patterns: Mapping[str, str], max_shift: Column) -> Column:
    """Return the highest-scoring shift from 0 to ``max_shift``, preferring the smallest on ties."""

    def build_sort_key(shift: Column) -> Column:
        return F.struct(-_score_alignment(patterns, shift), shift.alias("shift"))

    return F.array_min(F.transform(F.sequence(F.lit(0), max_shift), build_sort_key))[
        "shift"
    ]


def _with_shifts(records_df: DataFrame) -> DataFrame:
    """Add each record's total ``shift``, or 0 if it needs no realignment."""
    # An exporter may have truncated a shifted record, so try every shift that keeps an anchor field in bounds.
    max_shift = F.greatest(
        F.col("field_count") - 1 - min(map(_COLUMN_INDEX.get, _PATTERNS_AFTER_STUDIOS)),
        F.lit(0),
    )
    is_malformed = F.col("problem").isNotNull()
    shift = F.col("shift")
    score_gain = _score_alignment(_PATTERNS_AFTER_STUDIOS, shift) - F.greatest(
        _score_alignment(_PATTERNS_AFTER_STUDIOS, F.lit(0)), F.lit(0)
    )
    return (
        records_df.withColumn(
            "fields", F.when(is_malformed, csv_lines.all_fields(F.col("line")))
        )
        .withColumn(
            "shift",
            F.when(is_malformed, _best_shift(_PATTERNS_AFTER_STUDIOS, max_shift)),
        )
        .withColumn(
            "shift",
            F.when((shift > 0) & (score_gain >= _MIN_ALIGNMENT_SCORE), shift).otherwise(
                0
            ),
        )
    )


def _concat_fields(start_index: Column, num_fields: Column) -> Column:
    return F.nullif(
        F.array_join(F.slice("fields", start_index + 1, num_fields), ","), F.lit("")
    )


def _split_studio_fields(shifted_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Split the fields between the language flag and the platforms into developer and publisher."""
    start_index = F.col("title_shift") + _COLUMN_INDEX["developer"]
    num_fields = F.col("shift") - F.col("title_shift") + 2
    split_point = F.col("cut")
    candidates_df = snapshot(
        shifted_df.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), num_fields - 1))
        ).select(
            "line_id",
            "cut",
            _concat_fields(start_index, split_point).alias("developer"),
            _concat_fields(start_index + split_point, num_fields - split_point).alias(
                "publisher"
            ),
        )
    )

    def extract_studio_names(df: DataFrame) -> DataFrame:
        return df.select(F.explode(F.array(*STUDIO_COLUMNS)).alias("studio"))

    candidate_names_df = snapshot(extract_studio_names(candidates_df).distinct())
    known_names_df = snapshot(
        lookup_join(
            extract_studio_names(valid_df), candidate_names_df, ["studio"], "left_semi"
        ).distinct()
    )
    for studio_col in STUDIO_COLUMNS:
        lookup_df = known_names_df.select(
            F.col("studio").alias(studio_col), F.lit(True).alias(f"known_{studio_col}")
        )
        candidates_df = lookup_join(candidates_df, lookup_df, [studio_col])

    unknown_name_count = reduce(
        add,
        (
            F.col(f"known_{studio_col}").isNull().cast("int")
            for studio_col in STUDIO_COLUMNS
        ),
    )
    # A comma inside a name is usually followed by a space, whereas a field delimiter is not.
    splits_inside_name = F.coalesce(F.col("publisher").startswith(" "), F.lit(False))
    best_split = F.min_by(
        F.struct(*STUDIO_COLUMNS),
        F.struct(unknown_name_count, splits_inside_name, split_point),
    )
    studios_df = (
        candidates_df.groupBy("line_id")
        .agg(best_split.alias("best"))
        .select("line_id", "best.*")
    )
    return shifted_df.join(studios_df, "line_id")


def _realigned_field(name: str) -> Column:
    if name in STUDIO_COLUMNS:
        return F.col(name)
    if name == "name":
        return _concat_fields(F.lit(_COLUMN_INDEX[name]), F.col("title_shift") + 1)
    shift = (
        F.lit(0)
        if name == "appid"
        else F.col("title_shift" if name in _PATTERNS_AFTER_TITLE else "shift")
    )
    return F.nullif(F.get("fields", shift + _COLUMN_INDEX[name]), F.lit(""))


def repair_shifted_records(lines_df: DataFrame) -> DataFrame:
    """Return every record with its lineage columns, a ``status``, the corrected ``shift`` and its 18 string fields.

    The status is ``realigned`` if fields were shifted back. Otherwise the fields are unchanged and the status is
    ``aligned``, ``cut_short`` or, if the record only has trailing fields after the price, ``extra_fields``.
    """
    records_df = scratch_table(
        _with_shifts(with_problem(csv_lines.split_records(lines_df))).drop("line")
    )

    field_count = F.col("field_count")
    status = (
        F.when(field_count < _EXPECTED_FIELD_COUNT, "cut_short")
        .when(field_count > _EXPECTED_FIELD_COUNT, "extra_fields")
        .otherwise("aligned")
    )
    unshifted_df = records_df.filter(F.col("shift") == 0).select(
        *_LINEAGE_COLUMNS, status.alias("status"), "shift", *CATALOG_COLUMNS
    )

    shifted_df = records_df.filter(F.col("shift") > 0).select(
        *_LINEAGE_COLUMNS,
        "fields",
        "shift",
        _best_shift(_PATTERNS_AFTER_TITLE, F.col("shift")).alias("title_shift"),
    )
    realigned_df = _split_studio_fields(
        shifted_df, records_df.filter(F.col("problem").isNull())
    ).select(
        *_LINEAGE_COLUMNS,
        F.lit("realigned").alias("status"),
        "shift",
        *(_realigned_field(name).alias(name) for name in CATALOG_COLUMNS),
    )
    return unshifted_df.unionByName(realigned_df)
