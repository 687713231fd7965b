"""Data quality checks: per-row cleaning outcomes, duplicate IDs and spelling variants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.listing import MAX_PLAYTIME, RELEASE_YEARS
from gameshelf.functions.lists import SEPARATOR, split_list
from gameshelf.functions.parsing import has_fraction, parse_decimal, whole_part
from gameshelf.operators import cleaning
from gameshelf.operators.lookup import lookup_join
from gameshelf.schema import GAME_KEY, LIST_COLUMNS
from gameshelf.sources.scratch import snapshot

KEPT = "kept"
CLEANING_OUTCOMES = ("null_key", "duplicate", "bad_date", "year_range", KEPT)


def with_cleaning_rule(
    raw_df: DataFrame, position: str, year_range: tuple[int, int] = RELEASE_YEARS
) -> DataFrame:
    """Add a ``rule`` column with the first cleaning rule that drops the row, or ``kept`` if none does."""
    grouped_by_key = cleaning.drop_null_keys(raw_df).groupBy(*GAME_KEY)
    key_stats_df = grouped_by_key.agg(
        F.min(position).alias("_first"), F.count("*").alias("copies")
    )
    duplicate_keys_df = snapshot(
        key_stats_df.filter(F.col("copies") > 1).drop("copies")
    )
    year = cleaning.release_year()
    rule = (
        F.when(F.col("appid").isNull() | F.col("name").isNull(), "null_key")
        .when(F.col(position) > F.col("_first"), "duplicate")
        .when(year.isNull(), "bad_date")
        .when(~year.between(*year_range), "year_range")
        .otherwise(KEPT)
    )
    return lookup_join(raw_df, duplicate_keys_df, GAME_KEY).select(
        *raw_df.columns, rule.alias("rule")
    )


def _build_repair_conditions(max_playtime: int) -> dict[str, Column]:
    imputed_cols = ("required_age", *cleaning.STUDIO_COLUMNS, "platforms")
    rating_strings = {
        name: F.col(name).cast("string") for name in cleaning.RATING_COLUMNS
    }
    return {
        **{name: F.col(name).isNull() for name in imputed_cols},
        **{
            name: whole_part(text).isNull() | has_fraction(text)
            for name, text in rating_strings.items()
        },
        "price": F.coalesce(
            parse_decimal(F.col("price").cast("string")) < 0, F.lit(True)
        ),
        "average_playtime": ~F.col("average_playtime").between(0, max_playtime),
        "no_playtime": F.col("average_playtime").isNull(),
    }


def count_rules(labeled_df: DataFrame, max_playtime: int = MAX_PLAYTIME) -> DataFrame:
    """Count the rows from ``with_cleaning_rule`` by outcome, and the kept rows by each repair they need.

    Each repair is named after its column. ``no_playtime`` counts kept rows that the feature table will exclude.
    """
    rule = F.col("rule")
    conditions = {
        **{outcome: rule == outcome for outcome in CLEANING_OUTCOMES},
        **{
            name: (rule == KEPT) & needs_repair
            for name, needs_repair in _build_repair_conditions(max_playtime).items()
        },
    }
    counts_df = labeled_df.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return counts_df.unpivot([], list(conditions), "rule", "row_count")


def appid_conflicts(games: DataFrame) -> DataFrame:
    """Return each duplicate appid with its row count, distinct version and name counts, and conflicting columns.

    Duplicates are detected from the ID column alone, so only their rows are shuffled with all columns.
    """
    id_counts_df = games.filter(F.col("appid").isNotNull()).groupBy("appid").count()
    duplicate_ids_df = snapshot(id_counts_df.filter(F.col("count") > 1).select("appid"))
    versions_df = (
        lookup_join(games, duplicate_ids_df, ["appid"], "left_semi")
        .groupBy(*games.columns)
        .count()
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    conflicting_cols = (
        F.when(has_conflict(name), name) for name in games.columns if name != "appid"
    )
    return versions_df.groupBy("appid").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("versions"),
        F.count_distinct("name").alias("names"),
        F.concat_ws(SEPARATOR, *conflicting_cols).alias("differing_columns"),
    )


def spelling_variants(
    games: DataFrame, column: str = "developer", group_cols: Sequence[str] = ()
) -> DataFrame:
    """Find names that differ only in case or spacing, with the most frequent spelling as ``preferred``.

    Names are compared only within the groups defined by ``group_cols``.
    """
    key_cols = [*group_cols, "normal_form"]
    spellings_df = snapshot(
        games.filter(F.trim(column) != "")
        .groupBy(*group_cols, column)
        .agg(F.count("*").alias("games"))
        .withColumn("normal_form", F.regexp_replace(F.trim(F.lower(column)), " +", " "))
    )
    normal_forms_df = spellings_df.groupBy(key_cols).agg(
        F.count("*").alias("spellings"),
        F.sum("games").alias("merged_games"),
        F.min_by(column, F.struct(-F.col("games"), column)).alias("preferred"),
    )
    variants_df = lookup_join(
        spellings_df,
        snapshot(normal_forms_df.filter(F.col("spellings") > 1)),
        key_cols,
        "inner",
    )
    return variants_df.select(
        *group_cols, column, "normal_form", "games", "merged_games", "preferred"
    )


def token_spelling_variants(games: DataFrame) -> DataFrame:
    """Find the ``spelling_variants`` of each ``token`` per ``list_column``. Duplicates within a list are counted."""
    unpivoted_df = games.unpivot([], list(LIST_COLUMNS), "list_column", "text")
    return spelling_variants(
        unpivoted_df.withColumn("token", F.explode(split_list("text"))),
        "token",
        ["list_column"],
    )
