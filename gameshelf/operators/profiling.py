"""Column statistics. Each function scans its input once, regardless of the number of columns profiled."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from gameshelf.functions.listing import MAX_PLAYTIME
from gameshelf.functions.parsing import column_as_double


def aggregate_per_column(
    df: DataFrame,
    column_names: list[str],
    build_aggregates: Callable[[str], list[Column]],
) -> DataFrame:
    """Return one row per column, with ``column_name`` and the aggregates from ``build_aggregates``."""
    stats_structs = [
        F.struct(F.lit(name).alias("column_name"), *build_aggregates(name))
        for name in column_names
    ]
    return df.agg(F.array(*stats_structs).alias("rows")).select(F.inline("rows"))


def describe(df: DataFrame) -> DataFrame:
    """Compute the non-null count, null count, mean, sample standard deviation, min and max of every column.

    For string columns, the mean and standard deviation cover only values that parse as numbers, and min and max
    compare by code point.
    """

    def to_numeric(name: str) -> Column:
        is_numeric_or_string = isinstance(
            df.schema[name].dataType, NumericType | StringType
        )
        return (
            column_as_double(df, name)
            if is_numeric_or_string
            else F.lit(None).cast("double")
        )

    def build_aggregates(name: str) -> list[Column]:
        return [
            F.count(name).alias("count"),
            (F.count("*") - F.count(name)).alias("nulls"),
            F.avg(f"_{name}").alias("mean"),
            F.stddev_samp(f"_{name}").alias("stddev"),
            F.min(name).cast("string").alias("min"),
            F.max(name).cast("string").alias("max"),
        ]

    with_numeric_df = df.withColumns(
        {f"_{name}": to_numeric(name) for name in df.columns}
    )
    return aggregate_per_column(with_numeric_df, df.columns, build_aggregates)


def count_nulls(df: DataFrame, output_col: str = "nulls") -> DataFrame:
    """Count the nulls in every column. NaN and empty strings do not count as null."""
    return aggregate_per_column(
        df, df.columns, lambda name: [(F.count("*") - F.count(name)).alias(output_col)]
    )


def compare_null_counts(raw_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Return ``raw_nulls`` and ``cleaned_nulls`` for each column present in both DataFrames."""
    common_cols = [name for name in raw_df.columns if name in cleaned_df.columns]
    raw_nulls_df = count_nulls(raw_df.select(common_cols), "raw_nulls")
    cleaned_nulls_df = count_nulls(cleaned_df.select(common_cols), "cleaned_nulls")
    return raw_nulls_df.join(cleaned_nulls_df, "column_name")


def playtime_outlier_aggregates(
    playtime_minutes: Column, max_playtime: int = MAX_PLAYTIME
) -> list[Column]:
    """Build aggregates that count all rows, rows with negative playtime and rows above ``max_playtime``."""
    return [
        F.count("*").alias("row_count"),
        F.count_if(playtime_minutes < 0).alias("negative_playtime"),
        F.count_if(playtime_minutes > max_playtime).alias("excessive_playtime"),
    ]


def count_playtime_outliers(
    df: DataFrame, max_playtime: int = MAX_PLAYTIME, **playtime_by_stage: Column
) -> DataFrame:
    """Return one row of outlier counts per ``stage``. Each keyword maps a stage name to its playtime column."""
    counts_df = aggregate_per_column(
        df,
        list(playtime_by_stage),
        lambda stage: playtime_outlier_aggregates(
            playtime_by_stage[stage], max_playtime
        ),
    )
    return counts_df.withColumnRenamed("column_name", "stage")


def price_summary(games: DataFrame) -> DataFrame:
    """Return one row with the game count and the mean, minimum and maximum price."""
    return games.agg(
        F.count("*").alias("games"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
