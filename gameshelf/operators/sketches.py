"""Approximate aggregations using mergeable, bounded-size sketches, where exact results would need a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from gameshelf.functions.listing import RELEASE_YEARS
from gameshelf.functions.parsing import is_finite
from gameshelf.operators.genres import explode_by_genre, releases
from gameshelf.operators.profiling import aggregate_per_column

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KiB.
DISTINCT_PRECISION = 14
# A KLL sketch of this size has a rank error of about 0.04% and takes about 200 KiB.
QUANTILE_SKETCH_SIZE = 8_192
PERCENTILES = (25, 50, 75, 90, 99)
QUANTILE_MEASURES = ("price", "average_playtime", "positive_ratings")

# Merge per-task sketches into this many groups first, so that the final task does not receive them all.
_MERGE_GROUPS = 256
# A frequent-items sketch with m counters has an error of at most 3.5 n / m. This caps it at 1/6 of the minimum share.
_COUNTERS_PER_SHARE = 21


def _group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn(
        "_merge_group", F.spark_partition_id() % _MERGE_GROUPS
    ).groupBy("_merge_group", *keys)


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and the approximate distinct count of every column."""

    def partial_aggregate(name: str) -> Column:
        # Hash values first because the sketch supports few types and ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), DISTINCT_PRECISION
        )
        return F.struct(F.count(name).alias("filled"), sketch.alias("sketch")).alias(
            name
        )

    def final_aggregates(name: str) -> list[Column]:
        return [
            F.coalesce(F.sum(F.col(name)["filled"]), F.lit(0)).alias("filled"),
            F.hll_sketch_estimate(F.hll_union_agg(F.col(name)["sketch"])).alias(
                "distinct_estimate"
            ),
        ]

    partial = _group_for_partial_merge(df).agg(*map(partial_aggregate, df.columns))
    return aggregate_per_column(partial, df.columns, final_aggregates)


def estimate_genre_quantiles(
    games: DataFrame,
    measures: Sequence[str] = QUANTILE_MEASURES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of each measure's finite, non-negative values per genre. Estimates are observed values."""
    valid_values = games.withColumns(
        {
            name: F.when(
                (F.col(name) >= 0) & is_finite(F.col(name)), F.col(name).cast("double")
            )
            for name in measures
        }
    )
    partial = _group_for_partial_merge(explode_by_genre(valid_values), "genre").agg(
        *(
            F.kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE).alias(name)
            for name in measures
        )
    )
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    return (
        partial.unpivot("genre", list(measures), "measure", "sketch")
        .groupBy("genre", "measure")
        .agg(F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .filter(F.col("value_count") > 0)
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), estimates)).alias(
                "percentile", "estimate"
            ),
        )
        .select("genre", "measure", "percentile", "value_count", "estimate")
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.002
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a column's non-null rows, in one pass with fixed memory.

    Values below half that share are never reported, and the count error is less than a quarter of that share.
    """
    num_counters = round(_COUNTERS_PER_SHARE / min_share)
    max_items = round(2 / min_share)
    partial = _group_for_partial_merge(df.select(column).dropna()).agg(
        F.count("*").alias("rows"),
        F.call_function(
            "approx_top_k_accumulate", F.col(column), F.lit(num_counters)
        ).alias("sketch"),
    )
    merged = partial.groupBy(F.lit(column)).agg(
        F.sum("rows").alias("total_rows"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
        ).alias("sketch"),
    )
    top_items = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(max_items))
    )
    estimates = merged.select(top_items.alias(column, "count_estimate"), "total_rows")
    return estimates.filter(
        F.col("count_estimate") >= F.col("total_rows") * min_share * 3 / 4
    )


def build_developer_sketches(
    games: DataFrame, years: tuple[int, int] = RELEASE_YEARS
) -> DataFrame:
    """Return the exact listing count and a storable HLL ``sketch`` of developers per genre and release year."""
    developer_releases = releases(games.filter(F.col("developer").isNotNull()), years)
    return (
        explode_by_genre(
            developer_releases.withColumn("studio", F.xxhash64("developer"))
        )
        .groupBy("genre", "release_year")
        .agg(
            F.count("*").alias("games"),
            F.hll_sketch_agg("studio", DISTINCT_PRECISION).alias("sketch"),
        )
    )


def estimate_developers_by_year(sketches: DataFrame) -> DataFrame:
    """Estimate each genre's yearly and cumulative distinct developer counts using only the sketches."""
    cumulative_window = Window.partitionBy("genre").orderBy("release_year")
    return sketches.select(
        "genre",
        "release_year",
        "games",
        F.hll_sketch_estimate("sketch").alias("developers_in_year"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "developers_to_date"
        ),
    )


def estimate_developers_in_year_range(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Merge the sketches in a year range into a listing count and an approximate developer count per genre."""
    return (
        sketches.filter(F.col("release_year").between(first_year, last_year))
        .groupBy("genre")
        .agg(
            F.sum("games").alias("games"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("developers"),
        )
    )
