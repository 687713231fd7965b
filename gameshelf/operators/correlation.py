"""Pearson and Spearman correlations between game metrics."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.listing import owner_range
from gameshelf.functions.parsing import is_finite
from gameshelf.operators.lookup import fits_broadcast, find_skewed_keys, salted_join
from gameshelf.operators.ordering import with_running_totals_and_lags
from gameshelf.sources.scratch import snapshot

MEASURES = (
    "achievements",
    "average_playtime",
    "negative_ratings",
    "owners",
    "positive_ratings",
    "price",
)

_RANK_KEY = ["measure", "value"]


def _compute_average_ranks(df: DataFrame) -> DataFrame:
    """Compute the ``count`` and average ``rank`` of each distinct ``value`` per column index (``measure``)."""
    values = df.select(F.posexplode(F.array(*df.columns)).alias("measure", "value"))
    histogram = values.groupBy("measure", "value").count()
    cumulative_counts = with_running_totals_and_lags(
        histogram, ["measure"], ["value"], totals={"below": F.col("count")}
    )
    return snapshot(
        cumulative_counts.withColumn("rank", F.col("below") + (F.col("count") + 1) / 2)
    )


def _centre_values_and_ranks(df: DataFrame) -> DataFrame:
    """Return mean-centred ``value_<column>`` and ``rank_<column>`` columns; both are null for a constant column."""
    columns = df.columns
    ranks = _compute_average_ranks(df)
    mean_exprs = [
        (F.sum(F.col(field) * F.col("count")) / F.sum("count")).alias(field)
        for field in ("value", "rank")
    ]
    stats = (
        ranks.groupBy("measure")
        .agg(*mean_exprs, F.count("*").alias("values"), F.sum("count").alias("rows"))
        .collect()
    )
    means = {row.measure: (row.value, row.rank) for row in stats if row.values > 1}
    # Detect skewed keys from the histogram to avoid evaluating the join chain below just to count them.
    skewed_keys = (
        None if fits_broadcast(ranks) else find_skewed_keys(ranks, stats[0].rows)
    )

    centred_cols = []
    for i, name in enumerate(columns):
        column_ranks = ranks.filter(F.col("measure") == i).select(
            *_RANK_KEY, F.col("rank").alias(f"rank_{name}")
        )
        keyed = df.withColumns({"measure": F.lit(i), "value": F.col(name)})
        if skewed_keys is None:
            df = keyed.join(F.broadcast(column_ranks), _RANK_KEY, "left")
        else:
            df = salted_join(keyed, column_ranks, _RANK_KEY, skewed_keys)
        mean_value, mean_rank = means.get(i, (None, None))
        centred_cols.append((F.col(name) - mean_value).alias(f"value_{name}"))
        centred_cols.append((F.col(f"rank_{name}") - mean_rank).alias(f"rank_{name}"))
    return df.select(centred_cols)


def compute_correlations(df: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlation of each pair of columns, which must be finite doubles.

    Ranks come from each column's histogram rather than from sorting the rows: ties get their average rank,
    and even a very frequent value takes only one histogram row. A constant column yields null.
    """

    def correlate(col_a: str, col_b: str) -> Column:
        x, y = F.col(col_a), F.col(col_b)
        return F.try_divide(F.sum(x * y), F.sqrt(F.sum(x * x)) * F.sqrt(F.sum(y * y)))

    def build_pair_stats(col_a: str, col_b: str) -> Column:
        return F.struct(
            F.lit(col_a).alias("measure_a"),
            F.lit(col_b).alias("measure_b"),
            F.count("*").alias("games"),
            correlate(f"value_{col_a}", f"value_{col_b}").alias("pearson"),
            correlate(f"rank_{col_a}", f"rank_{col_b}").alias("spearman"),
        )

    pair_stats = [
        build_pair_stats(col_a, col_b)
        for col_a, col_b in combinations(sorted(df.columns), 2)
    ]
    return (
        _centre_values_and_ranks(df)
        .agg(F.array(*pair_stats).alias("pairs"))
        .select(F.inline("pairs"))
    )


def metric_correlations(games: DataFrame) -> DataFrame:
    """Correlate the ``MEASURES`` over listings that have all six, using the lower bound of the owner range."""
    metrics = games.withColumn("owners", owner_range(F.col("owners"))["owners_low"])
    metrics = metrics.select([F.col(name).cast("double") for name in MEASURES])
    return compute_correlations(metrics.dropna().filter(is_finite(F.col("price"))))
