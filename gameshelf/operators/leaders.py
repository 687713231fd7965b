"""Prune top-k candidates before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameshelf.operators.lookup import lookup_join
from gameshelf.sources.scratch import snapshot

_BUCKETS_PER_RANK = 16


def filter_top_k_candidates(
    df: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    score_col: str,
    k: int,
) -> DataFrame:
    """Keep the rows that could affect each group's top ``k`` keys, where keys are ranked by their maximum score.

    Keys are hashed into a fixed number of buckets. At least ``k`` distinct keys reach the ``k``-th highest bucket
    maximum, so no row below that threshold can enter or tie for the top ``k``. Ties at the threshold are all kept.
    """
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(k * _BUCKETS_PER_RANK))
    bucket_maxima = df.groupBy(*group_cols, bucket).agg(F.max(score_col).alias("best"))
    thresholds = bucket_maxima.groupBy(*group_cols).agg(
        F.get(F.sort_array(F.collect_list("best"), False), k - 1).alias("_floor")
    )
    joined = (
        lookup_join(df, snapshot(thresholds), group_cols)
        if group_cols
        else df.withColumn("_floor", thresholds.scalar())
    )
    return joined.filter(
        F.col("_floor").isNull() | (F.col(score_col) >= F.col("_floor"))
    ).select(df.columns)
