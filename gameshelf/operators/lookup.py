"""Skew-aware joins between a large table and a lookup table with one or a few rows per key."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.sources.scratch import snapshot
from gameshelf.sources.sizes import get_table_size

BROADCAST_LIMIT_SETTING = "spark.gameshelf.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` with a ``left``, ``inner``, ``left_semi`` or ``left_anti`` join.

    The lookup table's size is measured first, so it should be materialized. If it fits within the session's
    ``spark.gameshelf.broadcastBytes``, it is broadcast and ``df`` is not shuffled. Larger tables fall back to
    ``shuffle_lookup_join``.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return shuffle_lookup_join(df, lookup_df, keys, how, key_counts)


def shuffle_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a lookup as a shuffle join, salting each skewed key in proportion to its share of the rows.

    Skew detection evaluates ``df`` an extra time, unless ``key_counts`` provides its row ``count`` per key.
    """
    keys = list(keys)
    if how == "inner" and fits_broadcast(lookup_df.select(keys)):
        df = df.join(F.broadcast(lookup_df.select(keys)), keys, "left_semi")
    skewed_keys = find_skewed_keys(
        df.groupBy(*keys).count() if key_counts is None else key_counts
    )
    return salted_join(
        df,
        lookup_df,
        keys,
        skewed_keys if get_table_size(skewed_keys).rows else None,
        how,
    )


def find_skewed_keys(key_counts: DataFrame, total_rows: int | None = None) -> DataFrame:
    """Return the keys whose ``count`` exceeds the average shuffle partition size, with the ``salts`` each needs.

    There are always fewer skewed keys than partitions. ``total_rows`` defaults to the sum of the counts.
    """
    num_partitions = int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total = (
        key_counts.agg(F.sum("count")).scalar()
        if total_rows is None
        else F.lit(total_rows)
    )
    num_salts = F.ceil(F.try_divide(F.col("count") * num_partitions, total)).cast("int")
    return snapshot(
        key_counts.withColumn("salts", num_salts)
        .filter(F.col("salts") > 1)
        .drop("count")
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    skewed_keys: DataFrame | None,
    how: str = "left",
) -> DataFrame:
    """Run a sort-merge join, salting any ``skewed_keys`` and replicating their lookup rows once per salt."""
    if skewed_keys is None:
        return df.join(lookup_df.hint("merge"), list(keys), how)
    salt_counts = F.broadcast(
        skewed_keys.select(*keys, "salts").toDF(
            *(f"_frequent_{key}" for key in keys), "_salts"
        )
    )
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(f"_frequent_{key}")) for key in keys)
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return input_df.join(salt_counts, join_condition, "left").select(
            *input_df.columns, salt.alias("_salt")
        )

    # Salt by partition ID: it is stable across task retries and, unlike a row hash, can spread out exact duplicates.
    salted_df = add_salt(df, F.spark_partition_id() % num_salts)
    salted_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of ``df`` is within the session's broadcast limit."""
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return get_table_size(df).bytes <= limit_bytes
