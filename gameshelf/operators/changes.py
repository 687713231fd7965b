"""Change data capture (CDC) operators for the catalog update feed.

A game's latest update has the greatest ``changed_at``, then ``update_id``, regardless of arrival order.
It replaces all of the game's catalog rows with one row, or deletes them if it is a delisting. Messages with a null
``appid`` are ignored, and duplicate messages count once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gameshelf.functions.feed import update_sort_key, utc_month
from gameshelf.functions.listing import price_band, price_band_labels
from gameshelf.functions.lists import SEPARATOR
from gameshelf.operators.lookup import lookup_join
from gameshelf.operators.ordering import find_run_starts
from gameshelf.sources.scratch import snapshot


def get_latest_per_key(
    df: DataFrame, keys: list[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, using partial aggregation before the shuffle."""
    payload = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(F.max_by(payload, order_by).alias("_newest"))
    return latest.select(*keys, "_newest.*").select(df.columns)


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return each game's latest update. Delistings are kept as tombstones so stale messages cannot restore a game."""
    return get_latest_per_key(
        updates.filter(F.col("appid").isNotNull()), ["appid"], update_sort_key()
    )


def listed(updates: DataFrame) -> DataFrame:
    """Return the updates that are not delistings."""
    return updates.filter(~F.col("delisted"))


def catalog_changes(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Compare each game's latest update with the catalog and return its ``status`` and any ``changed_columns``.

    The status is ``added``, ``removed``, ``changed``, ``unchanged`` or, for a delisted game that is not in the
    catalog, ``never_listed``. A game with several catalog rows is changed if any of them differs.
    """
    compare_cols = [name for name in catalog.columns if name != "appid"]
    latest = snapshot(
        latest_updates(updates).select(
            "appid", "delisted", F.struct(*compare_cols).alias("new")
        )
    )

    column_bits = {name: 1 << i for i, name in enumerate(compare_cols)}
    is_changed = {
        name: ~F.col(name).eqNullSafe(F.col("new")[name]) for name in compare_cols
    }
    row_mask = sum(
        F.when(is_changed[name], bit).otherwise(0) for name, bit in column_bits.items()
    )
    matched_games = (
        lookup_join(catalog, latest.drop("delisted"), ["appid"], "inner")
        .groupBy("appid")
        .agg(F.bit_or(row_mask).alias("differences"))
    )

    diff_mask = F.col("differences")
    delisted = F.col("delisted")
    status = (
        F.when(diff_mask.isNull(), F.when(delisted, "never_listed").otherwise("added"))
        .when(delisted, "removed")
        .when(diff_mask != 0, "changed")
        .otherwise("unchanged")
    )
    changed_cols = F.concat_ws(
        SEPARATOR,
        *(
            F.when(diff_mask.bitwiseAND(bit) != 0, name)
            for name, bit in column_bits.items()
        )
    )
    return (
        latest.drop("new")
        .join(matched_games, "appid", "left")
        .select(
            "appid",
            status.alias("status"),
            F.when(status == "changed", changed_cols).alias("changed_columns"),
        )
    )


def price_points(updates: DataFrame) -> DataFrame:
    """Return one price or delisting per game and timestamp, keeping the message with the greatest ``update_id``."""
    points = updates.filter(F.col("appid").isNotNull()).select(
        "appid", "changed_at", "update_id", "delisted", "price"
    )
    return get_latest_per_key(points, ["appid", "changed_at"], "update_id")


def price_periods(points: DataFrame) -> DataFrame:
    """Collapse price points into SCD Type 2 periods during which a game stayed listed at the same price.

    ``valid_to`` is the timestamp of the next price change or delisting, or null for the current period.
    """
    state = F.struct(
        "delisted", F.when(~F.col("delisted"), F.col("price")).alias("price")
    )
    states = points.select(
        "appid", F.col("changed_at").alias("valid_from"), state.alias("state")
    )
    periods = find_run_starts(
        states, ["appid"], "valid_from", "state", until="valid_to"
    )
    return periods.filter(~F.col("state.delisted")).select(
        "appid", "valid_from", "valid_to", "state.price"
    )


def month_end_price_ranges(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Count listings per price band as of the end of each UTC month that has updates.

    Historical catalogs are not rebuilt. Each game's month-end state increments its new band and decrements its
    previous one, and a running total of these deltas gives the counts.
    """
    bands = price_band_labels()
    month = F.col("month_start")

    def one_hot_encode(band: Column) -> list[Column]:
        return [band.eqNullSafe(label).cast("bigint").alias(label) for label in bands]

    def sum_bands_by(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(*(F.sum(label).alias(label) for label in bands))

    band = price_band(F.col("price"))
    states = (
        updates.filter(F.col("appid").isNotNull())
        .groupBy("appid", utc_month("changed_at").alias("month_start"))
        .agg(
            F.max_by(F.when(~F.col("delisted"), band), update_sort_key()).alias("band")
        )
        .select("appid", month, *one_hot_encode(F.col("band")))
    )
    # The catalog is the initial state, with a null month so it sorts first. Games without updates share a null key.
    updated_ids = snapshot(
        updates.select("appid", F.col("appid").alias("updated")).distinct()
    )
    listings = lookup_join(catalog.select("appid", "price"), updated_ids, ["appid"])
    initial_states = sum_bands_by(
        listings.select(F.col("updated").alias("appid"), *one_hot_encode(band)), "appid"
    )
    states = states.unionByName(initial_states, allowMissingColumns=True)

    # Both windows have small partitions: at most one row per month for each game or band.
    game_window = Window.partitionBy("appid").orderBy(month)
    deltas = states.select(
        month,
        *(
            (F.col(label) - F.lag(label, 1, 0).over(game_window)).alias(label)
            for label in bands
        )
    )
    band_deltas = sum_bands_by(deltas, "month_start").unpivot(
        "month_start", bands, "price_range", "count"
    )
    counts = band_deltas.withColumn(
        "count", F.sum("count").over(Window.partitionBy("price_range").orderBy(month))
    )
    return counts.filter(month.isNotNull() & (F.col("count") > 0))
