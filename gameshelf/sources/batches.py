"""Split a stored log into batches in arrival order for backfills.

Each batch is a range filter on the arrival column. The filter is pushed down to the scan, so a log stored in
arrival order is read only once across all batches.
"""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from gameshelf.functions.feed import utc_month

NUM_BACKFILL_BATCHES = 3

_PERCENTILE_ACCURACY = 100


def split_by_month(
    df: DataFrame, arrival_col: str = "received_at"
) -> dict[str, DataFrame]:
    """Return one batch per non-empty UTC month in chronological order, with keys like ``2025-01``."""

    def to_utc_midnight(day: date) -> Column:
        return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")

    batches = {}
    for (month,) in sorted(df.select(utc_month(arrival_col)).distinct().collect()):
        next_month = (month + timedelta(days=31)).replace(day=1)
        in_month = (F.col(arrival_col) >= to_utc_midnight(month)) & (
            F.col(arrival_col) < to_utc_midnight(next_month)
        )
        batches[f"{month:%Y-%m}"] = df.filter(in_month)
    return batches


def split_into_equal_batches(
    df: DataFrame,
    arrival_col: str = "received_at",
    num_batches: int = NUM_BACKFILL_BATCHES,
) -> dict[str, DataFrame]:
    """Split on a timestamp or integer column into up to ``num_batches`` ordered batches of similar size, keyed by range."""
    is_timestamp = isinstance(df.schema[arrival_col].dataType, TimestampType)
    sort_key = F.unix_micros(arrival_col) if is_timestamp else F.col(arrival_col)
    quantiles = F.percentile_approx(
        sort_key, [i / num_batches for i in range(num_batches)], _PERCENTILE_ACCURACY
    )
    boundaries = sorted(set((df.agg(quantiles).first()[0] or [])[1:]))

    def is_at_most(boundary: int | None, default: bool) -> Column:
        if boundary is None:
            return F.lit(default)
        return F.col(arrival_col) <= (
            F.timestamp_micros(F.lit(boundary)) if is_timestamp else boundary
        )

    return {
        f"{low}..{high}": df.filter(
            ~is_at_most(low, default=False) & is_at_most(high, default=True)
        )
        for low, high in pairwise([None, *boundaries, None])
    }
