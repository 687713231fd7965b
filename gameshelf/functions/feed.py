"""Time and ordering helpers for the update feed. Days and months are UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ARRIVAL_DELAY = timedelta(hours=24)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / timedelta(days=1).total_seconds()).cast("int")
    )


def utc_month(moment: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(moment), "month")


def update_sort_key() -> Column:
    """Return the sort key for a game's updates: event time, then update id."""
    return F.struct("changed_at", "update_id")


def is_late_arrival(max_delay: timedelta = MAX_ARRIVAL_DELAY) -> Column:
    """Return whether an update was received more than ``max_delay`` after its event time."""
    return F.unix_micros("received_at") - F.unix_micros("changed_at") > to_microseconds(
        max_delay
    )
