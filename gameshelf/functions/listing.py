"""Price bands, owner ranges, and validation bounds and defaults for listings."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds of the price bands, in dollars. The last band is unbounded.
PRICE_EDGES = (10, 50)
# In minutes; larger values are treated as measurement errors.
MAX_PLAYTIME = 100_000
# Inclusive range of valid release years.
RELEASE_YEARS = (1990, 2023)
# Defaults for a missing studio and a missing platform list.
UNKNOWN_STUDIO = "Unknown"
DEFAULT_PLATFORM = "windows"

_OWNER_RANGE_PATTERN = r"\A[0-9]{1,12}-[0-9]{1,12}\z"


def price_band_labels(edges: Sequence[float] = PRICE_EDGES) -> list[str]:
    """Return the price band labels in ascending order, e.g. ``0-10``, ``10-50``, ``50+``."""
    return [
        *(f"{low:g}-{high:g}" for low, high in pairwise((0, *edges))),
        f"{edges[-1]:g}+",
    ]


def price_band(
    price: Column, edges: Sequence[float] = PRICE_EDGES, unpriced: str | None = None
) -> Column:
    """Map a price to its band (upper bound inclusive). Nulls map to ``unpriced`` if set, else to the last band."""
    *bounded_labels, top_label = price_band_labels(edges)
    band = F.when(price.isNull(), unpriced or top_label)
    for label, edge in zip(bounded_labels, edges, strict=True):
        band = band.when(price <= edge, label)
    return band.otherwise(top_label)


def achievement_band(count: Column) -> Column:
    """Round an achievement count down to a power of ten. Zero stays 0, and negative counts become null."""
    power_of_ten = F.pow(10, F.length(count.cast("string")) - 1).cast("bigint")
    return F.when(count >= 0, F.least(count, power_of_ten))


def owner_range(owners: Column) -> Column:
    """Parse ``low-high`` into a struct of ``owners_low`` and ``owners_high``; null if malformed or reversed."""
    low = F.substring_index(owners, "-", 1).try_cast("bigint")
    high = F.substring_index(owners, "-", -1).try_cast("bigint")
    bounds = F.struct(low.alias("owners_low"), high.alias("owners_high"))
    return F.when(owners.rlike(_OWNER_RANGE_PATTERN) & (low <= high), bounds)


def clamped_playtime(minutes: Column, longest: int = MAX_PLAYTIME) -> Column:
    """Clamp playtime to ``0..longest`` and cast it to double, preserving nulls."""
    return (
        F.when(minutes < 0, 0)
        .when(minutes > longest, longest)
        .otherwise(minutes)
        .cast("double")
    )


def released_within(
    release_date: Column, years: tuple[int, int] = RELEASE_YEARS
) -> Column:
    """Return whether a date is in the inclusive year range. Compares dates directly to allow predicate pushdown."""
    first, last = years
    return release_date.between(
        F.lit(f"{first:04d}-01-01").cast("date"),
        F.lit(f"{last:04d}-12-31").cast("date"),
    )
