"""Clean and deduplicate a raw export into one row per game.

Each repair skips columns that are absent from the DataFrame. Callers that need only a few columns can therefore
select them first to shrink the deduplication shuffle, which is the only shuffle here.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.listing import (
    DEFAULT_PLATFORM,
    MAX_PLAYTIME,
    RELEASE_YEARS,
    UNKNOWN_STUDIO,
    clamped_playtime,
)
from gameshelf.functions.parsing import parse_date, parse_decimal, whole_part
from gameshelf.schema import GAME_KEY

RATING_COLUMNS = ("positive_ratings", "negative_ratings")
STUDIO_COLUMNS = ("developer", "publisher")


def drop_null_keys(listings: DataFrame, keys: Sequence[str] = GAME_KEY) -> DataFrame:
    """Drop rows with a null in any key column."""
    for key in keys:
        listings = listings.filter(F.col(key).isNotNull())
    return listings


def drop_incomplete_rows(listings: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column."""
    return listings.dropna(how="any")


def dedupe_by_key(
    listings: DataFrame, keys: Sequence[str] = GAME_KEY, position: str | None = None
) -> DataFrame:
    """Deduplicate to one row per key and add the key's original row count as ``copies``.

    Keeps the row with the lowest ``position`` if given, otherwise the row that sorts first, so the result is
    deterministic across reruns and task retries. Partial aggregation prevents skew from heavily duplicated keys.
    """
    payload = F.struct(*(name for name in listings.columns if name not in keys))
    first_row = F.min_by(payload, position) if position else F.min(payload)
    deduped = listings.groupBy(*keys).agg(
        first_row.alias("_survivor"), F.count("*").alias("copies")
    )
    return deduped.select(*keys, "_survivor.*", "copies").select(
        *listings.columns, "copies"
    )


def _repair_columns(
    listings: DataFrame, columns: Sequence[str], repair_fn: Callable[[Column], Column]
) -> DataFrame:
    return listings.withColumns(
        {name: repair_fn(F.col(name)) for name in columns if name in listings.columns}
    )


def fill_required_age(listings: DataFrame, age: int = 0) -> DataFrame:
    """Cast ``required_age`` to int and fill null or unparseable values with ``age`` (0 means no age limit)."""
    return _repair_columns(
        listings,
        ["required_age"],
        lambda min_age: F.coalesce(min_age.try_cast("int"), F.lit(age)),
    )


def fill_unknown_studio(
    listings: DataFrame, unknown: str = UNKNOWN_STUDIO
) -> DataFrame:
    """Fill null developers and publishers with ``unknown``. Empty strings are left unchanged."""
    return _repair_columns(
        listings, STUDIO_COLUMNS, lambda studio: F.coalesce(studio, F.lit(unknown))
    )


def default_platform(
    listings: DataFrame, platform: str = DEFAULT_PLATFORM
) -> DataFrame:
    """Fill null platform lists with ``platform``, which defaults to the most common one."""
    return _repair_columns(
        listings,
        ["platforms"],
        lambda platforms: F.coalesce(platforms, F.lit(platform)),
    )


def coerce_ratings(listings: DataFrame) -> DataFrame:
    """Truncate both review counts to integers. Null or unparseable values become 0; negative values are kept."""
    return _repair_columns(
        listings,
        RATING_COLUMNS,
        lambda count: F.coalesce(whole_part(count.cast("string")), F.lit(0)),
    )


def coerce_price(listings: DataFrame) -> DataFrame:
    """Parse the price as a double. Null, unparseable or negative values become 0."""
    return _repair_columns(
        listings,
        ["price"],
        lambda price: F.greatest(F.lit(0.0), parse_decimal(price.cast("string"))),
    )


def clamp_playtime(listings: DataFrame, longest: int = MAX_PLAYTIME) -> DataFrame:
    """Clamp the average playtime to ``0..longest``, preserving nulls."""
    return _repair_columns(
        listings,
        ["average_playtime"],
        lambda minutes: clamped_playtime(minutes, longest),
    )


def release_year() -> Column:
    """Extract the year from ``release_date``; null unless it is a valid ``yyyy-MM-dd`` date."""
    return F.year(parse_date(F.col("release_date").cast("string")))


def with_release_year(listings: DataFrame) -> DataFrame:
    """Add ``release_year``."""
    return listings.withColumn("release_year", release_year())


def filter_year_range(
    listings: DataFrame, year_range: tuple[int, int] = RELEASE_YEARS
) -> DataFrame:
    """Keep rows whose ``release_year`` is within ``year_range`` (inclusive)."""
    return listings.filter(F.col("release_year").between(*year_range))


def first_listings(raw: DataFrame, position: str | None = None) -> DataFrame:
    """Return the first listing of each game, with its values unchanged."""
    return dedupe_by_key(drop_null_keys(raw), position=position).drop("copies")


def filter_plausible_releases(
    listings: DataFrame, year_range: tuple[int, int] = RELEASE_YEARS
) -> DataFrame:
    """Add ``release_year`` and keep listings with a valid release date within ``year_range``."""
    return filter_year_range(with_release_year(listings), year_range)


def repair_values(listings: DataFrame, max_playtime: int = MAX_PLAYTIME) -> DataFrame:
    """Apply all defaults and numeric repairs without dropping any rows."""
    return (
        listings.transform(fill_required_age)
        .transform(fill_unknown_studio)
        .transform(default_platform)
        .transform(coerce_ratings)
        .transform(coerce_price)
        .transform(clamp_playtime, max_playtime)
    )


def clean_catalog(
    raw: DataFrame,
    position: str | None = None,
    year_range: tuple[int, int] = RELEASE_YEARS,
    max_playtime: int = MAX_PLAYTIME,
) -> DataFrame:
    """Return one cleaned row per game, adding ``release_year`` and dropping ``position``. Cleaning is idempotent.

    Dates are validated after deduplication: a game whose first listing has an invalid date is dropped, even if a
    later listing has a valid one.
    """
    games = repair_values(
        filter_plausible_releases(first_listings(raw, position), year_range),
        max_playtime,
    )
    return games.drop(position) if position else games
