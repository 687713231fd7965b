"""Rating metrics derived from a game's positive and negative review counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The store's review tiers, best first, each with its minimum positive share:
# overwhelmingly positive, very positive, mostly positive, mixed, mostly negative.
TIER_THRESHOLDS = (
    ("好评如潮", 0.95),
    ("特别好评", 0.8),
    ("多半好评", 0.7),
    ("褒贬不一", 0.4),
    ("多半差评", 0.2),
)
# Overwhelmingly negative.
LOWEST_TIER = "差评如潮"
TIERS = (*(tier for tier, _ in TIER_THRESHOLDS), LOWEST_TIER)

# A popular game has more than this many positive reviews for each negative one.
POPULAR_RATIO = 10


def positive_share(positive: Column, negative: Column) -> Column:
    """Return the fraction of reviews that are positive, or null for an unrated game."""
    return F.try_divide(positive, positive.cast("double") + negative)


def review_tier(share: Column, unrated: str | None = LOWEST_TIER) -> Column:
    """Map a positive share to its review tier. A null share gets the ``unrated`` label."""
    tier = F.when(share.isNull(), F.lit(unrated))
    for label, threshold in TIER_THRESHOLDS:
        tier = tier.when(share >= threshold, label)
    return tier.otherwise(LOWEST_TIER)


def is_popular(
    positive: Column | str = "positive_ratings",
    negative: Column | str = "negative_ratings",
    ratio: float = POPULAR_RATIO,
) -> Column:
    """Return whether ``positive / negative`` exceeds ``ratio``. False if there are no negative reviews; never null."""
    return F.coalesce(F.try_divide(positive, negative) > ratio, F.lit(False))
