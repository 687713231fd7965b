"""Deterministic data splits based on a hash of the row key, stable across reordering, repartitioning and retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
TEST_FRACTION = 0.2

_HASH_BUCKETS = 1 << 32


def _uniform_hash(key_cols: tuple[str, ...], seed: int) -> Column:
    return (
        F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    )


def held_out(
    *key_cols: str, seed: int = DEFAULT_SEED, test_fraction: float = TEST_FRACTION
) -> Column:
    """Flag each key as test data with probability ``test_fraction``. Rows with the same key get the same flag."""
    return _uniform_hash(key_cols, seed) < test_fraction


def assign_fold(*key_cols: str, folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed fold index in ``[0, folds)``. Rows with the same key share a fold."""
    return F.floor(_uniform_hash(key_cols, seed) * folds).cast("int")
