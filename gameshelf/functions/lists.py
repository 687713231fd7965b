"""Parsers for the catalog's ``;``-delimited lists of genres, platforms, categories, tags and studios."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"


def split_list(text: Column | str) -> Column:
    """Split a delimited string into raw tokens, including empty and duplicate ones."""
    return F.split(text, SEPARATOR)


def tokens(text: Column | str) -> Column:
    """Return the nonempty tokens, in order and untrimmed."""
    return F.array_remove(split_list(text), "")


def token_set(text: Column | str) -> Column:
    """Return the distinct nonempty tokens."""
    return F.array_distinct(tokens(text))


def lower_tokens(text: Column | str) -> Column:
    """Return the nonempty tokens in lowercase, preserving duplicates."""
    return tokens(F.lower(text))


def distinct_lowercase_tokens(text: Column | str) -> Column:
    """Return the distinct nonempty tokens in lowercase."""
    return token_set(F.lower(text))


def collection_literal(values: list | dict, data_type: str) -> Column:
    """Build a literal from a list or dict, serialized as JSON so that it reaches the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def explode_named_arrays(arrays: Mapping[str, Column]) -> Column:
    """Explode into one row per (name, array) pair, so that several lists can be counted in one pass."""
    return F.explode(F.map_from_arrays(F.lit(list(arrays)), F.array(*arrays.values())))
