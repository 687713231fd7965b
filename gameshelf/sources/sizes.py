"""Table size statistics. Sizes of materialized tables are cached to avoid repeated scans."""

from collections.abc import Callable
from functools import cache, partial
from typing import NamedTuple
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

_WORD_BYTES = 8


class TableSize(NamedTuple):
    """A table's row count and uncompressed size in bytes."""

    rows: int
    bytes: int


_size_cache: WeakKeyDictionary[DataFrame, Callable[[], TableSize]] = WeakKeyDictionary()


def get_table_size(table: DataFrame) -> TableSize:
    """Return a table's size. For materialized tables, it is computed at most once per DataFrame instance."""
    return _size_cache[table]() if table in _size_cache else _compute_size(table)


def with_cached_size(table: DataFrame) -> DataFrame:
    """Return the same table, caching its size on first lookup. The underlying data must never change."""
    _size_cache[table] = cache(partial(_compute_size, table.select("*")))
    return table


def checkpoint_with_size(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and collect its size metrics during the write."""
    # An ``Observation`` object would make the session, and therefore fitted MLlib models, non-serializable.
    observation_name = uuid4().hex
    observed = df.observe(observation_name, *_build_size_aggregates(df.schema))
    checkpointed = with_cached_size(observed.checkpoint())
    metrics = observed._jdf.queryExecution().observedMetrics()
    if metrics.contains(observation_name):
        _size_cache[checkpointed] = partial(
            TableSize, *map(metrics.apply(observation_name).getLong, range(2))
        )
    return checkpointed


def rename_preserving_size(table: DataFrame, *names: str) -> DataFrame:
    """Rename columns with ``table.toDF(*names)``, preserving any cached size."""
    result = table.toDF(*names)
    if table in _size_cache:
        _size_cache[result] = _size_cache[table]
    return result


def _compute_size(table: DataFrame) -> TableSize:
    return TableSize(*table.agg(*_build_size_aggregates(table.schema)).first())


def _build_size_aggregates(schema: StructType) -> list[Column]:
    fixed_bytes, variable_sql = _build_byte_size_terms("", schema)
    return [
        F.expr("count(*) as rows"),
        F.expr(f"coalesce(sum({fixed_bytes}L{variable_sql}), 0L) as bytes"),
    ]


def _build_byte_size_terms(expr: str, data_type: DataType) -> tuple[int, str]:
    """Return a type's fixed size in bytes and the SQL terms that add its variable-length size."""
    if isinstance(data_type, StructType):
        terms = [
            _build_byte_size_terms(
                f"{expr}.`{field.name.replace('`', '``')}`".lstrip("."), field.dataType
            )
            for field in data_type
        ]
        return _WORD_BYTES + sum(fixed_bytes for fixed_bytes, _ in terms), "".join(
            variable_sql for _, variable_sql in terms
        )
    if isinstance(data_type, ArrayType):
        fixed_bytes, variable_sql = _build_byte_size_terms(
            "item", data_type.elementType
        )
        sum_sql = (
            f" + aggregate({expr}, 0L, (total, item) -> total{variable_sql})"
            if variable_sql
            else ""
        )
        return (
            _WORD_BYTES,
            f" + coalesce({fixed_bytes}L * array_size({expr}){sum_sql}, 0L)",
        )
    if isinstance(data_type, StringType | BinaryType):
        return _WORD_BYTES, f" + coalesce(octet_length({expr}), 0)"
    return _WORD_BYTES, ""
