"""Scratch storage in the cluster's shared directory, which survives executor loss.

Every scratch directory gets a unique random name, and only these directories are ever deleted. Checkpoints are only
created outside a scope. Spark deletes unused ones if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is enabled.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gameshelf.sources.folders import Folder, TemporaryFolder
from gameshelf.sources.sizes import checkpoint_with_size, with_cached_size

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(TemporaryFolder(spark, f"file:{tempfile.gettempdir()}").uri)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the enclosing ``scratch_scope`` (or else the application) exits."""
    parent = _scope.get() or TemporaryFolder(spark, get_checkpoint_dir(spark))
    return f"{parent.uri}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in long-running jobs."""
    scope = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)
        scope.remove()


def snapshot(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Unlike a cache, the result survives executor loss."""
    if _scope.get():
        return scratch_table(frame)
    spark = frame.sparkSession
    shared_dir = get_checkpoint_dir(spark)
    active_dir = spark.sparkContext.getCheckpointDir()
    if not (active_dir and Folder(spark, shared_dir).holds(Folder(spark, active_dir))):
        spark.sparkContext.setCheckpointDir(shared_dir)
    return checkpoint_with_size(frame)


def scratch_table(frame: DataFrame) -> DataFrame:
    """Take a ``snapshot`` as Parquet, which costs more to write but allows column pruning and predicate pushdown."""
    return _write_and_reload(frame, new_scratch_path(frame.sparkSession))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` as a ``scratch_table`` and delete its intermediate scratch data."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_reload(compute(), path)


def materialize_union(
    spark: SparkSession, chunks: Iterator[DataFrame], schema: str
) -> DataFrame:
    """Materialize the union of one or more generated DataFrames, like ``materialize_result`` but zstd-compressed.

    Chunks are computed sequentially. Meanwhile, the session deletes each query's shuffle files as soon as the query
    ends instead of waiting for garbage collection, so only one chunk's shuffle data is on disk at a time.
    """
    path = new_scratch_path(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope(spark):
            for chunk in chunks:
                chunk.write.parquet(path, mode="append", compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(schema).parquet(path)


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return with_cached_size(frame.sparkSession.read.schema(frame.schema).parquet(path))
