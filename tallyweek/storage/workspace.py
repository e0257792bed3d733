"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyweek.storage.filesystem import Location

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        checkpoint_dir = _get_local_temp_dir().name
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    parent = (
        _scratch_folder.get() or f"{get_checkpoint_dir(spark).rstrip('/')}/tallyweek"
    )
    return f"{parent}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a temporary directory that is deleted on exit."""
    with Location(spark, get_checkpoint_dir(spark)).staging_folder() as scratch_dir:
        token = _scratch_folder.set(scratch_dir.path)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that it is computed only once.

    Besides truncating the lineage, this gives Spark accurate size statistics: a join broadcasts the DataFrame
    only if it is small, and otherwise is free to split skewed partitions.
    """
    return _materialize_to_path(rows, new_scratch_path(rows.sparkSession, purpose))


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate results it materialized."""
    path = new_scratch_path(spark, purpose)
    with scratch(spark):
        return _materialize_to_path(build_df(), path)


@contextmanager
def temporarily_materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of the block and delete its files on exit."""
    with scratch(rows.sparkSession):
        yield materialize(rows, "rows")


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tallyweek-", ignore_cleanup_errors=True)


def _materialize_to_path(rows: DataFrame, path: str) -> DataFrame:
    """Write to ``path`` and read back. The write's shuffle files are never reused, so they are cleaned up eagerly."""
    spark = rows.sparkSession
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
