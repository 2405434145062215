"""Scratch space for intermediate results, on shared storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from creditloom.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)

Rows = TypeVar("Rows", DataFrame, RDD)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory; only local mode falls back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="creditloom-"))
    return spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory on shared storage, which is deleted on exit."""
    parent_dir = shared_folder(spark)
    if parent_dir not in _run_folders:
        _run_folders[parent_dir] = folders.create_temp_folder(
            spark, parent_dir, prefix="creditloom"
        )
    return _run_folders[parent_dir]


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path cleaned up with the active ``scratch_scope``, or otherwise on exit."""
    parent_dir = _scope_folder.get() or run_folder(spark)
    return folders.join(parent_dir, f"{prefix}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread created within the block."""
    with folders.scratch(spark, run_folder(spark)) as scratch_dir:
        token = _scope_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new path as Parquet and read it back, truncating its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed only once."""
    return materialize_at(df, new_folder(df.sparkSession, prefix))


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    path = new_folder(spark, prefix)
    with scratch_scope(spark):
        return materialize_at(build_df(), path)


@contextmanager
def cached(df: Rows) -> Iterator[Rows]:
    """Cache ``df`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()
