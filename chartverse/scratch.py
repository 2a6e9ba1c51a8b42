"""Scratch storage for intermediate results that must survive executor loss.

All data is written under the shared folder set in ``spark.checkpoint.dir``, in one subfolder per
application.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chartverse.sources.folders import Folder, hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


class ScratchFolder:
    """A uniquely named folder under ``parent``. Only its creator writes to it, so the creator can safely delete it."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self._path = _unique_path(parent, label)

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        filesystem, path = hadoop_path(self._spark, self._path)
        filesystem.delete(path, True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on storage shared by all executors."""
    return _unique_path(_temporary_folder.get() or _application_folder(spark), label)


def scratch_root(spark: SparkSession) -> str:
    """Return the parent of all application folders, where later applications can find this one's scratch data."""
    return _application_folder(spark).rpartition("/")[0]


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. Persistent output must be written elsewhere."""
    folder = ScratchFolder(spark, _application_folder(spark), "temporary")
    token = _temporary_folder.set(folder.path)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitioning and row order."""
    _application_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table has size statistics and is columnar, so downstream joins broadcast it
    only if it really is small and can prune unused columns.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _unique_path(parent: str, label: str) -> str:
    return f"{parent}/{label}-{uuid.uuid4().hex[:12]}"


def _application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(Folder(spark, configured_dir).address()):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(f"file:{_local_temp_folder().name}")
    return sc.getCheckpointDir()


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="chartverse-", ignore_cleanup_errors=True)
