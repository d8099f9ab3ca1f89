"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage and survives executor loss. Unlike `DataFrame.checkpoint`, it preserves
column pruning and filter pushdown, and provides accurate size statistics for join planning.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from presswatch.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_session_dirs: dict[tuple[str, str], str] = {}
_session_dirs_lock = threading.Lock()
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def _get_session_dir(spark: SparkSession) -> str:
    """Get or create this application's subdirectory of the shared directory. It is deleted on application exit."""
    shared_dir = get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    with _session_dirs_lock:
        if cache_key not in _session_dirs:
            session_dir = f"{shared_dir}/presswatch-{uuid.uuid4().hex}"
            file_system, hadoop_path = files.get_fs_and_path(spark, session_dir)
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
            _session_dirs[cache_key] = session_dir
        return _session_dirs[cache_key]


def scratch_path(spark: SparkSession) -> str:
    """Return a new, unique scratch path."""
    return f"{_scope_dir.get() or _get_session_dir(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that long-running jobs do not exhaust storage."""
    scope_dir = scratch_path(spark)
    token = _scope_dir.set(scope_dir)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        file_system, hadoop_path = files.get_fs_and_path(spark, scope_dir)
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back, so that it is computed only once."""
    path = path or scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RollingMaterializer:
    """Materializes each result of an iterative computation and deletes the previous one."""

    def __init__(self) -> None:
        self._latest: str | None = None

    def __call__(self, df: DataFrame) -> DataFrame:
        path = scratch_path(df.sparkSession)
        materialized_df = materialize(df, path)
        if self._latest:
            file_system, hadoop_path = files.get_fs_and_path(
                df.sparkSession, self._latest
            )
            file_system.delete(hadoop_path, True)
        self._latest = path
        return materialized_df

    def keep(self) -> None:
        """Prevent the next call from deleting the latest table."""
        self._latest = None


def materialize_lazily(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> Callable[[], DataFrame]:
    """Return a thread-safe getter that materializes a table on first use, outside that thread's own scratch scope."""
    base_dir = scratch_path(spark)
    lock = threading.Lock()
    materialize_once = cache(
        lambda: materialize(build_df(), f"{base_dir}/{uuid.uuid4().hex}")
    )

    def get_or_materialize() -> DataFrame:
        with lock:
            return materialize_once()

    return get_or_materialize
