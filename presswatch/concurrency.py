"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_THREADS = 8


def run_concurrently(spark: SparkSession, funcs: Iterable[Callable[[], T]]) -> list[T]:
    """Run `funcs` in a thread pool and return their results in order. Errors are raised only after all finish."""
    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_session(func)) for func in funcs
        ]
    return [future.result() for future in futures]
