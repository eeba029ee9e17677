"""Spark session setup and helpers for running concurrent Spark jobs from one process."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
T = TypeVar("T")

DEFAULT_SETTINGS = {
    # Joins rely on AQE to choose broadcasts from runtime sizes and to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single rebuild compiles more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_settings_lock = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("reelmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def cores(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for steps that must avoid size-based coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore the previous values on exit."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, func: Callable[[K], T], keys: Iterable[K]
) -> dict[K, T]:
    """Call ``func(key)`` for each key in a thread pool, so small Spark jobs can use idle cores.

    Waits for every call to succeed or fail before raising the first error.
    """
    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), key
            )
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps with :func:`map_concurrently` and return their results."""
    return list(map_concurrently(spark, lambda step: step(), steps).values())
