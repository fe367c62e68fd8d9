"""Spark session defaults and helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")

_MAX_CONCURRENT_CALLS = 8
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each landing table row is a whole file, so the default 4096-row batch may not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Concurrent writers avoid a sort in jobs that write two or three tables in one pass.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Jobs also accept any caller-provided session."""
    builder = SparkSession.builder.appName("quayside").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def run_concurrently(
    spark: SparkSession, calls: Iterable[Callable[[], T]]
) -> list[Future[T]]:
    """Run the callables in a thread pool and wait for all of them to finish.

    They inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return [pool.submit(inheritable_thread_target(spark)(call)) for call in calls]
