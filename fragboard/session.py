"""Spark session setup and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Logs compress to a few bytes per row, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # A task holds a sketch per day and operator, which soon exceeds the default of 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512",
    # Jobs run many short queries, so cache their generated code and skip sending the Python call
    # site of every expression to the JVM while building plans.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every sort and aggregate in a task first zeroes a memory page, which defaults to up to 64 MB.
    "spark.buffer.pageSize": "4m",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for match logs. The library also works with any other session."""
    builder = SparkSession.builder.appName("fragboard")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
