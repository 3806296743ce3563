"""SparkSession utilities."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_OPTIONS = {
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs reuse more generated classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "kithlens", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session that takes its master and resources from ``spark-submit`` or ``options``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_OPTIONS, **(options or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled. A negative size threshold disables them."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def estimate_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return a task count that uses every core and averages at most ``rows_per_task`` rows per task."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


@contextmanager
def settings(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Override session options inside a ``with`` block and restore the previous values on exit."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results.

    All tasks finish before the first failure is raised, so no writes are still in progress
    when the caller cleans up.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]
