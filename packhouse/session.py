"""Spark session configuration and helpers for running independent jobs concurrently.

These settings only affect performance and load balancing, never results.
"""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Settings that can be applied to a running session.
RUNTIME_SETTINGS = {
    # Split a skewed join partition once it is twice the median size, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # A partitioned write has at most five output partitions, so enough concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

STARTUP_SETTINGS = {
    # A recurring job runs the same few hundred stages every time; keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Collecting debug and UI details for every expression and plan adds significant overhead to short jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    spark = (
        SparkSession.builder.appName("packhouse")
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    apply_default_settings(spark, RUNTIME_SETTINGS)
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each of ``settings`` unless it is already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` for all items concurrently, so that small tables don't leave the cluster idle.

    Waits for all jobs to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run distinct ``jobs`` with ``map_concurrently`` and return their results in order."""
    return list(map_concurrently(spark, lambda job: job(), jobs).values())
