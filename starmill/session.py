"""SparkSession setup and concurrent submission of independent Spark actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with a skewed key compress so well that the default threshold leaves tens of millions in one task.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # One load generates more classes than the default codegen cache holds, and streaming repeats it per micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_PARALLEL_ACTIONS = 8

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 8

K = TypeVar("K")
V = TypeVar("V")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("starmill")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so that tasks do not sort rows by partition before writing.

    A task that reaches ``MAX_OPEN_FILES`` partitions falls back to sorting its remaining rows.
    """
    previous_limit = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, max(int(previous_limit), MAX_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, previous_limit)


def run_in_parallel(
    spark: SparkSession, action: Callable[[K], V], keys: Iterable[K]
) -> dict[K, V]:
    """Run ``action`` for each key in a thread pool, so that small tables do not leave the cluster idle.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
