"""Spark session setup and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    # Joins salt only the hottest keys and rely on AQE to handle any remaining partition skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has one row per customer, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Syncs and micro-batches rerun the same multi-stage plans, so enlarge the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Prevent per-batch checkpoints from accumulating in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, configs: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``spark-submit`` sets the master and resources unless overridden."""
    builder = SparkSession.builder.appName("shoplake").config(
        map={**SETTINGS, **(configs or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, so large tables don't block small ones.

    Waits for all actions to finish before raising the first exception.
    """
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_actions_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> list[Any]:
    """Run zero-argument callables with ``run_concurrently`` and return their results in order."""
    return run_concurrently(spark, lambda action: action(), actions)
