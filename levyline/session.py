"""SparkSession setup and helpers for running independent Spark jobs concurrently."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# Streaming state grows with the number of returns, so store it on disk rather than on the JVM heap.
STREAM_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load compiles several hundred classes, which the next run or micro-batch reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Loading the ICU case tables takes seconds in every JVM, and no job uses a collation.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Cap file listing parallelism. By default, Spark launches one task per path in a scan.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Recording Python call sites triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("levyline").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small writes use cores left idle by large ones.

    Waits for all of them, then returns their results or raises the first failure.
    """

    def inherit_local_properties(action: Callable[[], Any]) -> Callable[[], Any]:
        # Each thread gets its own copy of the caller's job group and other local properties.
        return inheritable_thread_target(spark)(action)

    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_local_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def ship_module_to_executors(module_name: str) -> None:
    """Register a module for pickling by value, so its functions are serialized with the tasks that call them.

    Executors then need neither this package installed nor ``--py-files``.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
