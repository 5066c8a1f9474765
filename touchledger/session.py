"""Spark session configuration and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings only affect performance and resource usage, never results.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_RUNTIME_CONFIG = {
    # Codegen for wide visit rows produces methods so large that the JVM JIT-compiles them late or never.
    "spark.sql.codegen.hugeMethodLimit": "1500",
    # Split skewed join partitions at lower thresholds, even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid sorting the fact table: use a shuffled hash join when AQE finds every dimension partition small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("touchledger").config(
        map={**_STARTUP_CONFIG, **(config or {})}
    )
    return apply_default_config(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_default_config(spark: SparkSession) -> SparkSession:
    """Apply the default runtime config without overriding values that are already set."""
    # Tables are partitioned by day, and by default Spark launches one listing task per partition directory.
    listing_config = {
        _LISTING_PARALLELISM_KEY: str(max(8, spark.sparkContext.defaultParallelism))
    }
    for key, value in (_DEFAULT_RUNTIME_CONFIG | listing_config).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently so that small jobs do not leave the cluster idle.

    Waits for all steps to finish, then returns their results in input order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
