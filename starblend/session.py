"""Spark session configuration, size estimates and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Memory, cores, shuffle partitions and spark.checkpoint.dir are left to the cluster configuration.
SESSION_SETTINGS = {
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Iterative and streaming jobs reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "starblend") -> SparkSession:
    """Get or create a SparkSession configured with ``SESSION_SETTINGS``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for expensive stages."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def planned_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, but far too high after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_in_parallel(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 4,
) -> list[Result]:
    """Run ``job`` on each item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
