"""SparkSession builder and session utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Prefer a shuffled hash join to a sort-merge join when AQE finds every partition of one side within this size.
SHUFFLED_HASH_JOIN_SETTINGS = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}
# Two-level aggregation probes a small hash map first, which is wasted work for high-cardinality grouping keys.
HIGH_CARDINALITY_AGG_SETTINGS = {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false"
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the call site of every column expression adds about 50% to plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads, micro-batches and solver iterations repeat their plans, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **SHUFFLED_HASH_JOIN_SETTINGS,
    # An attendance row compresses to a few bytes, so even small files and shuffle blocks are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for rollbook jobs. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("rollbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return the value of a size setting, such as "16m" or "4096b", in bytes."""
    value = spark.conf.get(key).strip().lower().removesuffix("b")
    return (
        int(value)
        if value.isdigit()
        else int(value[:-1]) << 10 * (1 + "kmgtp".index(value[-1]))
    )


def build_task_size_settings(spark: SparkSession, max_bytes: int) -> dict[str, str]:
    """Return settings that cap the target size of file scan and shuffle partitions at ``max_bytes``."""
    keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    return {key: str(min(max_bytes, get_setting_bytes(spark, key))) for key in keys}


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small tables do not leave the cluster idle.

    Blocks until all actions finish. If several fail, the first exception in input order is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
