"""Spark session helpers: optional recommended config, temporary overrides and concurrent jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Let AQE split joins skewed by event, site or organism, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compatible with other engines, and provides statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep compiled generated code cached across reports and batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum compressed bytes per task inside a :func:`small_tasks` block.
_SMALL_TASK_BYTES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    # Scaled down proportionally so that each task still reads the usual number of small files.
    "spark.sql.files.openCostInBytes": 2**19,
}

# Maps (session, config key) to (original value, number of active overrides).
_conf_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}
_conf_lock = Lock()


def session_builder(name: str = "labtally") -> SparkSession.Builder:
    """Return a builder with the recommended config. The caller sets master, memory and partitions."""
    return SparkSession.Builder().appName(name).config(map=RECOMMENDED_CONF)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, the useful limit for splitting a skewed key."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block.

    Overrides are visible to other jobs in the session, so they must not affect query results.
    If blocks overlap, the last one to exit restores the value from before the first one entered.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_conf(spark, key, value))
        yield


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce partition sizes for a block that sorts or aggregates whole tables.

    Spark sizes tasks by compressed bytes, but rows of ids and codes take 10 to 30 times as much
    space in a sort or a hash table. Session settings that are already smaller are preserved.
    """
    size_overrides = {
        key: str(min(max_bytes, _parse_bytes(spark.conf.get(key))))
        for key, max_bytes in _SMALL_TASK_BYTES.items()
    }
    with overridden(spark, size_overrides):
        yield


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    with _conf_lock:
        original, ref_count = _conf_overrides.get((spark, key)) or (
            spark.conf.get(key, None),
            0,
        )
        spark.conf.set(key, value)
        _conf_overrides[spark, key] = (original, ref_count + 1)
    try:
        yield
    finally:
        with _conf_lock:
            _, ref_count = _conf_overrides.pop((spark, key))
            if ref_count > 1:
                _conf_overrides[spark, key] = (original, ref_count - 1)
            elif original is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run small, independent Spark jobs in threads to overlap their waits, and return the results."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
