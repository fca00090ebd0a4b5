"""Helpers for running independent Spark workloads, such as model fits, concurrently.

Boosting runs many short Spark jobs in sequence, so a single fit leaves the cluster mostly idle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENCY = 10
# Maximum total number of rows cached across concurrent fits.
MOST_ROWS_AT_ONCE = 100_000_000

_INTERRUPTION_MESSAGES = (
    "SPARK_JOB_CANCELLED",
    "SparkContext was shut down",
    "SparkContext has been shutdown",
    "stopped SparkContext",
)


def is_interruption(error: BaseException) -> bool:
    """Return whether ``error`` indicates job cancellation or SparkContext shutdown rather than a workload failure."""
    return any(message in str(error) for message in _INTERRUPTION_MESSAGES)


def max_concurrent_fits(rows: DataFrame) -> int:
    """Return how many fits can run concurrently on the materialized ``rows`` without evicting each other's cache."""
    return min(max(MOST_ROWS_AT_ONCE // max(rows.count(), 1), 1), MAX_CONCURRENCY)


def map_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENCY,
) -> list[Result]:
    """Apply ``work`` to each item in a thread pool. Threads inherit the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(at_once) as pool:
        # Wrap ``work`` once per item so that each thread gets its own copy of Spark's thread-local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run ``steps`` concurrently and return their results in order. The steps must not depend on each other."""
    return map_concurrently(spark, lambda step: step(), steps)
