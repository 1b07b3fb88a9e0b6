"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 10

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Map each distinct item to its ``action`` result. All actions finish before the first error is raised."""
    items = list(dict.fromkeys(items))
    if len(items) <= 1:
        return {item: action(item) for item in items}
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each thread inherits its own copy of the caller's job group and tags.
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
