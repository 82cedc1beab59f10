"""Run independent Spark jobs concurrently so that straggler tasks do not leave cores idle."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_JOBS = 8


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently and return the results in input order.

    Jobs inherit the caller's job group and scheduler pool. All jobs finish before any exception
    is raised.
    """
    with ThreadPoolExecutor(_MAX_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
