"""Submit independent Spark jobs concurrently to make use of idle executor cores."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 8


def run_concurrently(
    spark: SparkSession, *tasks: Callable[[], Any], max_workers: int = MAX_THREADS
) -> list[Any]:
    """Run ``tasks`` concurrently and return their results in submission order.

    If any fail, the first exception in submission order is raised after all tasks finish. Tasks
    inherit the caller's job group and tags, so they can be cancelled along with the caller's jobs.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
