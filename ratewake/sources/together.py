"""Concurrent execution of independent writes."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, **actions: Callable[[], Result]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently and return their results by name.

    This keeps executors busy while an action's straggler tasks finish. Actions inherit the
    caller's job group. If one fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
