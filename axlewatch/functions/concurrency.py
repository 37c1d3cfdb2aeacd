"""Run independent Spark actions concurrently, since a single action may underuse the cluster."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_WORKERS = 6


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run ``actions`` in a thread pool and return their results in input order.

    If an action fails, its exception is raised only after all other actions have finished.
    """
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
