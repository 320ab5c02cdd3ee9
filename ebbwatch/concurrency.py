"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from ebbwatch import settings

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run actions on a thread pool in the caller's job group and return their results in order.

    An iterative fit is a sequence of short jobs, and the cluster idles between them unless several
    fits run concurrently. `max_workers` can lower the session's concurrency limit but not raise it.
    """
    session_limit = settings.max_concurrent_jobs(spark)
    with ThreadPoolExecutor(min(session_limit, max_workers or session_limit)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
