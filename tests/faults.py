"""Fault injection helpers that simulate crashes at commit time and executor loss."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from unittest import mock

from pyspark.sql import SparkSession

from ebbwatch.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Raise `SimulatedCrash` just before or just after the given table commit (1-based)."""
    original_commit = files.create_text
    commit_counter = count(1)

    def commit_with_fault(*args) -> None:
        should_crash = next(commit_counter) == number
        if after or not should_crash:
            original_commit(*args)
        if should_crash:
            raise SimulatedCrash

    with mock.patch.object(files, "create_text", commit_with_fault):
        yield


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[set[int]]:
    """Repeatedly drop all shuffle output and cached blocks, and yield the affected job ids.

    Each job is affected at most once, so Spark's stage attempt limit is never the cause of
    a failure.
    """
    sc = spark.sparkContext
    affected_job_ids = set()
    stop_event = threading.Event()
    spark_env = sc._jsc.sc().env()

    def inject_executor_loss() -> None:
        while not stop_event.wait(0.01):
            active_job_ids = set(sc.statusTracker().getActiveJobsIds())
            if active_job_ids and not active_job_ids & affected_job_ids:
                affected_job_ids.update(active_job_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in sc._jsc.getPersistentRDDs():
                    spark_env.blockManager().master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_executor_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()
