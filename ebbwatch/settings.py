"""Session settings for performance tuning. They affect the query plan, never the result."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_BROADCAST_BYTES = "spark.ebbwatch.maxBroadcastBytes"
MAX_GROUP_ROWS = "spark.ebbwatch.maxGroupRows"
MAX_BATCH_BYTES = "spark.ebbwatch.maxBatchBytes"
MAX_CONCURRENT_JOBS = "spark.ebbwatch.maxConcurrentJobs"
MAX_CACHED_ROWS = "spark.ebbwatch.maxCachedRows"
MAX_SEPARATE_FIT_ROWS = "spark.ebbwatch.maxSeparateFitRows"

_MIB = 1024 * 1024
# About 1 GB per core, assuming a few hundred bytes per row when fitting trees.
_CACHED_ROWS_PER_CORE = 3_000_000


@contextmanager
def defaults(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply default values for settings that are not set in the session."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size at which a lookup table is broadcast, not shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * _MIB)))


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key before a skewed key is split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit per micro-batch. The default scales with shuffle partitions."""
    return int(
        spark.conf.get(MAX_BATCH_BYTES, str(256 * _MIB * shuffle_partitions(spark)))
    )


def max_concurrent_jobs(spark: SparkSession) -> int:
    """Return the limit on concurrent fits or report sections. Each fit caches its training data."""
    return int(spark.conf.get(MAX_CONCURRENT_JOBS, "10"))


def max_cached_rows(spark: SparkSession) -> int:
    """Return the limit on rows cached across concurrent folds. The default scales with cores."""
    default = _CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(MAX_CACHED_ROWS, str(default)))


def max_separate_fit_rows(spark: SparkSession) -> int:
    """Return the row limit for fitting boosted trees per fold rather than in shared passes."""
    return int(spark.conf.get(MAX_SEPARATE_FIT_ROWS, "100000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, n_rows: int, min_rows: int, max_rows: int) -> int:
    """Return the task count for `n_rows`: shuffle partitions, clamped by rows-per-task limits."""
    target_tasks = min(math.ceil(n_rows / min_rows), shuffle_partitions(spark))
    return max(1, target_tasks, math.ceil(n_rows / max_rows))
