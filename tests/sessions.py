"""Context managers for overriding the shared SparkSession's config and collecting its metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def configured(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark config values, restoring the originals on exit."""
    original_conf = spark.conf.getAll
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the total shuffle bytes written in the block."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return (
            jvm_context.statusStore()
            .executorSummary(jvm_context.env().executorId())
            .totalShuffleWrite()
        )

    byte_counts = []
    initial_bytes = get_total_shuffle_write()
    yield byte_counts
    byte_counts.append(get_total_shuffle_write() - initial_bytes)


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the number of rows each stage read from files."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext._jsc.statusTracker()
    row_counts, tag = [], uuid.uuid4().hex
    spark.sparkContext.addJobTag(tag)
    try:
        yield row_counts
    finally:
        spark.sparkContext.removeJobTag(tag)
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds()
    }
    # Spark evicts skipped stages from the status store first, and those read no rows.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    row_counts.extend(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in retained_stage_ids
    )
