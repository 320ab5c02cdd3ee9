"""Shared storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ebbwatch import settings
from ebbwatch.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Without that setting a local session falls back to a temporary folder, which goes when the
    application ends. A cluster has no folder that every machine is known to see, so there the
    setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    current = sc.getCheckpointDir()
    if current is None or (
        configured and not files.is_within(spark, current, configured)
    ):
        root = checkpoint_root(configured, sc.master)
        sc.setCheckpointDir(
            configured or files.create_session_folder(spark, root, "ebbwatch")
        )
    return sc.getCheckpointDir()


def checkpoint_root(configured_dir: str | None, master: str) -> str:
    """Return the configured checkpoint root, falling back to the temp directory in local mode."""
    if configured_dir:
        return configured_dir
    if master == "local" or master.startswith("local["):
        return f"file:{tempfile.gettempdir()}"
    raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return files.create_session_folder(spark, shared_folder(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint. Intended for aggregates that are reused."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` as temporary Parquet so that later reads benefit from column pruning."""
    spark = rows.sparkSession
    location = f"{create_scratch_folder(spark, prefix)}/rows"
    rows.write.partitionBy(*partition_by).parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def spill_partitioned(rows: DataFrame, prefix: str, partition_col: str) -> DataFrame:
    """Call `spill`, partitioning by a low-cardinality column to enable partition pruning."""
    # Keeping one writer open per partition value lets tasks skip sorting their rows.
    with settings.defaults(
        rows.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "8"}
    ):
        return spill(rows, prefix, [partition_col])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
