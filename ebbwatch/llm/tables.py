"""Readers for the corpus tables, each a `<name>.parquet` file or directory under `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.sources import files
from ebbwatch.sources.tables import table_path

_SMALL_FILE_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents for expensive per-row work, repartitioning a single small file over all cores.

    Such a file may contain only one row group, which Spark would process in a single task.
    """
    path = table_path(data_dir, "documents")
    docs = read_documents(spark, data_dir)
    if (
        files.is_file(spark, path)
        and files.get_file_size(spark, path) <= _SMALL_FILE_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read rater labels for a subset of documents: `doc_id` and 0/1 flags `quality` and `toxic`."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id`, `embedding` and `label`."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, one row per turn: `conv_id`, `turn`, `role` and `text`."""
    return spark.read.parquet(table_path(data_dir, "conversations"))
