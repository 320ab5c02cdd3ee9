"""Readers for the service's four Parquet tables.

Each table is a file or directory named `<name>.parquet` in a common data directory.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch import settings
from ebbwatch.schema import EVENT_COLUMNS
from ebbwatch.sources import files

LOG_SCHEMA = ", ".join(["event_id bigint", *map(" ".join, EVENT_COLUMNS.items())])
FEED_SCHEMA = f"{LOG_SCHEMA}, received_at timestamp_ntz"
LINE_ARCHIVE_SCHEMA = "line_id bigint, file_name string, line_text string"
PREDICTION_SCHEMA = (
    "event_id bigint, run_name string, label double, "
    "raw_prediction array<double>, probability array<double>, prediction double"
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical activity log, with one row per page hit. `event_id` is unique."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(data_dir, "activity_log"))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read newly received events and corrections. Rows with the same `event_id` are duplicates."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "activity_feed"))


def read_line_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of raw JSON Lines files, with one row per line."""
    return spark.read.schema(LINE_ARCHIVE_SCHEMA).parquet(
        table_path(data_dir, "activity_lines")
    )


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read predictions and true labels for held-out events from previous model runs."""
    return spark.read.schema(PREDICTION_SCHEMA).parquet(
        table_path(data_dir, "past_predictions")
    )


def stream_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the activity log as a stream. See `read_log`."""
    return stream_parquet(spark, table_path(data_dir, "activity_log"), LOG_SCHEMA)


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the activity feed as a stream. See `read_feed`."""
    return stream_parquet(spark, table_path(data_dir, "activity_feed"), FEED_SCHEMA)


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table as a file stream."""
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.option(
        "maxBytesPerTrigger", settings.max_batch_bytes(spark)
    )
    return reader.schema(schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, without requiring a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
