"""Streaming ingestion of JSON log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.functions import times
from ebbwatch.functions.events import is_churn
from ebbwatch.plans.ingest import QUARANTINED, sort_out_lines
from ebbwatch.sources.tables import create_small_df
from ebbwatch.streaming import runtime


def label_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines and add the `churn` flag and `event_date` (null for invalid timestamps)."""
    return sort_out_lines(lines_df).withColumns(
        {
            "churn": is_churn().cast("int"),
            "event_date": F.when(times.is_valid_time(), times.event_date()),
        }
    )


def start(
    lines_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append streamed lines to a table partitioned by event date, quarantining malformed lines.

    The job is stateless and needs no shuffle. The file sink's log ensures exactly-once output.
    """
    writer = (
        label_lines(lines_df)
        .writeStream.format("parquet")
        .partitionBy(QUARANTINED, "event_date")
        .option("path", f"{output_dir}/events")
    )
    return runtime.start(
        lines_df.sparkSession, writer, f"{output_dir}/checkpoint", interval
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all ingested rows. Use `plans.ingest.accepted` and `quarantine` to split them."""
    schema = label_lines(
        create_small_df(spark, [], "file_name string, line_text string")
    ).schema
    return spark.read.schema(schema).parquet(f"{output_dir}/events")
