"""Streaming counts of events, songs, errors and churn per hour and subscription tier."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.functions import times
from ebbwatch.functions.events import is_churn, fill_missing_category, page_counts
from ebbwatch.schema import ERROR, PLAY
from ebbwatch.sources.stored_table import StoredTable
from ebbwatch.streaming import runtime

MAX_DELAY_HOURS = 24


def is_on_time(max_delay_hours: int = MAX_DELAY_HOURS) -> Column:
    """Return whether an event has a valid timestamp and arrived within `max_delay_hours` of it.

    The check depends only on the event itself, so it is independent of processing order.
    """
    deadline = F.timestamp_add("HOUR", F.lit(max_delay_hours), times.utc_time())
    return times.is_valid_time() & (F.col("received_at") <= deadline)


def hourly_counts(events_df: DataFrame) -> DataFrame:
    """Count events, songs, errors and churn events per UTC hour and subscription tier."""
    return events_df.groupBy(
        F.expr(f"ts - ts % {times.HOUR_MS} AS hour_start_ts"),
        fill_missing_category("level").alias("level"),
    ).agg(
        F.count("*").alias("n_events"),
        *page_counts({"n_songs": PLAY, "n_errors": ERROR}),
        F.count_if(is_churn()).alias("n_churn"),
    )


def start(
    feed_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
    state_ttl: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start one query to maintain hourly counts and one to quarantine late or invalid events."""
    spark = feed_df.sparkSession
    on_time_df = feed_df.filter(is_on_time()).select("event_id", "ts", "level", "page")
    counts_df = hourly_counts(
        runtime.deduplicate_stream(on_time_df, ["event_id"], state_ttl)
    )
    rejected_df = runtime.deduplicate_stream(
        feed_df.filter(~is_on_time()), ["event_id"], state_ttl
    )
    writer = rejected_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/set_aside"
    )
    table = _table(spark, output_dir)
    return (
        runtime.start_upserts(
            counts_df, table, f"{output_dir}/checkpoint/hours", interval
        ),
        runtime.start(spark, writer, f"{output_dir}/checkpoint/set_aside", interval),
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current hourly counts, including hours that are still in progress."""
    return _table(spark, output_dir).read()


def read_quarantined_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all columns of the deduplicated events that were late or had no valid timestamp."""
    return spark.read.parquet(f"{output_dir}/set_aside")


def _table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/hours", key=["hour_start_ts", "level"])
