"""Maintain each user's engagement features and current subscription tier from a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.functions.events import page_counts
from ebbwatch.operators.cleaning import (
    filter_by_pages,
    prepare_events,
    filter_user_events,
)
from ebbwatch.operators.engagement import songs_per_session
from ebbwatch.schema import ACTION_PAGES, ACTIONS, PLAY
from ebbwatch.sources.stored_table import StoredTable
from ebbwatch.streaming import runtime


def aggregate_streaming_features(
    log_df: DataFrame, state_ttl: str | None = None
) -> DataFrame:
    """Aggregate user features from a stream, using fixed-size state per user and per session.

    Sessions are counted by adding one marker row for each session's first play. Keeping a set of
    sessions per user instead would let the state grow without bound for a shared account.
    """
    events_df = filter_user_events(prepare_events(log_df))
    session_key = ["user_id", "session_id"]
    first_plays_df = runtime.deduplicate_stream(
        filter_by_pages(events_df, PLAY).select(*session_key), session_key, state_ttl
    )
    level_struct = F.when(F.col("ts").isNotNull(), F.struct("ts", "event_id", "level"))
    return (
        events_df.select("user_id", "page", level_struct.alias("latest"))
        .unionByName(
            first_plays_df.selectExpr("user_id", "1 AS marker"),
            allowMissingColumns=True,
        )
        .groupBy("user_id")
        .agg(
            *page_counts(ACTION_PAGES),
            F.count("marker").alias("song_sessions"),
            F.max("latest").alias("latest"),
        )
        .select(
            "user_id",
            *ACTIONS,
            songs_per_session(),
            F.col("latest.ts").alias("last_ts"),
            "latest.level",
        )
    )


def start(
    log_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    state_ttl: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the features of the users updated by each micro-batch."""
    table = _table(log_df.sparkSession, output_dir)
    features_df = aggregate_streaming_features(log_df, state_ttl)
    return runtime.start_upserts(
        features_df, table, f"{output_dir}/checkpoint", trigger_interval
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current user features."""
    return _table(spark, output_dir).read()


def _table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/users", key=["user_id"])
