"""Shared streaming helpers for query lifecycle management, deduplication and upserts."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ebbwatch import settings
from ebbwatch.sources.stored_table import StoredTable

# State grows with users and events, so store it on disk rather than on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every `interval`, such as `1 minute`.

    If `interval` is None, process all available data and then stop.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    with settings.defaults(spark, _STATE_STORE_DEFAULTS):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def start_upserts(
    totals_df: DataFrame, table: StoredTable, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Keep `table` in sync with a streaming aggregate by upserting each batch's updated rows.

    The rows are totals rather than increments, so replaying a batch is idempotent.
    """
    table.create(totals_df.schema)
    update_writer = totals_df.writeStream.outputMode("update")
    writer = update_writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))
    return start(totals_df.sparkSession, writer, checkpoint_dir, interval)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], state_ttl: str | None = None
) -> DataFrame:
    """Deduplicate a stream across micro-batches, keeping the first row for each key.

    By default, state is retained indefinitely, so the result is exact for any delay. Set
    `state_ttl`, such as `30 days`, to bound the state. Duplicates that arrive after the TTL, in
    processing time, are emitted again. Rows are never dropped for being late.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", pa.arange(0, len(batch))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    # Streaming deduplication has no map-side step, so all duplicates of a hot key would otherwise
    # be shuffled to one task.
    prefiltered_df = stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
    if state_ttl is None:
        return prefiltered_df.dropDuplicates(keys)
    timestamped_df = prefiltered_df.withColumn("_seen_at", F.current_timestamp())
    watermarked_df = timestamped_df.withWatermark("_seen_at", state_ttl)
    return watermarked_df.dropDuplicatesWithinWatermark(keys).drop("_seen_at")
