"""Alerts for cancellations and downgrades, with the user's activity in the preceding hour.

Arbitrarily late events can still change an alert, so the required columns are retained in a
history table. Both the history and the alerts are partitioned by hour. Each batch recomputes only
the alerts it may affect and reads only the relevant partitions. Recomputing counts, unlike
incrementing them, is idempotent under duplicate deliveries and replayed batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ebbwatch.functions.times import HOUR_MS
from ebbwatch.operators.cleaning import (
    filter_by_pages,
    filter_timestamped_user_events,
    prepare_events,
)
from ebbwatch.operators.journeys import add_lookback_counts
from ebbwatch.operators.skew import Lookup, join_lookup
from ebbwatch.schema import ADVERT, CHURN_PAGES, ERROR, PLAY, THUMBS_DOWN
from ebbwatch.sources.stored_table import RangePartitioning, StoredTable
from ebbwatch.sources.workspace import cached
from ebbwatch.streaming import runtime

ALERT_PAGES = {
    "n_songs": PLAY,
    "thumbs_down": THUMBS_DOWN,
    "n_adverts": ADVERT,
    "n_errors": ERROR,
}

_EVENT = ("event_id", "user_id", "page", "ts")
_EVENT_SCHEMA = "event_id bigint, user_id int, page string, ts bigint"
_ALERT_SCHEMA = ", ".join([_EVENT_SCHEMA, *(f"{name} bigint" for name in ALERT_PAGES)])
_HOUR = f"ts div {HOUR_MS}"
_BY_HOUR = RangePartitioning("ts", HOUR_MS)


def start(
    feed_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains one alert per churn event in the feed."""
    spark = feed_df.sparkSession
    _table(spark, output_dir).create(StructType.fromDDL(_ALERT_SCHEMA))
    events_df = filter_by_pages(
        filter_timestamped_user_events(prepare_events(feed_df)),
        *CHURN_PAGES,
        *ALERT_PAGES.values(),
    )
    writer = events_df.select(*_EVENT).writeStream.foreachBatch(
        lambda batch_df, _: apply_batch(batch_df, output_dir)
    )
    return runtime.start(spark, writer, f"{output_dir}/checkpoint", interval)


def apply_batch(batch_df: DataFrame, output_dir: str) -> None:
    """Append a micro-batch's activity to the history, then upsert new and affected alerts."""
    spark = batch_df.sparkSession
    alerts_table = _table(spark, output_dir)
    history_table = _history(spark, output_dir)
    with cached(batch_df.distinct()) as new_df:
        activity_df = filter_by_pages(new_df, *ALERT_PAGES.values())
        history_table.append(activity_df)
        stale_df = _read_matching_hours(alerts_table, activity_df, shift=1).select(
            *_EVENT
        )
        with cached(
            filter_by_pages(new_df, *CHURN_PAGES).union(stale_df).distinct()
        ) as churn_df:
            if not churn_df.isEmpty():
                history_df = _read_matching_hours(
                    history_table, churn_df, shift=-1
                ).distinct()
                alerts_table.upsert(
                    add_lookback_counts(churn_df, history_df, ALERT_PAGES, HOUR_MS)
                )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current alerts."""
    return _table(spark, output_dir).read()


def _read_matching_hours(
    table: StoredTable, events_df: DataFrame, shift: int
) -> DataFrame:
    """Read rows matching a user and clock hour in `events_df`, or that hour plus `shift`."""
    times_df = events_df.selectExpr(
        "user_id", f"explode(array(ts, ts + {shift * HOUR_MS})) AS ts"
    )
    user_hours = Lookup.measure(
        times_df.selectExpr("user_id", f"{_HOUR} AS hour").distinct()
    )

    def filter_by_user_hours(df: DataFrame) -> DataFrame:
        return join_lookup(
            df.selectExpr("*", f"{_HOUR} AS hour"), user_hours, ["user_id", "hour"]
        )

    return table.read(near=times_df, only=filter_by_user_hours)


def _history(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/history", ranges=_BY_HOUR)


def _table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/alerts", ["event_id"], _BY_HOUR)
