"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.plans.event_model import train_churn_scorer
from ebbwatch.plans.ingest import accepted, replay_delivery
from ebbwatch.queries import shared_sql as sql
from ebbwatch.schema import EVENT_COLUMNS
from ebbwatch.sources import json_lines
from ebbwatch.sources.tables import read_line_archive, read_log, stream_feed, stream_log
from ebbwatch.sources.workspace import create_scratch_folder
from ebbwatch.streaming import alerts, hourly, ingest, scoring, user_features
from ebbwatch.streaming.runtime import await_all


def stream_ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON files as they arrive and append labelled events to a date-partitioned table."""
    landing_dir = replay_delivery(read_line_archive(spark, data_dir))
    output_dir = create_scratch_folder(spark, "live-events")
    await_all(ingest.start(json_lines.stream_lines(spark, landing_dir), output_dir))
    events = accepted(ingest.read(spark, output_dir))
    return events.select("file_name", *EVENT_COLUMNS, "churn", "event_date")


STREAM_INGEST_JSON_SQL = f"""
WITH {sql.VALID_LINES}
SELECT * EXCLUDE (event_id) REPLACE ({sql.USER_KEY} AS user_id),
    if(page IN {sql.CHURN_PAGES}, 1, 0) AS churn,
    epoch_ms(if({sql.VALID_TIME}, ts, NULL))::DATE AS event_date
FROM good_lines
"""


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts per tier, quarantining events that arrive over 24 hours late."""
    output_dir = create_scratch_folder(spark, "live-hours")
    await_all(*hourly.start(stream_feed(spark, data_dir), output_dir))
    return hourly.read(spark, output_dir)


STREAM_HOURLY_ACTIVITY_SQL = f"""
WITH {sql.FEED_EVENTS}
SELECT epoch_ms(date_trunc('hour', moment)) AS hour_start_ts,
    coalesce(level, 'Undefined') AS level, count(*) AS n_events,
    count(*) FILTER (page = 'NextSong') AS n_songs, count(*) FILTER (page = 'Error') AS n_errors,
    count(*) FILTER (churn = 1) AS n_churn
FROM arrivals WHERE {sql.VALID_TIME} AND received_at <= moment + INTERVAL 24 HOUR GROUP BY 1, 2
"""


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain every user's engagement features and current tier from the event stream."""
    output_dir = create_scratch_folder(spark, "live-users")
    await_all(user_features.start(stream_log(spark, data_dir), output_dir))
    return user_features.read(spark, output_dir)


STREAM_USER_FEATURES_SQL = f"""
WITH {sql.LOG_EVENTS}
SELECT user_id, {sql.ACTION_COUNTS}, max(ts) AS last_ts,
    last(level ORDER BY ts, event_id) FILTER (ts IS NOT NULL) AS level
FROM described WHERE user_id IS NOT NULL GROUP BY user_id
"""


def stream_churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert per cancellation or downgrade, with the user's activity in the prior hour."""
    output_dir = create_scratch_folder(spark, "live-alerts")
    await_all(alerts.start(stream_feed(spark, data_dir), output_dir))
    return alerts.read(spark, output_dir)


STREAM_CHURN_ALERTS_SQL = f"""
WITH {sql.FEED_EVENTS}, timed AS (FROM arrivals WHERE user_id IS NOT NULL AND {sql.VALID_TIME})
SELECT alert.event_id, alert.user_id, alert.page, alert.ts,
    count(*) FILTER (e.page = 'NextSong') AS n_songs,
    count(*) FILTER (e.page = 'Thumbs Down') AS thumbs_down,
    count(*) FILTER (e.page = 'Roll Advert') AS n_adverts,
    count(*) FILTER (e.page = 'Error') AS n_errors
FROM timed alert
    LEFT JOIN timed e ON e.user_id = alert.user_id AND alert.ts - e.ts BETWEEN 1 AND 3600000
WHERE alert.churn = 1 GROUP BY ALL
"""


def stream_score_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming events with a saved gradient-boosted model and update per-user churn risk."""
    output_dir = create_scratch_folder(spark, "live-risk")
    train_churn_scorer(read_log(spark, data_dir), "boosted_trees").save(
        f"{output_dir}/scorer"
    )
    await_all(
        scoring.start(stream_feed(spark, data_dir), f"{output_dir}/scorer", output_dir)
    )
    return scoring.read(spark, output_dir)
