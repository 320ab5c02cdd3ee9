"""Incremental processing of new events: upserts, encoding, scoring and drift monitoring."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import encoding, profiling
from ebbwatch.operators.cleaning import deduplicate_events, prepare_events
from ebbwatch.operators.encoding import Dictionaries
from ebbwatch.operators.resampling import ClassBalance
from ebbwatch.plans import maintenance
from ebbwatch.plans.event_model import score_feed, train_churn_scorer
from ebbwatch.queries import shared_sql as sql
from ebbwatch.schema import EVENT_FEATURES
from ebbwatch.sources.tables import read_feed, read_log
from ebbwatch.sources.workspace import create_scratch_folder


def merge_feed_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected events into a stored copy of the log."""
    table = maintenance.store_log(
        read_log(spark, data_dir), create_scratch_folder(spark, "log")
    )
    maintenance.merge_feed(table, read_feed(spark, data_dir))
    return table.read()


MERGE_FEED_INTO_LOG_SQL = """
SELECT *, NULL::TIMESTAMP AS received_at, 'log' AS origin
FROM activity_log ANTI JOIN activity_feed USING (event_id)
UNION ALL
SELECT DISTINCT *, if(event_id IN (SELECT event_id FROM activity_log), 'replaced', 'added')
FROM activity_feed
"""


def refresh_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user feature store from the log, then apply the feed in daily increments."""
    store = maintenance.UserFeatureStore(
        spark, create_scratch_folder(spark, "user-features")
    )
    store.refresh(read_log(spark, data_dir), read_feed(spark, data_dir))
    return store.read()


REFRESH_USER_FEATURES_SQL = f"""
WITH merged AS (SELECT * REPLACE ({sql.USER_KEY} AS user_id) FROM ({MERGE_FEED_INTO_LOG_SQL}))
SELECT user_id, count(*) AS n_events, {sql.ACTION_COUNTS},
    (count(*) FILTER (page IN {sql.CHURN_PAGES}) > 0)::INTEGER AS churned
FROM merged WHERE user_id IS NOT NULL GROUP BY user_id
"""


def encode_new_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feed with saved dictionaries fitted on the log, handling unseen categories."""
    events = prepare_events(read_log(spark, data_dir))
    path = f"{create_scratch_folder(spark, 'encoder')}/dictionaries"
    encoding.build_event_dictionary_entries(
        events, ClassBalance.measure(events)
    ).write.parquet(path)

    feed_events = prepare_events(deduplicate_events(read_feed(spark, data_dir)))
    encoded = encoding.encode_events(feed_events, Dictionaries.load(spark, path))
    return encoded.select("event_id", *EVENT_FEATURES, "n_unseen")


ENCODE_NEW_ACTIVITY_SQL = f"""
WITH {sql.LOG_EVENTS}, {sql.MODEL_ROWS}, {sql.FEED_EVENTS}
SELECT event_id, {sql.EVENT_ENCODING},
    4 - (SELECT count(*) FROM dictionaries
         WHERE value = CASE field WHEN 'gender' THEN e.gender WHEN 'level' THEN e.level
                                  WHEN 'os' THEN e.os ELSE e.browser END)::INTEGER AS n_unseen
FROM arrivals e
"""


def score_new_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the tuned model and its encoder, reload them and score the feed's events."""
    output_dir = create_scratch_folder(spark, "scoring")
    train_churn_scorer(read_log(spark, data_dir)).save(f"{output_dir}/scorer")
    return score_feed(
        read_feed(spark, data_dir), f"{output_dir}/scorer", f"{output_dir}/scores"
    )


# Model input features for each feed event; nulls are treated as 0 when scoring.
FEED_FEATURES_SQL = f"""
WITH {sql.LOG_EVENTS}, {sql.MODEL_ROWS}, {sql.FEED_EVENTS}
SELECT event_id, user_id, num_songs IS NOT NULL AS known_user, churn::DOUBLE AS label,
    {sql.EVENT_ENCODING}, {sql.USER_FEATURE_COLUMNS}
FROM arrivals e LEFT JOIN engagement USING (user_id) WHERE user_id IS NOT NULL
"""


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category distributions in the feed and the log to detect drift and unseen values."""
    feed_events = deduplicate_events(read_feed(spark, data_dir))
    return profiling.category_drift(read_log(spark, data_dir), feed_events)


CATEGORY_DRIFT_SQL = f"""
WITH {sql.LOG_EVENTS}, {sql.FEED_EVENTS},
sides AS (
    SELECT true AS in_log, gender, level, page, os, browser FROM described
    UNION ALL SELECT false, gender, level, page, os, browser FROM arrivals),
shares AS (
    SELECT field, coalesce(category, 'Undefined') AS value,
        count(*) FILTER (in_log) AS n_log, count(*) FILTER (NOT in_log) AS n_feed,
        n_log / (SELECT greatest(count(*), 1) FROM described) AS share_log,
        n_feed / (SELECT greatest(count(*), 1) FROM arrivals) AS share_feed
    FROM sides UNPIVOT INCLUDE NULLS (category FOR field IN (gender, level, page, os, browser))
    GROUP BY field, value)
SELECT *, CASE WHEN n_log = 0 THEN 'new' WHEN n_feed = 0 THEN 'gone' ELSE 'both' END AS presence,
    sum(abs(share_log - share_feed)) OVER (PARTITION BY field) / 2 AS field_distance
FROM shares
"""
