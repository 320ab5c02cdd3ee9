"""User-level churn queries: labels, churned versus retained comparisons and risk prediction."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.models import odds, segments
from ebbwatch.operators import comparison
from ebbwatch.operators.cleaning import prepare_events
from ebbwatch.operators.users import (
    churn_labels,
    features_before_churn,
    weekly_snapshots,
)
from ebbwatch.plans.forecast import forecast_churn
from ebbwatch.plans.user_risk import predict_user_risk
from ebbwatch.queries import shared_sql as sql
from ebbwatch.sources.tables import read_log, table_path
from ebbwatch.sources.workspace import create_scratch_folder

_WITH_USERS = f"""
WITH {sql.TIMELINE},
earlier AS (
    SELECT *, min(ts) FILTER (churn = 1) OVER (PARTITION BY user_id) AS churn_ts
    FROM timeline QUALIFY churn_ts IS NULL OR ts < churn_ts),
latest AS (
    SELECT user_id, (churn_ts IS NOT NULL)::INTEGER AS label, gender, level, os, browser, region
    FROM earlier
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) = 1),
counts AS (
    SELECT user_id, count(DISTINCT event_date) AS active_days, {sql.ACTION_COUNTS}
    FROM earlier GROUP BY user_id),
users AS (
    SELECT * REPLACE (coalesce(songs_persession, 0) AS songs_persession)
    FROM latest JOIN counts USING (user_id)),
actions AS (
    FROM (SELECT *, num_songs AS songs FROM users)
    UNPIVOT (times FOR action IN ({sql.ACTION_COLUMNS})))"""


def user_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's churn label, tenure, and the time and page of their first churn event."""
    return churn_labels(prepare_events(read_log(spark, data_dir)))


USER_CHURN_LABELS_SQL = f"""
WITH {sql.TIMELINE}
SELECT user_id, max(churn) AS churned,
    count(*) FILTER (page = 'Cancellation Confirmation') AS n_cancellations,
    count(*) FILTER (page = 'Submit Downgrade') AS n_downgrades,
    min(ts) AS first_ts, max(ts) AS last_ts, min(ts) FILTER (churn = 1) AS first_churn_ts,
    first(page ORDER BY ts, page) FILTER (churn = 1) AS first_churn_page,
    (coalesce(first_churn_ts, last_ts) - first_ts) / 86400000 AS tenure_days
FROM timeline GROUP BY user_id
"""


def user_features_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one labelled feature row per user, using only events before their first churn."""
    return features_before_churn(prepare_events(read_log(spark, data_dir)))


USER_FEATURES_BEFORE_CHURN_SQL = f"{_WITH_USERS} SELECT * FROM users"


def churned_vs_stayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churned and retained users' action rates per user, active day and 100 songs."""
    return comparison.churned_vs_stayed(user_features_before_churn(spark, data_dir))


CHURNED_VS_STAYED_SQL = f"""{_WITH_USERS}
SELECT label, action, count(*) AS n_users, sum(times)::BIGINT AS total,
    avg(times) AS mean_per_user, median(times) AS median_per_user,
    total / sum(active_days) AS per_active_day, 100 * total / nullif(sum(songs), 0) AS per_100_songs
FROM actions GROUP BY label, action
"""


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user churn rate by gender, tier, OS, browser and region."""
    return comparison.churn_rate_by_segment(user_features_before_churn(spark, data_dir))


CHURN_RATE_BY_SEGMENT_SQL = f"""{_WITH_USERS}
SELECT dimension, coalesce(category, 'Undefined') AS value, count(*) AS n_users,
    sum(label)::BIGINT AS n_churned, avg(label) AS churn_rate,
    avg(label) / (SELECT nullif(avg(label), 0) FROM users) AS lift
FROM (SELECT *, 'all' AS "all" FROM users)
    UNPIVOT INCLUDE NULLS (category FOR dimension IN ("all", gender, level, os, browser, region))
GROUP BY dimension, value
"""


def churn_by_action_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates with users bucketed by actions per song, such as adverts or errors."""
    return comparison.churn_by_action_rate(user_features_before_churn(spark, data_dir))


CHURN_BY_ACTION_RATE_SQL = f"""{_WITH_USERS}
SELECT action, least(20, 2 * (50 * times // songs))::INTEGER AS band, count(*) AS n_users,
    sum(label)::BIGINT AS n_churned, avg(label) AS churn_rate
FROM actions WHERE songs > 0 AND action != 'num_songs' GROUP BY action, band
"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each engagement feature for churned and retained users."""
    return comparison.feature_quantiles(user_features_before_churn(spark, data_dir))


def user_churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the churn odds ratio for each engagement feature, controlling for the others."""
    return odds.compute_odds_ratios(user_features_before_churn(spark, data_dir))


def engagement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four engagement segments and report each segment's churn rate."""
    return segments.segment_users_by_engagement(
        user_features_before_churn(spark, data_dir)
    )


def user_churn_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn per user with the best of four classifiers, evaluated on held-out users."""
    user_features = user_features_before_churn(spark, data_dir)
    return predict_user_risk(
        user_features, create_scratch_folder(spark, "user-risk")
    ).rows


def weekly_churn_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each active user's features every Monday, labelled by churn in the next 14 days."""
    return weekly_snapshots(prepare_events(read_log(spark, data_dir)))


WEEKLY_CHURN_SNAPSHOTS_SQL = f"""
WITH {sql.TIMELINE},
lives AS (
    SELECT user_id, min(event_date) AS began, min(event_date) FILTER (churn = 1) AS churned,
        (SELECT max(event_date) FROM timeline) AS last_day
    FROM timeline GROUP BY user_id),
recent AS (SELECT *, week_start + unnest([7, 14, 21, 28]) AS as_of FROM timeline),
latest AS (
    SELECT as_of, user_id, gender, level, os, browser, region, event_date FROM recent
    QUALIFY row_number() OVER (PARTITION BY as_of, user_id ORDER BY ts DESC, event_id DESC) = 1),
counts AS (
    SELECT as_of, user_id, count(DISTINCT event_date) AS active_days, {sql.ACTION_COUNTS}
    FROM recent GROUP BY as_of, user_id)
SELECT as_of, user_id,
    CASE WHEN as_of + 13 > last_day THEN NULL WHEN churned <= as_of + 13 THEN 1 ELSE 0 END AS label,
    gender, level, os, browser, region, active_days, {sql.ACTION_COLUMNS},
    coalesce(songs_persession, 0) AS songs_persession,
    (as_of - began)::INTEGER AS tenure_days, (as_of - event_date)::INTEGER AS idle_days
FROM latest JOIN counts USING (as_of, user_id) JOIN lives USING (user_id)
WHERE as_of <= last_day + 1 AND (churned IS NULL OR churned >= as_of)
"""


def churn_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14-day churn per user every Monday, using only labels known as of that date."""
    log_path = table_path(data_dir, "activity_log")
    return forecast_churn(
        spark, log_path, create_scratch_folder(spark, "forecasts")
    ).rows
