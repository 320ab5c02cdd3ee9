"""Historical analysis of sessions, subscription tiers, funnels, cohorts and reach."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import journeys, reach, trends
from ebbwatch.operators.cleaning import prepare_events
from ebbwatch.queries import shared_sql as sql
from ebbwatch.sources.tables import read_log


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_events(read_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session: start and end time, songs, listening time, adverts and churn flag."""
    return journeys.session_summary(_events(spark, data_dir))


SESSION_SUMMARY_SQL = f"""
WITH {sql.LOG_EVENTS}
SELECT user_id, session_id, count(*) AS n_events, count(*) FILTER (page = 'NextSong') AS n_songs,
    count(*) FILTER (page = 'Roll Advert') AS n_adverts,
    count(*) FILTER (page = 'Error') AS n_errors,
    coalesce(sum(length) FILTER (page = 'NextSong' AND length > 0 AND isfinite(length)), 0)
        AS listen_seconds,
    max(churn) = 1 AS churned,
    min(ts) FILTER ({sql.VALID_TIME}) AS start_ts, max(ts) FILTER ({sql.VALID_TIME}) AS end_ts,
    last(page ORDER BY ts, event_id) FILTER ({sql.VALID_TIME}) AS last_page
FROM described WHERE user_id IS NOT NULL AND session_id IS NOT NULL GROUP BY user_id, session_id
"""


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active, new and paying users, sessions, songs and churn by day."""
    return trends.daily_activity(_events(spark, data_dir))


DAILY_ACTIVITY_SQL = f"""
WITH {sql.TIMELINE}
SELECT event_date, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (ts = first_ts) AS new_users,
    count(DISTINCT user_id) FILTER (level = 'paid') AS paid_users,
    count(DISTINCT user_id) FILTER (page = 'Cancellation Confirmation') AS cancelling_users,
    count(DISTINCT user_id) FILTER (page = 'Submit Downgrade') AS downgrading_users,
    count(DISTINCT (user_id, session_id)) FILTER (session_id IS NOT NULL) AS n_sessions,
    count(*) FILTER (page = 'NextSong') AS n_songs,
    count(DISTINCT user_id) FILTER (churn = 1) / active_users AS churn_rate
FROM (SELECT *, min(ts) OVER (PARTITION BY user_id) AS first_ts FROM timeline)
GROUP BY event_date
"""


def weekly_user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly engagement per user, including inactive weeks, to detect declining usage."""
    return trends.weekly_user_engagement(_events(spark, data_dir))


WEEKLY_USER_ENGAGEMENT_SQL = f"""
WITH {sql.TIMELINE},
weeks AS (
    SELECT user_id,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
            AS week_start
    FROM timeline GROUP BY user_id)
SELECT user_id, week_start, count(DISTINCT event_date) AS active_days,
    count(*) FILTER (page = 'NextSong') AS n_songs,
    count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
    count(*) FILTER (page = 'Thumbs Down') AS thumbs_down,
    count(*) FILTER (page = 'Roll Advert') AS n_adverts,
    avg(n_songs) OVER (PARTITION BY user_id ORDER BY week_start
        ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS prior_mean_songs,
    n_songs / nullif(prior_mean_songs, 0) AS song_trend, count(*) FILTER (churn = 1) > 0 AS churned
FROM weeks LEFT JOIN timeline USING (user_id, week_start) GROUP BY user_id, week_start
"""


def tier_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each user's free and paid periods from the tier on their events."""
    return journeys.tier_spells(_events(spark, data_dir))


TIER_SPELLS_SQL = f"""
WITH {sql.TIMELINE},
changes AS (
    SELECT *, level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts, event_id)
        AS changed
    FROM timeline WHERE level IN ('free', 'paid')),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY user_id ORDER BY ts, event_id)::INTEGER
        AS spell_number
    FROM changes)
SELECT user_id, spell_number, level, min(ts) AS start_ts,
    lead(start_ts) OVER (PARTITION BY user_id ORDER BY spell_number) AS end_ts,
    count(*) AS n_events, count(*) FILTER (page = 'NextSong') AS n_songs
FROM numbered GROUP BY user_id, spell_number, level
"""


def churn_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute same-session conversion rates for the cancellation and downgrade funnels."""
    return journeys.churn_funnel(_events(spark, data_dir))


CHURN_FUNNEL_SQL = f"""
WITH {sql.TIMELINE},
funnels (funnel, opening, closing) AS (
    VALUES ('cancel', 'Cancel', 'Cancellation Confirmation'),
           ('downgrade', 'Downgrade', 'Submit Downgrade')),
sessions AS (
    SELECT *, list_min(list_filter(closings, lambda t: t >= opened)) - opened AS wait
    FROM (
        SELECT funnel, user_id, min(ts) FILTER (page = opening) AS opened,
            list(ts) FILTER (page = closing) AS closings
        FROM timeline JOIN funnels ON page IN (opening, closing) WHERE session_id IS NOT NULL
        GROUP BY funnel, user_id, session_id))
SELECT funnel, count(opened) AS sessions_opened, count(wait) AS sessions_completed,
    count(DISTINCT user_id) FILTER (opened IS NOT NULL) AS users_opened,
    count(DISTINCT user_id) FILTER (wait IS NOT NULL) AS users_completed,
    count(closings) - count(wait) AS sessions_direct,
    count(wait) / nullif(count(opened), 0) AS completion_rate, avg(wait / 1000) AS mean_seconds
FROM funnels LEFT JOIN sessions USING (funnel) GROUP BY funnel
"""


def pages_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page lift to find pages overrepresented in the 24 hours before a user churns."""
    return journeys.pages_before_churn(_events(spark, data_dir))


PAGES_BEFORE_CHURN_SQL = f"""
WITH {sql.TIMELINE},
marked AS (
    SELECT page, user_id, EXISTS (
        FROM timeline later
        WHERE later.churn = 1 AND later.user_id = e.user_id
            AND later.ts - e.ts BETWEEN 1 AND 86400000) AS near
    FROM timeline e WHERE churn = 0 AND page IS NOT NULL)
SELECT page, count(*) AS n_events, count(*) FILTER (near) AS n_near,
    count(DISTINCT user_id) FILTER (near) AS users_near,
    avg(near::INTEGER) / (SELECT nullif(avg(near::INTEGER), 0) FROM marked) AS lift
FROM marked GROUP BY page
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative churn by week for each weekly cohort of new users."""
    return trends.weekly_retention(_events(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""
WITH {sql.TIMELINE},
members AS (
    SELECT user_id, min(week_start) AS cohort_week, list(DISTINCT week_start) AS active_weeks,
        min(week_start) FILTER (churn = 1) AS churn_week
    FROM timeline GROUP BY user_id),
followed AS (
    SELECT *, unnest(generate_series(
        cohort_week, (SELECT max(week_start) FROM timeline), INTERVAL 7 DAY))::DATE AS week
    FROM members)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(*) AS cohort_size,
    count(*) FILTER (week IN active_weeks) AS active_users,
    active_users / cohort_size AS retention, count(*) FILTER (churn_week <= week) AS churned_users
FROM followed GROUP BY cohort_week, week
"""


def churn_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve over days of tenure for each initial tier."""
    return trends.survival_curve(_events(spark, data_dir))


CHURN_SURVIVAL_CURVE_SQL = f"""
WITH {sql.TIMELINE},
members AS (
    SELECT coalesce(first(level ORDER BY ts, event_id), 'Undefined') AS first_level,
        max(churn) AS churned,
        ((coalesce(min(ts) FILTER (churn = 1), max(ts)) - min(ts)) // 86400000)::INTEGER
            AS tenure_day
    FROM timeline GROUP BY user_id),
tenures AS (
    SELECT first_level, tenure_day,
        sum(count(*)) OVER (PARTITION BY first_level ORDER BY tenure_day DESC)::BIGINT AS at_risk,
        count(*) FILTER (churned = 1) AS n_churned, count(*) FILTER (churned = 0) AS n_censored
    FROM members GROUP BY first_level, tenure_day)
SELECT *,
    product(1 - n_churned / at_risk) OVER (PARTITION BY first_level ORDER BY tenure_day) AS survival
FROM tenures
"""


def approx_page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions per page; event counts overrepresent heavy users."""
    return reach.page_reach(_events(spark, data_dir))


EXACT_PAGE_REACH_SQL = f"""
WITH {sql.LOG_EVENTS}
SELECT page, count(*) AS n_events, count(DISTINCT user_id) AS approx_users,
    count(DISTINCT (user_id, session_id)) FILTER (session_id IS NOT NULL) AS approx_sessions
FROM described WHERE user_id IS NOT NULL AND page IS NOT NULL GROUP BY page
"""


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-day, 7-day and 28-day active users for each date."""
    return reach.rolling_active_users(_events(spark, data_dir))


EXACT_ROLLING_ACTIVE_USERS_SQL = f"""
WITH {sql.TIMELINE}, days AS (SELECT DISTINCT event_date AS day FROM timeline)
SELECT day AS event_date, count(*) FILTER (timeline.event_date = day) AS n_events,
    count(DISTINCT user_id) FILTER (day - timeline.event_date < 1) AS users_1d,
    count(DISTINCT user_id) FILTER (day - timeline.event_date < 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM days JOIN timeline ON day - timeline.event_date BETWEEN 0 AND 27 GROUP BY day
"""
