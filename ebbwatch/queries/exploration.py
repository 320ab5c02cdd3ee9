"""Exploratory queries: event distributions by page, tier, device, location and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators import profiling
from ebbwatch.operators.cleaning import prepare_events
from ebbwatch.operators.resampling import ClassBalance
from ebbwatch.plans.exploration import explore_log
from ebbwatch.queries import shared_sql as sql
from ebbwatch.sources.tables import read_log


def activity_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by churn flag, auth state, gender, tier, page and HTTP status."""
    return explore_log(read_log(spark, data_dir)).rows


ACTIVITY_PROFILE_REPORT_SQL = f"""
WITH sections AS (
    SELECT if(page IN {sql.CHURN_PAGES}, '1', '0') AS churn, auth, gender AS gender_raw,
        coalesce(gender, 'U') AS gender, level, page, status::VARCHAR AS status
    FROM activity_log)
SELECT section,
    row_number() OVER (PARTITION BY section ORDER BY
        if(section = 'level', value, NULL) DESC NULLS LAST, count(*) DESC, value NULLS LAST
    )::INTEGER AS position,
    value, count(*) AS n, count(*) / (SELECT count(*) FROM activity_log) AS share
FROM sections UNPIVOT INCLUDE NULLS (value FOR section IN (COLUMNS(*)))
GROUP BY section, value
"""


def device_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count oversampled events by OS and by browser (before and after filling missing values)."""
    events = prepare_events(read_log(spark, data_dir))
    return profiling.device_distribution(events, ClassBalance.measure(events))


DEVICE_DISTRIBUTION_SQL = f"""
WITH {sql.LOG_EVENTS}, {sql.OVERSAMPLED}
SELECT section,
    row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, value NULLS LAST)::INTEGER
        AS position,
    value, count(*) AS n
FROM (SELECT browser_raw, browser, os FROM oversampled)
    UNPIVOT INCLUDE NULLS (value FOR section IN (browser_raw, browser, os))
GROUP BY section, value
"""


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 locations with the most events after oversampling."""
    events = prepare_events(read_log(spark, data_dir))
    return profiling.top_locations(events, ClassBalance.measure(events))


TOP_LOCATIONS_SQL = f"""
WITH {sql.LOG_EVENTS}, {sql.OVERSAMPLED}
SELECT row_number() OVER (ORDER BY count(*) DESC, location NULLS FIRST)::INTEGER AS position,
    location, count(*) AS n
FROM oversampled GROUP BY location ORDER BY position LIMIT 20
"""


def distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct states in sorted order, to verify location parsing."""
    return profiling.distinct_states(read_log(spark, data_dir))


DISTINCT_STATES_SQL = f"""
WITH {sql.LOG_EVENTS}
SELECT row_number() OVER (ORDER BY state NULLS FIRST)::INTEGER AS position, state
FROM described GROUP BY state
"""


def distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct page names in sorted order, to detect typos and newly launched pages."""
    return profiling.distinct_values(read_log(spark, data_dir), F.col("page"), "page")


DISTINCT_PAGES_SQL = """
SELECT row_number() OVER (ORDER BY page NULLS FIRST)::INTEGER AS position, page
FROM activity_log GROUP BY page
"""


def songs_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs played in each hour of the day."""
    return profiling.songs_per_hour(read_log(spark, data_dir))


SONGS_PER_HOUR_SQL = f"""
WITH {sql.LOG_EVENTS}
SELECT hour, count(*) AS n FROM described WHERE page = 'NextSong' GROUP BY hour
"""


def songs_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs played on each day of the week."""
    return profiling.songs_per_weekday(read_log(spark, data_dir))


SONGS_PER_WEEKDAY_SQL = f"""
WITH {sql.LOG_EVENTS}
SELECT day_of_week, strftime(moment, '%a') AS day_name, count(*) AS n
FROM described WHERE page = 'NextSong' GROUP BY ALL
"""


def failures_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure counts and rates by OS and browser."""
    return profiling.failures_by_device(prepare_events(read_log(spark, data_dir)))


FAILURES_BY_DEVICE_SQL = f"""
WITH {sql.LOG_EVENTS}
SELECT os, browser, count(*) AS n_events, count(*) FILTER (status = 307) AS n_307,
    count(*) FILTER (status = 404) AS n_404,
    (n_307 + n_404) / nullif(count(status), 0) AS failure_share,
    count(*) FILTER (page = 'Error') AS n_error_pages, count(DISTINCT user_id) AS n_users,
    count(DISTINCT user_id) FILTER (page = 'Error') AS users_with_error
FROM described GROUP BY os, browser
"""
