"""Event-level queries on the activity log: validation, labelling, enrichment and sampling."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.events import parse_user_id
from ebbwatch.operators import cleaning, quality, resampling
from ebbwatch.plans.ingest import validate_log
from ebbwatch.queries import shared_sql as sql
from ebbwatch.sources.tables import read_log
from ebbwatch.sources.workspace import create_scratch_folder


def validate_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each event's user, session, timestamp and uniqueness; quarantine invalid rows."""
    validated = validate_log(
        read_log(spark, data_dir), create_scratch_folder(spark, "validated")
    ).rows
    return validated.select("event_id", parse_user_id().alias("user_id"), "verdict")


VALIDATE_ACTIVITY_LOG_SQL = f"""
SELECT event_id, {sql.USER_KEY} AS user_id, {sql.QUALITY_STATUS} AS verdict FROM activity_log
"""


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values per column, separately for identified and anonymous users."""
    return quality.missing_values(read_log(spark, data_dir))


MISSING_VALUE_AUDIT_SQL = f"""
WITH cells AS (
    SELECT {sql.USER_KEY} IS NOT NULL AS has_user, COLUMNS(* EXCLUDE (event_id, length))::VARCHAR,
        if(length = 0, 0, length)::VARCHAR AS length
    FROM activity_log)
SELECT column_name, has_user, count(*) AS n_rows, count(*) - count(value) AS n_null,
    count(*) FILTER (trim(value, ' ') = '') AS n_blank, count(DISTINCT value) AS n_distinct,
    (n_null + n_blank) / n_rows AS missing_share
FROM cells UNPIVOT INCLUDE NULLS (value FOR column_name IN ({sql.STORED_COLUMNS}))
GROUP BY column_name, has_user
"""


def label_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user IDs as integers, fill null genders and flag churn events."""
    return cleaning.prepare_events(read_log(spark, data_dir))


LABEL_CHURN_EVENTS_SQL = f"""
WITH {sql.LOG_EVENTS} SELECT event_id, {sql.STORED_COLUMNS}, churn FROM described
"""


def parse_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's OS and browser, both raw and with missing values filled."""
    enriched = cleaning.add_device(read_log(spark, data_dir))
    return enriched.select("event_id", "os_raw", "browser_raw", "os", "browser")


PARSE_USER_AGENTS_SQL = f"""
WITH {sql.LOG_EVENTS} SELECT event_id, os_raw, browser_raw, os, browser FROM described
"""


def event_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each event's state and census region from its location."""
    enriched = cleaning.add_region(read_log(spark, data_dir))
    return enriched.select("event_id", "state", "state_code", "region")


EVENT_REGIONS_SQL = f"""
WITH {sql.LOG_EVENTS} SELECT event_id, state, state_code, region FROM described
"""


def event_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each event's datetime, day of week and hour in UTC."""
    enriched = cleaning.add_time_parts(read_log(spark, data_dir))
    return enriched.select("event_id", "ts_digits", "ts_date", "day_of_week", "hour")


EVENT_TIME_PARTS_SQL = f"""
WITH {sql.LOG_EVENTS}
SELECT event_id, len(ts::VARCHAR)::INTEGER AS ts_digits,
    strftime(moment, '%Y-%m-%d %H:%M:%S') AS ts_date, day_of_week, hour
FROM described
"""


def sample_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 20% sample of the log for exploratory analysis."""
    return resampling.sample_rows(read_log(spark, data_dir))
