"""Queries that ingest and profile raw JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import quality
from ebbwatch.plans import ingest
from ebbwatch.plans.exploration import explore_delivery
from ebbwatch.queries import shared_sql as sql
from ebbwatch.sources import json_lines
from ebbwatch.sources.tables import read_line_archive
from ebbwatch.sources.workspace import create_scratch_folder


def ingest_activity_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files into a typed event table, quarantining malformed lines."""
    source = ingest.replay_delivery(read_line_archive(spark, data_dir))
    return ingest.ingest_json(
        spark, source, create_scratch_folder(spark, "ingested")
    ).rows


INGEST_ACTIVITY_JSON_SQL = f"""
WITH {sql.VALID_LINES}
SELECT * EXCLUDE (event_id, file_name) REPLACE ({sql.USER_KEY} AS user_id) FROM good_lines
"""


def explore_delivered_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw files into a log table for downstream jobs, then validate and profile it."""
    source = ingest.replay_delivery(read_line_archive(spark, data_dir))
    return explore_delivery(
        spark, source, create_scratch_folder(spark, "ingested")
    ).rows


EXPLORE_DELIVERED_LOG_JOB_SQL = rf"""
WITH {sql.LINE_EVENTS}, {sql.OVERSAMPLED},
cells AS (
    SELECT 'lines' AS section,
        CASE WHEN line_id IN (SELECT event_id FROM good_lines) THEN 'good'
             WHEN regexp_matches(line_text, '[^\s\v]') THEN 'bad' ELSE 'skipped' END AS value
    FROM activity_lines
    UNION ALL SELECT 'verdict', {sql.QUALITY_STATUS} FROM good_lines
    UNION ALL SELECT 'gender_raw', gender FROM good_lines
    UNION ALL SELECT unnest(['churn', 'auth', 'gender', 'level', 'page', 'status']),
        unnest([churn::VARCHAR, auth, gender, level, page, status::VARCHAR])
    FROM described
    UNION ALL SELECT unnest(['songs_per_hour', 'songs_per_weekday']),
        unnest([hour, day_of_week])::VARCHAR
    FROM described WHERE page = 'NextSong'
    UNION ALL SELECT
        unnest(['churn_oversampled', 'location', 'state', 'browser_raw', 'browser', 'os']),
        unnest([churn::VARCHAR, location, state, browser_raw, browser, os])
    FROM oversampled)
SELECT section, value, count(*) AS n FROM cells GROUP BY section, value
"""


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quarantined lines and their source files, to send back to the log collectors."""
    source = ingest.replay_delivery(read_line_archive(spark, data_dir))
    classified_lines = ingest.sort_out_lines(json_lines.read_lines(spark, source))
    return ingest.quarantine(classified_lines).select("file_name", "bad_line")


QUARANTINED_LINES_SQL = rf"""
WITH {sql.VALID_LINES}
SELECT file_name, line_text AS bad_line FROM activity_lines
WHERE regexp_matches(line_text, '[^\s\v]') AND line_id NOT IN (SELECT event_id FROM good_lines)
"""


def infer_log_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field names and types of the raw files, without a declared schema."""
    source = ingest.replay_delivery(read_line_archive(spark, data_dir))
    return quality.infer_fields(json_lines.read_lines(spark, source))


INFER_LOG_SCHEMA_SQL = f"""
WITH {sql.JSON_OBJECTS},
kinds AS (
    SELECT entry.key AS field,
        CASE WHEN entry.type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(entry.value AS BIGINT) NOTNULL
                THEN 'bigint'
             WHEN entry.type IN ('UBIGINT', 'DOUBLE') THEN 'double'
             WHEN entry.type = 'OBJECT' THEN 'struct'
             WHEN entry.type = 'VARCHAR' THEN 'string'
             WHEN entry.type != 'NULL' THEN lower(entry.type) END AS kind
    FROM objects, json_each(doc) AS entry)
SELECT field, row_number() OVER (ORDER BY field)::INTEGER AS position,
    CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
         WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
         ELSE 'string' END AS data_type,
    count(kind) AS n_values
FROM kinds GROUP BY field
"""


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, rows and columns per file and overall, to check that a delivery is complete."""
    return quality.delivery_stats(read_line_archive(spark, data_dir))


DATASET_SHAPE_SQL = rf"""
WITH {sql.JSON_OBJECTS}
SELECT coalesce(file_name, '(all)') AS file_name, count(*) AS n_lines,
    count(*) FILTER (regexp_matches(line_text, '[^\s\v]')) AS n_rows,
    n_rows - count(doc) AS n_unreadable,
    coalesce(len(list_distinct(flatten(list(DISTINCT json_keys(doc))))), 0)::INTEGER AS n_columns
FROM objects GROUP BY ROLLUP (file_name)
"""
