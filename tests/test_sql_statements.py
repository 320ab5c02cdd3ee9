"""Tests that each query with a reference SQL statement matches DuckDB's result for it."""

import pytest

from ebbwatch.queries import catalog, sql_statement
from tests.comparing import assert_same_table, run_sql

QUERIES = catalog()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_statement(query)]

# One query for each use of an operator whose plan depends on input size.
SIZE_SENSITIVE = [
    "activity_profile_report",
    "churn_funnel",
    "churned_vs_stayed",
    "distinct_states",
    "encode_new_activity",
    "explore_delivered_log_job",
    "export_feature_dataset",
    "lift_by_decile",
    "merge_feed_into_log",
    "model_input_rows",
    "pages_before_churn",
    "quarantined_lines",
    "ranking_quality",
    "refresh_user_features",
    "stream_churn_alerts",
    "tier_spells",
    "validate_activity_log",
]


def assert_matches_sql(spark, name: str, data_dir: str) -> None:
    query = QUERIES[name]
    assert_same_table(query(spark, data_dir), run_sql(sql_statement(query), data_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_regardless_of_session_config(
    spark, foreign_session, small_dir, name
):
    assert_matches_sql(spark, name, small_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_rows(spark, awkward_dir, name):
    assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", SIZE_SENSITIVE)
def test_matches_sql_with_large_input_plans(spark, as_if_large, awkward_dir, name):
    assert_matches_sql(spark, name, awkward_dir)
