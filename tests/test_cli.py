"""Tests for the command-line interface."""

import json

import pytest

from ebbwatch.cli import main
from ebbwatch.models.scorer import ChurnScorer
from ebbwatch.queries import catalog
from ebbwatch.queries.exploration import SONGS_PER_HOUR_SQL
from ebbwatch.sources.stored_table import StoredTable
from ebbwatch.sources.tables import table_path
from tests.comparing import assert_same_table, run_sql


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in catalog().items()
    )


def test_query_writes_parquet_output(spark, tiny_dir, tmp_path):
    main(["query", "songs_per_hour", tiny_dir, "--output", f"{tmp_path}/hours"])
    written = spark.read.parquet(f"{tmp_path}/hours")
    assert_same_table(written, run_sql(SONGS_PER_HOUR_SQL, tiny_dir))


def test_job_prints_json_report(spark, tiny_dir, tmp_path, capsys):
    log_path = table_path(tiny_dir, "activity_log")
    main(["validate", log_path, str(tmp_path)])
    verdicts = json.loads(capsys.readouterr().out)["verdicts"]
    assert (
        sum(record["count"] for record in verdicts)
        == spark.read.parquet(log_path).count()
    )


def test_train_then_score_writes_probabilities(spark, tiny_dir, tmp_path):
    scorer_path = f"{tmp_path}/scorer"
    scores_path = f"{tmp_path}/scores"
    main(
        [
            "train",
            table_path(tiny_dir, "activity_log"),
            scorer_path,
            "--baseline",
            "naive_bayes",
        ]
    )
    main(["score", table_path(tiny_dir, "activity_feed"), scorer_path, scores_path])
    assert (
        StoredTable(spark, scores_path)
        .read()
        .filter("probability BETWEEN 0 AND 1")
        .count()
        > 0
    )


def test_query_prints_json_report(spark, tiny_dir, tmp_path, capsys):
    main(
        ["query", "validate_activity_log", tiny_dir, "--output", f"{tmp_path}/verdicts"]
    )
    assert "ok" in [
        record["verdict"] for record in json.loads(capsys.readouterr().out)["verdicts"]
    ]
