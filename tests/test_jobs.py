"""End-to-end tests for the batch jobs, from input files to tables and reports."""

import gzip
import json
import math

import numpy as np
import pytest

from ebbwatch.models.classifiers import BASELINES
from ebbwatch.operators.encoding import add_vectors
from ebbwatch.operators.quality import infer_fields
from ebbwatch.plans.exploration import explore_delivery, explore_log
from ebbwatch.queries.deliveries import DATASET_SHAPE_SQL
from ebbwatch.queries.features import EXPORT_FEATURE_DATASET_SQL
from ebbwatch.schema import EVENT_COLUMNS
from ebbwatch.sources import json_lines
from tests.builders import make_event, make_df
from tests.comparing import (
    assert_same_rows,
    roc_area,
)


def test_duplicate_json_key_uses_last_value(spark, tmp_path):
    (tmp_path / "twice.json").write_text(
        '{"page":1,"page":"Home","client":{"a":1,"a":2}}\n'
    )
    fields = infer_fields(json_lines.read_lines(spark, str(tmp_path)))
    assert_same_rows(fields, [("client", 1, "struct", 1), ("page", 2, "string", 1)])
    assert json_lines.read_events(spark, str(tmp_path)).first().page == "Home"


# Literals in a string field that a JSON parser would reformat.
_JSON_LITERALS = [
    "1.50",
    "1e2",
    "12345678901234567890.123",
    "1e999",
    "-0",
    '[1.0, {"song":2E1}, "]"]',
]


def test_delivery_report_describes_raw_input(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    # Synthetic lines; two are intentionally malformed.
    first_valid = '{"page":"Home","extra":[1]}'
    (tmp_path / "landing" / "a.json").write_text("broken\n")
    (tmp_path / "landing" / "b [1] %41.json").write_text(
        f'\n{{"ts":"x"}}\n{first_valid}\n{{"ts":1}}\n'
    )
    report = explore_delivery(spark, f"{tmp_path}/landing", f"{tmp_path}/log").report

    assert report["first_row"] == [{"file_name": "b [1] %41.json", "line": first_valid}]
    types = {record["field"]: record["data_type"] for record in report["schema"]}
    assert types == {"extra": "array", "page": "string", "ts": "string"}
    assert report["shape"] == [
        {"n_rows": 4, "n_columns": 3, "n_good": 2, "n_bad": 2, "n_skipped": 1}
    ]


def test_exploration_reports_schema_and_first_rows(spark):
    report = explore_log(
        make_df(spark, [make_event(i) for i in range(9, 0, -1)])
    ).report
    assert [column["name"] for column in report["schema"]] == [
        "event_id",
        *EVENT_COLUMNS,
    ]
    assert report["first_row"][0]["event_id"] == 1
    assert len(report["user_agents"]) == 5
    assert [record["ts_digits"] for record in report["times"]] == [13] * 5
