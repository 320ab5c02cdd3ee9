"""Tests for batch job scan counts and for edge-case handling in shared scans."""

import json
from collections.abc import Sequence
from pathlib import Path

import pytest

from ebbwatch.plans import event_model, maintenance
from ebbwatch.plans.exploration import explore_delivery
from ebbwatch.queries import deliveries, features
from ebbwatch.schema import ACTION_PAGES, DOWNGRADE
from tests.builders import (
    FEED_SCHEMA,
    LOG_SCHEMA,
    START_TS,
    make_event,
    make_df,
    write_rows,
    write_tables,
)
from tests.comparing import assert_same_rows, assert_same_table, run_sql
from tests.sessions import rows_read

# Synthetic lines: nulls, invalid timestamps, unusual keys, and intentionally malformed records.
_EDGE_CASE_LINES = [
    "",
    "{}",
    '{"page":"Ho',
    '{"ts":"soon","only in a bad line":1}',
    '{"page":null,"gender":null,"location":null,"userAgent":null,"userId":null}',
    '{"page":"Submit Downgrade","gender":"U","location":"","userAgent":""}',
    '{"page":"NextSong"}',
    '{"page":"NextSong","ts":-1}',
    '{"page":"NextSong","ts":0}',
    '{"page":"NextSong","ts":9223372036854775807}',
    '{"":1,"a\\"b":[],"a\\u0022 b":{},"\\\\":true,"\\u0000\\n":0.5,"歌":null,"":"twice"}',
]


def make_valid_lines(n_users: int) -> list[str]:
    """Build JSON lines for synthetic users who visit each action page 3 times, then downgrade."""
    pages = [*ACTION_PAGES.values()] * 3 + [DOWNGRADE]
    return [
        json.dumps(
            {"userId": str(user), "sessionId": 1, "page": page, "ts": START_TS + offset}
        )
        for user in range(n_users)
        for offset, page in enumerate(pages)
    ]


def write_json_lines(output_dir: Path, lines: Sequence[str]) -> str:
    (output_dir / "day.json").write_text("\n".join(lines), encoding="utf-8")
    return str(output_dir / "day.json")


def write_line_archive(output_dir: Path, lines: Sequence[str]) -> str:
    rows = [
        {"line_id": line_id, "file_name": "day.json", "line_text": text}
        for line_id, text in enumerate(lines)
    ]
    return write_tables(output_dir, lines=rows)


def test_explore_delivery_uses_seven_scans(spark, tmp_path):
    lines = make_valid_lines(40) + _EDGE_CASE_LINES
    with rows_read(spark) as read_counts:
        explore_delivery(
            spark, write_json_lines(tmp_path, lines), f"{tmp_path}/log"
        ).rows.collect()
    # One scan each to parse, count lines and profile; two each for row numbering and validation.
    assert len(lines) < sum(read_counts) < 7.1 * len(lines)


def test_report_sections_group_nulls_separately_and_count_duplicate_lines(
    spark, tmp_path
):
    data_dir = write_line_archive(
        tmp_path, (make_valid_lines(1) + _EDGE_CASE_LINES) * 2
    )
    assert_same_table(
        deliveries.explore_delivered_log_job(spark, data_dir),
        run_sql(deliveries.EXPLORE_DELIVERED_LOG_JOB_SQL, data_dir),
    )


@pytest.mark.parametrize(
    "ids",
    [range(400), range(0, 400 * 10**9, 10**9), [-(2**63), *range(398), 2**63 - 1]],
    ids=["dense", "sparse", "with outliers"],
)
def test_store_log_scans_sorted_input_twice(spark, tmp_path, ids):
    for start in range(0, 400, 100):
        rows = [
            make_event(0) | {"event_id": event_id}
            for event_id in ids[start : start + 100]
        ]
        write_rows(tmp_path / "log" / f"{start}.parquet", rows, LOG_SCHEMA)
    log = spark.read.parquet(f"{tmp_path}/log")
    with rows_read(spark) as read_counts:
        table = maintenance.store_log(log, f"{tmp_path}/table", events_per_range=100)
    assert sum(read_counts) == 2 * 400
    assert 4 <= len(table.live_folders) <= 6
    assert_same_table(table.read().select(*log.columns), log)


@pytest.mark.parametrize("step", [1, 10**9], ids=["dense", "sparse"])
def test_store_log_writes_one_file_per_range_for_unsorted_input(spark, tmp_path, step):
    log = make_df(spark, [make_event(i * step) for i in range(1000)]).repartition(10)
    table = maintenance.store_log(log, str(tmp_path), events_per_range=100)
    assert (
        len(table.read().inputFiles())
        == len(table.live_folders)
        == pytest.approx(10, abs=1)
    )


@pytest.mark.parametrize(
    "stored_ids, expected",
    [
        ([None, 1, 1, 2, 2], [(None, "log"), *[(1, "log"), (2, "replaced")] * 2]),
        ([], [(2, "added")]),
    ],
    ids=["null and repeated ids", "empty log"],
)
def test_merge_preserves_target_rows_with_null_or_duplicate_ids(
    spark, tmp_path, stored_ids, expected
):
    log = make_df(spark, [{"event_id": event_id} for event_id in stored_ids])
    table = maintenance.store_log(log, str(tmp_path))
    maintenance.merge_feed(table, make_df(spark, [{"event_id": 2}] * 2, FEED_SCHEMA))
    assert_same_rows(table.read().select("event_id", "origin"), expected)


def test_feature_dataset_uses_at_most_four_scans(spark, tmp_path):
    lines = make_valid_lines(40) + _EDGE_CASE_LINES
    with rows_read(spark) as read_counts:
        event_model.feature_dataset(spark, write_json_lines(tmp_path, lines)).collect()
    # One scan each to parse, count categories, compute user features and encode.
    assert len(lines) < sum(read_counts) <= 4 * len(lines)


@pytest.mark.parametrize(
    "classes", [{False, True}, {False}, {True}], ids=["both", "stay", "churn"]
)
def test_export_handles_edge_cases_and_duplicates_in_either_class(
    spark, tmp_path, classes
):
    lines = [
        line
        for line in make_valid_lines(2) + _EDGE_CASE_LINES
        if (DOWNGRADE in line) in classes
    ]
    data_dir = write_line_archive(tmp_path, lines * 2)
    assert_same_table(
        features.export_feature_dataset(spark, data_dir),
        run_sql(features.EXPORT_FEATURE_DATASET_SQL, data_dir),
    )
