"""Tests for stored tables, their maintenance jobs, and the shared checkpoint directory."""

import re
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ebbwatch.functions.times import DAY_MS
from ebbwatch.operators.pruning import build_range_filter
from ebbwatch.plans import maintenance
from ebbwatch.queries.updates import MERGE_FEED_INTO_LOG_SQL, REFRESH_USER_FEATURES_SQL
from ebbwatch.sources import stored_table, workspace
from ebbwatch.sources.stored_table import RangePartitioning, StoredTable
from ebbwatch.sources.tables import read_feed, read_log, create_small_df
from tests.builders import FEED_SCHEMA, START_TS, make_event, make_df, to_datetime
from tests.comparing import assert_same_rows, assert_same_table, run_sql
from tests.faults import SimulatedCrash, stop_at_commit
from tests.sessions import shuffled_bytes


def make_pairs_df(spark, *rows):
    return create_small_df(spark, rows, "name string, id int")


def test_upserts_update_and_insert_rows_and_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_CHANGE_SETS", 2)
    table = StoredTable(spark, str(tmp_path), key=["id"])
    table.upsert(make_pairs_df(spark, ("a", 1), ("b", 2)))
    snapshot_df = table.read()
    table.upsert(make_pairs_df(spark, ("c", 2), ("d", 3)), step=1)
    table.upsert(make_pairs_df(spark, (None, 2)))
    assert_same_rows(table.read(), [("a", 1), (None, 2), ("d", 3)])
    assert_same_rows(
        table.read(only=lambda df: df.filter("id < 3")), [("a", 1), (None, 2)]
    )

    table.upsert(make_pairs_df(spark, ("e", 1)))
    reopened = StoredTable(spark, str(tmp_path))
    assert_same_rows(reopened.read(), [("e", 1), (None, 2), ("d", 3)])
    assert reopened.progress == {"step": 1}
    assert len(reopened.live_folders) == 2
    assert_same_rows(snapshot_df, [("a", 1), ("b", 2)])


def test_range_partitioned_table_reads_and_writes_only_matching_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_CHANGE_SETS", 2)
    table = StoredTable(spark, str(tmp_path), ["id"], RangePartitioning("id", 10))
    table.upsert(make_pairs_df(spark, ("a", 1), ("b", 11), ("c", 12), ("d", -25)))
    unaffected_folders = {
        folder for folder in table.live_folders if not folder.endswith("=1")
    }
    for name in "xyz":
        table.upsert(make_pairs_df(spark, (name, 11)))
    table.upsert(make_pairs_df(spark, ("e", 40)))

    assert unaffected_folders < set(table.live_folders) and len(table.live_folders) == 5
    assert_same_rows(
        table.read(), [("a", 1), ("z", 11), ("c", 12), ("d", -25), ("e", 40)]
    )
    pruned_df = table.read(near=make_pairs_df(spark, (None, 15), (None, 99)))
    assert_same_rows(pruned_df, [("z", 11), ("c", 12)])
    assert len(pruned_df.inputFiles()) == 2


def test_append_compaction_preserves_duplicate_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_CHANGE_SETS", 2)
    table = StoredTable(spark, str(tmp_path), ranges=RangePartitioning("id", 10))
    for _ in range(4):
        table.append(make_pairs_df(spark, ("a", 1)))
    assert_same_rows(table.read(), [("a", 1)] * 4)
    assert len(table.live_folders) == 2


def test_merge_rewrites_only_affected_partitions_and_avoids_merge_on_read(
    spark, as_if_large, tmp_path, capsys
):
    log_df = make_df(spark, [make_event(event_id) for event_id in range(400)])
    table = maintenance.store_log(log_df, str(tmp_path), events_per_range=100)
    initial_folders = set(table.live_folders)
    feed_events = [
        make_event(event_id, "Home", received_at=to_datetime(START_TS))
        for event_id in (150, 1000)
    ]
    maintenance.merge_feed(table, make_df(spark, feed_events, FEED_SCHEMA))

    assert (
        len(initial_folders) == 4
        and len(initial_folders - set(table.live_folders)) == 1
    )
    origin_counts_df = table.read().groupBy("origin").count()
    assert_same_rows(origin_counts_df, [("log", 399), ("replaced", 1), ("added", 1)])
    table.read().explain()
    assert not re.search("Exchange|Join|Sort", capsys.readouterr().out)


def test_storing_and_merging_sorted_log_shuffles_little_more_than_ids(spark, tmp_path):
    template_df = make_df(spark, [make_event(0)]).drop("event_id", "song")
    ids_df = spark.range(4000, numPartitions=4)
    payload_expr = " || ".join(f"sha2(string(8 * id + {k}), 512)" for k in range(8))
    log_df = ids_df.selectExpr("id AS event_id", f"{payload_expr} AS song").crossJoin(
        template_df.hint("broadcast")
    )
    feed_events = [
        make_event(event_id, "Home", received_at=to_datetime(START_TS))
        for event_id in range(0, 5000, 500)
    ]
    with shuffled_bytes(spark) as shuffle_sizes:
        table = maintenance.store_log(log_df, str(tmp_path), events_per_range=1000)
        maintenance.merge_feed(table, make_df(spark, feed_events, FEED_SCHEMA))

    assert 0 < sum(shuffle_sizes) < 4000 * 1024 / 10
    origin_counts_df = table.read().groupBy("origin").count()
    assert_same_rows(origin_counts_df, [("log", 3992), ("replaced", 8), ("added", 2)])


def test_loading_unsorted_rows_writes_one_file_per_partition(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["id"], RangePartitioning("id", 100))
    table.load(spark.range(1000).repartition(10))
    assert table.read().count() == 1000 and len(table.read().inputFiles()) == 10


def test_range_filter_covers_all_keys_and_is_pushed_down(spark, tmp_path, capsys):
    spark.range(100_000).write.parquet(f"{tmp_path}/ids")
    keys_df = create_small_df(
        spark, [(5,), (7,), (None,), (60_000,), (200_000,)], "id long"
    )
    filtered_df = spark.read.parquet(f"{tmp_path}/ids").filter(
        build_range_filter(keys_df, "id")
    )
    assert_same_rows(filtered_df, [(5,), (6,), (7,), (60_000,)])
    filtered_df.explain("formatted")
    assert "GreaterThanOrEqual(id,60000)" in capsys.readouterr().out


def test_replace_preserves_unrelated_files_in_table_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for name in ("a", "b"):
        StoredTable(spark, str(tmp_path)).replace(make_pairs_df(spark, (name, 1)))
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), [("b", 1)])
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    second_writer = StoredTable(spark, str(tmp_path))
    first_writer.replace(make_pairs_df(spark, ("a", 1)))
    with pytest.raises(FileExistsError):
        second_writer.replace(make_pairs_df(spark, ("b", 1)))
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), [("a", 1)])


def test_reading_missing_table_or_upserting_without_key_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()
    with pytest.raises(ValueError, match="no key"):
        StoredTable(spark, str(tmp_path)).upsert(make_pairs_df(spark))


def test_interrupted_merge_leaves_log_readable_and_retries_are_idempotent(
    spark, awkward_dir, tmp_path
):
    log_df = read_log(spark, awkward_dir)
    feed_df = read_feed(spark, awkward_dir)
    table = maintenance.store_log(log_df, str(tmp_path))
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        maintenance.merge_feed(table, feed_df)
    assert_same_table(
        StoredTable(spark, str(tmp_path)).read().select(*log_df.columns), log_df
    )

    for _ in range(2):
        table = maintenance.store_log(log_df, str(tmp_path))
        maintenance.merge_feed(table, feed_df)
        assert_same_table(table.read(), run_sql(MERGE_FEED_INTO_LOG_SQL, awkward_dir))


@pytest.mark.parametrize(
    "commit", [2, 4, 6], ids=["first build", "first day", "a later day"]
)
def test_interrupted_refresh_resumes_at_first_unapplied_day(
    spark, awkward_dir, tmp_path, commit
):
    log_df = read_log(spark, awkward_dir)
    feed_df = read_feed(spark, awkward_dir)
    feed_days = sorted(
        {row.received_at.date() for row in feed_df.select("received_at").collect()}
    )
    with stop_at_commit(commit), pytest.raises(SimulatedCrash):
        maintenance.UserFeatureStore(spark, str(tmp_path)).refresh(log_df, feed_df)

    store = maintenance.UserFeatureStore(spark, str(tmp_path))
    assert store.applied_days + store.refresh(log_df, feed_df) == feed_days
    assert store.refresh(log_df, feed_df) == []
    assert_same_table(store.read(), run_sql(REFRESH_USER_FEATURES_SQL, awkward_dir))


def test_refresh_applies_remaining_events_of_partially_applied_day(
    spark, tiny_dir, tmp_path
):
    log_df = read_log(spark, tiny_dir)
    feed_df = read_feed(spark, tiny_dir)
    store = maintenance.UserFeatureStore(spark, str(tmp_path))
    first_day = feed_df.selectExpr("min(date(received_at))").first()[0]
    # The fifth commit writes the session table, so crashing there leaves it lagging the user table.
    with stop_at_commit(5), pytest.raises(SimulatedCrash):
        store.refresh(
            log_df, feed_df.filter("hour(received_at) < 12"), through=first_day
        )
    assert store.applied_days == [first_day]

    assert store.refresh(log_df, feed_df)[0] == first_day
    version = store.users.version
    assert store.refresh(log_df, feed_df) == [] and store.users.version == version
    assert_same_table(store.read(), run_sql(REFRESH_USER_FEATURES_SQL, tiny_dir))


def test_corrections_remove_sessions_and_users_from_features(spark, tmp_path):
    log_df = make_df(
        spark,
        [
            make_event(1),
            make_event(2, session_id=2),
            make_event(3, "Submit Downgrade", "2"),
        ],
    )
    monday = to_datetime(START_TS)
    tuesday = to_datetime(START_TS + DAY_MS)
    feed_events = [
        make_event(2, "Home", session_id=2, received_at=monday),
        make_event(3, "NextSong", "1", received_at=monday),
        make_event(4, "NextSong", "1", session_id=None, received_at=tuesday),
    ]
    store = maintenance.UserFeatureStore(spark, str(tmp_path))
    columns = ("user_id", "n_events", "num_songs", "songs_persession", "churned")

    store.refresh(
        log_df, make_df(spark, feed_events, FEED_SCHEMA), through=date(2025, 3, 3)
    )
    assert_same_rows(store.read().select(*columns), [(1, 3, 2, 2.0, 0)])
    store.refresh(log_df, make_df(spark, feed_events[2:], FEED_SCHEMA))
    assert_same_rows(store.read().select(*columns), [(1, 4, 3, 1.5, 0)])


def test_scratch_folders_are_unique_empty_and_under_checkpoint_dir(spark):
    first_folder, second_folder = (
        workspace.create_scratch_folder(spark, "trial") for _ in range(2)
    )
    assert first_folder != second_folder
    assert first_folder.startswith(spark.sparkContext.getCheckpointDir())
    assert list(Path(urlparse(first_folder).path).iterdir()) == []


def test_cluster_requires_explicit_checkpoint_dir():
    assert workspace.checkpoint_root("hdfs:///shared", "yarn") == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.checkpoint_root(None, "yarn")
