"""Tests for oversampling, engagement and encoding, using hand-computed values for 25 events."""

import math
from collections import Counter

import pytest
from pyspark.ml.feature import Normalizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ebbwatch.operators import encoding, engagement, resampling
from ebbwatch.operators.encoding import ModelInput
from ebbwatch.operators.resampling import ClassBalance
from ebbwatch.queries.events import sample_events
from ebbwatch.schema import ACTION_PAGES, FEATURES
from ebbwatch.sources.tables import read_log, create_small_df
from tests.builders import make_event, make_events_df
from tests.comparing import assert_same_rows, assert_same_table, to_sorted_rows

FIRST_SESSION = [
    *["NextSong"] * 3,
    *["Thumbs Up"] * 2,
    *("Save Settings", "Roll Advert", "Thumbs Down", "Add to Playlist", "Add Friend"),
]
SESSIONS = [
    ("1", "F", 10, FIRST_SESSION),
    ("1", "F", 11, ["NextSong"]),
    ("1", "F", 12, ["Error", "Submit Downgrade"]),
    ("2", None, 10, list(ACTION_PAGES.values())),
    ("3", "M", 30, ["NextSong", "NextSong", "Cancellation Confirmation"]),
    ("", None, 40, ["Home"]),
]
BALANCE = ClassBalance(n_majority=23, n_minority=2, ratio=11)


@pytest.fixture(scope="module")
def events(spark):
    page_views = [(*session, page) for *session, pages in SESSIONS for page in pages]
    return make_events_df(
        spark,
        [
            make_event(event_id, page, user, gender=gender, session_id=session)
            for event_id, (user, gender, session, page) in enumerate(page_views)
        ],
    )


def test_oversampling_ratio_is_floored(events):
    assert ClassBalance.measure(events) == BALANCE
    assert_same_rows(
        resampling.oversample(events, BALANCE).groupBy("churn").count(),
        [(0, 23), (1, 22)],
    )


@pytest.mark.parametrize(
    "pages",
    [["Home"], ["Submit Downgrade"], ["Home", "Submit Downgrade", "Submit Downgrade"]],
)
def test_oversampling_preserves_rows_when_churn_is_absent_or_majority(spark, pages):
    events = make_events_df(
        spark, [make_event(i, page) for i, page in enumerate(pages)]
    )
    balanced = resampling.oversample(events, ClassBalance.measure(events))
    assert_same_rows(
        balanced.select("event_id", "replica"), [(i, 0) for i in range(len(pages))]
    )


def test_replicas_of_one_row_span_multiple_partitions(spark):
    ratio = 400_000
    churn_events = make_events_df(spark, [make_event(1, "Submit Downgrade")])
    replicas = resampling.replicate(churn_events, ClassBalance(ratio, 1, ratio))
    summary = replicas.withColumn("task", F.spark_partition_id()).selectExpr(
        "count(*)",
        "count(DISTINCT replica)",
        "min(replica)",
        "max(replica)",
        "min(task) < max(task)",
    )
    assert_same_rows(summary, [(ratio, ratio, 0, ratio - 1, True)])


def test_num_songs_includes_replicas_and_average_skips_sessions_without_songs(events):
    features = engagement.engagement_features(events, BALANCE)
    assert_same_rows(
        features.select("user_id", "num_songs", "thumbs_up", "songs_persession"),
        [(1, 23, 2, 2.0), (2, 8, 1, 1.0), (3, 13, 0, 2.0)],
    )


def test_plays_only_restricts_num_songs_to_song_plays(events):
    features = engagement.engagement_features(events, BALANCE, plays_only=True)
    assert_same_rows(features.select("user_id", "num_songs"), [(1, 4), (2, 1), (3, 2)])


@pytest.mark.parametrize(
    "engaged_only, rows_per_user",
    [(True, [(1, 23), (2, 8)]), (False, [(1, 23), (2, 8), (3, 13)])],
)
def test_engaged_only_filters_model_input_users(events, engaged_only, rows_per_user):
    df = ModelInput.build(events, engaged_only).rows()
    assert_same_rows(df.dropna().groupBy("user_id").count(), rows_per_user)


def test_dictionaries_match_string_indexer_on_oversampled_events(events):
    entries = encoding.build_event_dictionary_entries(events, BALANCE).filter(
        "field = 'gender'"
    )
    assert_same_rows(
        entries.drop("field"), [("F", 23, 0.0), ("M", 13, 1.0), ("U", 9, 2.0)]
    )
    indexer = StringIndexer(inputCol="gender", outputCol="gender_int")
    assert indexer.fit(resampling.oversample(events, BALANCE)).labels == ["F", "M", "U"]


def test_vectors_match_vector_assembler_and_normalizer(events):
    df = ModelInput.build(events).rows()
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="packed"
    ).transform(df)
    normalized_df = Normalizer(inputCol="packed", outputCol="scaled").transform(
        assembled_df
    )
    columns = ("event_id", "replica", *encoding.unpacked_features())
    assert_same_table(
        encoding.add_vectors(df).selectExpr(*columns),
        normalized_df.withColumn("features", vector_to_array("scaled")).selectExpr(
            *columns
        ),
    )


def test_normalization_leaves_zero_vector_unchanged(spark):
    df = create_small_df(spark, [(3, 4), (0, 0)], "x int, y int")
    vectors_df = encoding.add_vectors(df, ["x", "y"]).select("features")
    assert_same_rows(vectors_df, [([0.6, 0.8],), ([0.0, 0.0],)])


def test_user_split_assigns_each_user_to_one_split(spark):
    df = spark.range(5000).selectExpr("id % 1000 AS user_id")
    assignments = resampling.assign_splits(df, resampling.BY_USER).distinct()
    split_sizes = Counter(split for _, split in to_sorted_rows(assignments))
    assert split_sizes.total() == 1000
    assert split_sizes["test"] == pytest.approx(200, abs=50)


def test_split_percentages_must_sum_to_100(events):
    with pytest.raises(ValueError, match="100 percent"):
        resampling.assign_splits(events, ["event_id"], {"train": 70, "test": 20})


def test_sample_contains_about_20_percent_of_each_group(spark, small_dir):
    log = read_log(spark, small_dir)
    sample = sample_events(spark, small_dir)
    assert sample.exceptAll(log).isEmpty()
    for group_expr in ("true", "page", "user_id", "ts div 86400000"):
        sample_counts = dict(sample.groupBy(F.expr(group_expr)).count().collect())
        for value, n in log.groupBy(F.expr(group_expr)).count().collect():
            assert abs(sample_counts.get(value, 0) - 0.2 * n) <= 2 * math.sqrt(n) + 5


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    ids = read_log(spark, awkward_dir).select("event_id")
    assert_same_table(
        resampling.sample_rows(ids), resampling.sample_rows(ids.repartition(5))
    )
    assert to_sorted_rows(resampling.sample_rows(ids)) != to_sorted_rows(
        resampling.sample_rows(ids, seed=1)
    )
