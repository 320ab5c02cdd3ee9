"""Tests for scoring a feed with a saved model. All events are synthetic."""

import pytest

from ebbwatch.models import scorer as scoring
from ebbwatch.models.classifiers import score
from ebbwatch.operators.cleaning import deduplicate_events, prepare_events
from ebbwatch.plans.event_model import score_feed, train_churn_scorer
from ebbwatch.sources.tables import read_feed, read_log
from tests.builders import make_event, make_df
from tests.comparing import assert_same_rows, assert_same_table
from tests.sessions import configured


@pytest.fixture(scope="module")
def scorer_path(spark, planted_dir, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('saved')}/scorer"
    train_churn_scorer(read_log(spark, planted_dir), "naive_bayes").save(path)
    return path


@pytest.mark.parametrize(
    "batch_rows, n_scored", [(100, 1), (2, 4)], ids=["near", "far apart"]
)
def test_nearby_events_with_identical_features_are_scored_once(
    spark, scorer_path, tmp_path, monkeypatch, batch_rows, n_scored
):
    scored_row_counts = []

    def count_and_score(model, df):
        scored_row_counts.append(df.count())
        return score(model, df)

    monkeypatch.setattr(scoring, "score", count_and_score)
    feed = make_df(
        spark, [make_event(event_id) for event_id in range(50)] * 2
    ).coalesce(1)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        scores = score_feed(feed, scorer_path, f"{tmp_path}/scores")
    assert_same_rows(scores.select("event_id"), [(event_id,) for event_id in range(50)])
    assert scored_row_counts == [n_scored]


@pytest.mark.parametrize("is_large", [False, True], ids=["broadcast", "shuffled"])
def test_feed_scores_match_per_event_scores(
    spark, awkward_dir, planted_dir, scorer_path, tmp_path, request, is_large
):
    edge_rows = [
        make_event(0) | {"event_id": i} for i in (None, None, -(2**63), 2**63 - 1)
    ]
    edge_df = (
        read_feed(spark, awkward_dir)
        .drop("received_at")
        .unionByName(make_df(spark, edge_rows))
    )
    scorer = scoring.ChurnScorer.load(spark, scorer_path)
    feeds = (edge_df, read_feed(spark, planted_dir))
    event_scores = [
        scorer.score_events(prepare_events(deduplicate_events(f))).toArrow()
        for f in feeds
    ]
    if is_large:
        request.getfixturevalue("as_if_large")
    for feed, expected in zip(feeds, event_scores):
        assert_same_table(score_feed(feed, scorer_path, f"{tmp_path}/scores"), expected)
