"""Tests that each model query detects a synthetic churn signal among edge-case rows."""

import pytest

from ebbwatch.queries import catalog
from ebbwatch.queries.features import TRAIN_TEST_SPLIT_SQL
from ebbwatch.queries.updates import FEED_FEATURES_SQL
from ebbwatch.schema import CHURN_PAGES
from tests.builders import make_edge_case_tables, make_churn_signal_tables, write_tables
from tests.comparing import roc_area, run_sql

QUERIES = catalog()


@pytest.fixture
def result_of(spark, planted_dir):
    return lambda name: QUERIES[name](spark, planted_dir).toArrow().to_pandas()


@pytest.fixture(scope="module")
def split(planted_dir):
    return run_sql(TRAIN_TEST_SPLIT_SQL, planted_dir).to_pandas()


def unhappy_users_rank_first(scores, score_col: str) -> bool:
    signal_scores = scores[scores.user_id >= 1000]
    return roc_area(signal_scores.user_id % 3 == 0, signal_scores[score_col]) > 0.9


@pytest.mark.parametrize(
    "model", ["logistic_regression", "random_forest", "boosted_trees", "tuned_trees"]
)
def test_scores_cover_test_split_and_rank_churn_first(result_of, split, model):
    scores = result_of(f"{model}_scores")
    test = split[split.part == "test"]
    assert sorted(zip(scores.event_id, scores.replica)) == sorted(
        zip(test.event_id, test.replica)
    )
    assert roc_area(scores.label, scores.probability) > 0.7


def assert_trees_recall_exceeds_fpr(comparison) -> None:
    gbt_metrics = comparison.where("model = 'boosted_trees'").first()
    assert gbt_metrics.recall > gbt_metrics.fp / (gbt_metrics.fp + gbt_metrics.tn) + 0.3


def test_feed_scoring_ranks_at_risk_users_first(result_of):
    assert unhappy_users_rank_first(result_of("score_new_activity"), "probability")


def test_stream_scoring_aggregates_risk_per_user(result_of, planted_dir):
    risk = result_of("stream_score_activity")
    feed_features = run_sql(FEED_FEATURES_SQL, planted_dir).to_pandas()
    assert (
        dict(zip(risk.user_id, risk.n_scored))
        == feed_features.user_id.value_counts().to_dict()
    )
    assert (risk.mean_probability <= risk.max_probability).all()
    assert unhappy_users_rank_first(risk, "mean_probability")
