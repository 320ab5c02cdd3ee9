"""Tests for the user-level models against NumPy reference implementations and held-out users."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbwatch.models.odds import compute_odds_ratios
from ebbwatch.models.segments import segment_users_by_engagement
from ebbwatch.operators.users import features_before_churn
from ebbwatch.plans.user_risk import predict_user_risk
from ebbwatch.queries import users as queries
from ebbwatch.schema import USER_FEATURES
from ebbwatch.sources.stored_table import StoredTable
from ebbwatch.sources.tables import create_small_df
from tests.builders import make_event, make_events_df
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    best_single_feature_auc,
    roc_area,
    run_sql,
)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def standardized_users(data_dir: str):
    users_pdf = run_sql(queries.USER_FEATURES_BEFORE_CHURN_SQL, data_dir).to_pandas()
    users_pdf = users_pdf.sort_values("user_id")
    log_features = np.log1p(users_pdf[list(USER_FEATURES)].to_numpy(dtype=float))
    return users_pdf, (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )


def users_with_counts(spark, counts, labels):
    """Build a DataFrame of labeled users with every feature set to that user's count."""
    rows = [
        (user_id, label, *[count] * 9)
        for user_id, (count, label) in enumerate(zip(counts, labels))
    ]
    feature_schema = ", ".join(f"{name} bigint" for name in USER_FEATURES)
    return create_small_df(spark, rows, f"user_id int, label int, {feature_schema}")


def newton_minimum(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([2 * l2_penalty] * features.shape[1] + [0])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (p - labels) / len(labels) + ridge @ weights
        hessian = design.T * (p * (1 - p)) @ design / len(labels) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def lloyd_cost(features: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(features, axis=0), 4, replace=False
    )
    for _ in range(100):
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assignments = squared_distances.argmin(axis=1)
        centroids = np.array(
            [features[assignments == k].mean(axis=0) for k in np.unique(assignments)]
        )
    return squared_distances.min(axis=1).sum()


def test_odds_ratios_match_newton_solution(spark, data_dir):
    users_pdf, features = standardized_users(data_dir)
    expected = np.exp(newton_minimum(features, users_pdf.label.to_numpy(), 0.005))
    result = queries.user_churn_drivers(spark, data_dir).collect()
    assert [row.term for row in result] == [*USER_FEATURES, "intercept"]
    assert [row.odds_ratio for row in result] == pytest.approx(expected, rel=1e-6)
    assert {row.n_users for row in result} == {len(users_pdf)}


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1]])
def test_odds_ratios_are_null_without_both_classes(spark, labels):
    result_df = compute_odds_ratios(users_with_counts(spark, [1, 2], labels))
    assert_same_rows(result_df.drop("term"), [(None, len(labels))] * 10)


def test_constant_features_have_odds_ratio_of_one(spark):
    result = compute_odds_ratios(
        users_with_counts(spark, [5] * 4, [1, 0, 0, 0])
    ).collect()
    assert [row.odds_ratio for row in result] == pytest.approx([1] * 9 + [1 / 3])


def test_segmentation_cost_is_close_to_best_reference_kmeans_run(spark, data_dir):
    users_pdf, features = standardized_users(data_dir)
    result_pdf = (
        queries.engagement_segments(spark, data_dir)
        .orderBy("user_id")
        .toArrow()
        .to_pandas()
    )
    assignments = result_pdf.segment.to_numpy()
    centroids = np.array([features[assignments == k].mean(axis=0) for k in range(4)])
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)

    assert result_pdf.user_id.tolist() == users_pdf.user_id.tolist()
    assert (np.diff(np.bincount(assignments)) <= 0).all()
    assert result_pdf.distance.to_numpy() == pytest.approx(
        distances[range(len(features)), assignments]
    )
    assert result_pdf.segment_churn_rate.equals(
        result_pdf.groupby("segment").label.transform("mean")
    )
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.97
    assert (result_pdf.distance**2).sum() <= 1.15 * min(
        lloyd_cost(features, seed) for seed in range(10)
    )


@pytest.mark.parametrize(
    "counts, segments",
    [
        ([], []),
        ([3, 3], [0, 0]),
        ([9, 1, 1, 5], [1, 0, 0, 2]),
        ([0] * 200 + [1, 2, 10**9], [0] * 200 + [1, 2, 3]),
    ],
)
def test_few_distinct_feature_vectors_each_form_a_segment(spark, counts, segments):
    result_df = segment_users_by_engagement(
        users_with_counts(spark, counts, [0] * len(counts))
    )
    assert_same_rows(result_df.select("user_id", "segment"), list(enumerate(segments)))


def test_user_risk_model_is_selected_on_test_split_and_generalizes_to_validation(
    spark, planted_dir, tmp_path
):
    features_df = queries.user_features_before_churn(spark, planted_dir)
    result = predict_user_risk(features_df, f"{tmp_path}/risk")
    scores_pdf = result.rows.orderBy("user_id").toArrow().to_pandas()
    users_pdf, _ = standardized_users(planted_dir)
    validation_pdf = scores_pdf[scores_pdf.part == "validation"]
    (validation_metrics,) = result.report["validation_metrics"]

    assert list(zip(scores_pdf.user_id, scores_pdf.label)) == list(
        zip(users_pdf.user_id, users_pdf.label)
    )
    assert (scores_pdf.part == "train").mean() == pytest.approx(0.6, abs=0.1)
    assert set(scores_pdf.model) == {
        max(result.report["test_metrics"], key=lambda m: m["f1"])["model"]
    }
    assert (
        validation_metrics["accuracy"]
        == (validation_pdf.label == validation_pdf.prediction).mean()
    )
    assert roc_area(validation_pdf.label, validation_pdf.probability) > 0.85
    assert_same_table(StoredTable(spark, f"{tmp_path}/risk").read(), result.rows)

    is_held_out = F.col("user_id").isin(validation_pdf.user_id.tolist())
    relabeled_df = features_df.withColumn(
        "label", F.when(is_held_out, 1).otherwise(F.col("label"))
    )
    relabeled_scores_df = predict_user_risk(relabeled_df, f"{tmp_path}/blind").rows
    assert_same_table(relabeled_scores_df.drop("label"), result.rows.drop("label"))


def test_user_risk_validation_auc_exceeds_threshold_on_sample_data(spark, small_dir):
    scores = (
        queries.user_churn_risk_job(spark, small_dir)
        .where("part = 'validation'")
        .toArrow()
    )
    assert roc_area(scores["label"], scores["probability"]) > 0.65


def test_user_risk_auc_is_comparable_to_best_single_feature(spark, large_dir):
    scores_df = queries.user_churn_risk_job(spark, large_dir).where(
        "part = 'validation'"
    )
    users_pdf = (
        scores_df.drop("label")
        .toArrow()
        .to_pandas()
        .merge(standardized_users(large_dir)[0])
    )
    features = users_pdf[["active_days", *USER_FEATURES]].to_numpy(dtype=float)
    assert users_pdf.label.sum() >= 100
    baseline_auc = best_single_feature_auc(users_pdf.label, features)
    assert roc_area(users_pdf.label, users_pdf.probability) > baseline_auc - 0.03


def test_user_risk_detects_churn_on_sixth_most_common_os(spark, tmp_path):
    os_ranks = [os_rank for os_rank in range(1, 10) for _ in range(100 - 5 * os_rank)]
    events = [
        make_event(
            2 * user_id + step,
            page,
            str(user_id),
            user_agent=f"Sail/5.0 (System{os_rank} x) Kite/1.0",
        )
        for user_id, os_rank in enumerate(os_ranks)
        for step, page in enumerate(
            ["Home", "Submit Downgrade"] if os_rank == 6 else ["Home"]
        )
    ]
    scores_df = predict_user_risk(
        features_before_churn(make_events_df(spark, events)), str(tmp_path)
    ).rows
    assert scores_df.where("prediction != label").isEmpty()


def test_user_risk_returns_no_rows_for_empty_log(spark, empty_dir):
    assert queries.user_churn_risk_job(spark, empty_dir).count() == 0
