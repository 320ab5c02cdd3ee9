"""Tests for metrics against hand-computed values, MLlib's evaluator and brute-force pair counts."""

import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from ebbwatch.operators import evaluation
from ebbwatch.sources.tables import create_small_df


def make_outcomes_df(spark, tp: int, fn: int, fp: int, tn: int):
    pairs = (
        [(1.0, 1.0)] * tp + [(1.0, 0.0)] * fn + [(0.0, 1.0)] * fp + [(0.0, 0.0)] * tn
    )
    return create_small_df(spark, pairs, "label double, prediction double")


def make_scored_df(spark, rows):
    return create_small_df(
        spark,
        [("run", float(label), [1 - score, score]) for label, score in rows],
        "run_name string, label double, probability array<double>",
    )


@pytest.mark.parametrize(
    "counts, expected",
    [
        ((3, 1, 2, 4), (0.6, 0.75, 0.703030, 0.72, 0.7, 0.7)),
        ((0, 2, 0, 8), (0, 0, 0.711111, 0.64, 0.8, 0.8)),
        ((0, 0, 2, 8), (0, 0, 0.888889, 1, 0.8, 0.8)),
    ],
    ids=["mixed", "nothing predicted as churn", "no churn"],
)
def test_metrics_match_hand_computed_values_and_mllib(spark, counts, expected):
    outcomes = make_outcomes_df(spark, *counts)
    result = evaluation.with_metrics(
        evaluation.confusion_counts(outcomes, by=[])
    ).first()
    assert (result.tp, result.fn, result.fp, result.tn) == counts
    assert result[4:] == pytest.approx(expected, abs=1e-6)
    for column, mllib_metric in (
        ("f1", "f1"),
        ("weighted_precision", "weightedPrecision"),
    ):
        evaluator = MulticlassClassificationEvaluator(metricName=mllib_metric)
        assert result[column] == pytest.approx(evaluator.evaluate(outcomes))


def test_roc_auc_equals_pairwise_concordance(spark):
    rng = random.Random(3)
    rows = [(rng.random() < 0.3, rng.randrange(12) / 11) for _ in range(150)]
    pair_scores = [
        (p > n) + (p == n) / 2
        for label, p in rows
        if label
        for other_label, n in rows
        if not other_label
    ]
    result = evaluation.ranking_quality(make_scored_df(spark, rows)).first()
    assert result.roc_area == pytest.approx(sum(pair_scores) / len(pair_scores))


def test_score_equal_to_threshold_is_predicted_negative(spark):
    rows = [(True, percent / 100) for percent in range(101)]
    sweep = evaluation.threshold_sweep(make_scored_df(spark, rows))
    tp_by_threshold = dict(sweep.select("threshold_pct", "tp").collect())
    assert tp_by_threshold == {percent: 100 - percent for percent in range(1, 100)}
