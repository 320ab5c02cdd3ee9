"""Tests for the event model: held-out accuracy, parity with MLlib, and degenerate inputs."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from ebbwatch.models import classifiers
from ebbwatch.models.examples import MAX_EXAMPLE_WEIGHT, build_weighted_examples
from ebbwatch.models.scorer import ChurnScorer
from ebbwatch.models.tuning import tune_boosted_trees
from ebbwatch.operators.cleaning import deduplicate_events, prepare_events
from ebbwatch.operators.encoding import ModelInput, add_vectors
from ebbwatch.operators.evaluation import CONFUSION_COUNTS, confusion_counts
from ebbwatch.operators.resampling import BY_USER, assign_splits
from ebbwatch.plans.event_model import (
    Experiment,
    compare_baselines,
    compare_on_test,
    score_feed,
)
from ebbwatch.queries.updates import FEED_FEATURES_SQL
from ebbwatch.schema import FEATURES
from ebbwatch.sources.tables import read_feed, read_log, create_small_df
from ebbwatch.sources.workspace import cached
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    best_single_feature_auc,
    roc_area,
    run_sql,
)


@pytest.fixture(scope="module")
def experiment(spark, small_dir):
    return Experiment.prepare(prepare_events(read_log(spark, small_dir)))


@pytest.fixture(scope="module")
def train(experiment):
    return experiment.examples(folds=5)


@pytest.fixture(scope="module")
def unmerged_train(experiment):
    df = add_vectors(experiment.part("train"))
    with cached(
        df.select("label", array_to_vector("features").alias("features"))
    ) as vectors_df:
        yield vectors_df


@pytest.fixture(scope="module")
def baselines(train):
    return classifiers.fit_baselines(train)


@pytest.fixture(scope="module")
def tuning(train):
    return tune_boosted_trees(train)


def make_weighted_df(spark, rows):
    return create_small_df(
        spark, rows, "label double, features array<double>, weight bigint"
    )


def test_weighted_examples_preserve_train_row_count(experiment, train):
    n_rows = experiment.part("train").count()
    assert train.n_rows == n_rows
    assert train.one_by_one().count() == n_rows
    assert train.rows.count() < n_rows / 5
    fold_sizes = [train.inside(fold).n_rows for fold in range(5)]
    assert sum(fold_sizes) == n_rows
    assert fold_sizes == pytest.approx([n_rows / 5] * 5, rel=0.05)
    assert train.outside(0).n_rows == n_rows - fold_sizes[0]


def test_example_above_max_weight_is_split_preserving_total_weight(spark):
    examples = build_weighted_examples(
        make_weighted_df(spark, [(1.0, [1.0], 3_000_001)]), width=1
    )
    summary = examples.rows.selectExpr(
        "weight", "spark_partition_id() AS task"
    ).selectExpr("sum(weight)", "max(weight)", "min(task) < max(task)")
    assert_same_rows(summary, [(3_000_001, MAX_EXAMPLE_WEIGHT, True)])


@pytest.mark.parametrize("name", classifiers.BASELINES)
def test_baseline_auc_matches_fit_on_unmerged_rows(
    experiment, baselines, unmerged_train, name
):
    actual, reference = (
        experiment.score_test(model).toArrow().to_pandas()
        for model in (
            baselines[name],
            classifiers.BASELINES[name]().fit(unmerged_train),
        )
    )
    auc = roc_area(actual.label, actual.probability)
    assert auc == pytest.approx(
        roc_area(reference.label, reference.probability), abs=0.02
    )
    assert auc > best_single_feature_auc(actual.label, np.stack(actual.features)) - 0.03
    assert actual.probability.between(0, 1).all()
    assert (actual.prediction == (actual.probability > 0.5)).all()


def test_tuning_matches_cross_validator(tuning, unmerged_train):
    gbt = GBTClassifier(maxIter=10, seed=1234)
    cv_model = CrossValidator(
        estimator=gbt,
        estimatorParamMaps=[{gbt.maxDepth: depth} for depth in (2, 4)],
        evaluator=MulticlassClassificationEvaluator(metricName="f1"),
        numFolds=5,
        seed=1234,
        parallelism=2,
    ).fit(unmerged_train)
    grid = tuning.grid.orderBy("max_depth").collect()
    assert [row.avg_f1 for row in grid] == pytest.approx(cv_model.avgMetrics, abs=0.02)
    (best_row,) = (row for row in grid if row.is_best)
    assert best_row.avg_f1 == max(row.avg_f1 for row in grid)
    assert (
        best_row.max_depth
        == tuning.model.getMaxDepth()
        == cv_model.bestModel.getMaxDepth()
    )
    top_features = np.argsort(-cv_model.bestModel.featureImportances.toArray())[:3]
    assert tuning.model.featureImportances.toArray().argmax() in top_features


def test_loaded_scorer_scores_feed_with_expected_features(
    spark, small_dir, experiment, tuning, tmp_path
):
    ChurnScorer(experiment.source.encoder, tuning.model).save(f"{tmp_path}/scorer")
    scores = score_feed(
        read_feed(spark, small_dir), f"{tmp_path}/scorer", f"{tmp_path}/scores"
    )
    features = spark.createDataFrame(run_sql(FEED_FEATURES_SQL, small_dir)).fillna(0)
    expected = classifiers.score(tuning.model, add_vectors(features))
    assert_same_table(scores, expected.select(*scores.columns))


def test_unseen_users_and_categories_are_scored(
    spark, awkward_dir, experiment, baselines
):
    events = prepare_events(deduplicate_events(read_feed(spark, awkward_dir)))
    scores = ChurnScorer(
        experiment.source.encoder, baselines["naive_bayes"]
    ).score_events(events)
    valid_scores = scores.where("probability BETWEEN 0 AND 1 AND NOT known_user")
    assert valid_scores.count() == events.where("user_id IS NOT NULL").count()


def test_comparison_matches_per_model_confusion_counts(experiment, baselines):
    comparison = compare_on_test(experiment, baselines).select(
        "model", *CONFUSION_COUNTS
    )
    expected = [
        (name, *confusion_counts(experiment.score_test(model), by=[]).first())
        for name, model in baselines.items()
    ]
    assert_same_rows(comparison, expected)


def test_user_split_evaluates_on_unseen_users_without_oversampling(spark, small_dir):
    events = prepare_events(read_log(spark, small_dir))
    experiment = Experiment.prepare_by_user(events)
    train_users = experiment.part("train").select("user_id")
    holdout = events.where("user_id IS NOT NULL").join(
        train_users, "user_id", "left_anti"
    )
    assert_same_table(
        experiment.part("test").select("event_id"), holdout.select("event_id")
    )

    metrics = {row.model: row for row in compare_baselines(experiment).collect()}
    gbt_metrics = metrics["boosted_trees"]
    assert {row.tn + row.tp + row.fn + row.fp for row in metrics.values()} == {
        holdout.count()
    }
    assert gbt_metrics.recall > gbt_metrics.fp / (gbt_metrics.fp + gbt_metrics.tn)
    combined_df = experiment.part("train").union(experiment.part("test"))
    assert gbt_metrics.n_rows == combined_df.count()
    assert gbt_metrics.n_churn_rows == combined_df.where("label = 1").count()


def test_user_split_does_not_leak_test_data_into_training(spark, planted_dir):
    events = assign_splits(prepare_events(read_log(spark, planted_dir)), BY_USER)
    changes = {
        "churn": "if(part = 'test', 1, churn)",
        "gender": "if(part = 'test', 'X', gender)",
    }
    altered = events.withColumns(
        {name: F.expr(value) for name, value in changes.items()}
    )
    before, after = (
        Experiment.prepare_by_user(log.drop("part")) for log in (events, altered)
    )
    assert_same_table(before.part("train"), after.part("train"))


@pytest.mark.parametrize("prepare", [Experiment.prepare, Experiment.prepare_by_user])
def test_fit_and_compare_avoid_per_event_encoding(
    spark, planted_dir, as_if_large, monkeypatch, prepare
):
    with monkeypatch.context() as patch:
        patch.setattr(
            ModelInput, "stored", lambda _: pytest.fail("every event was encoded")
        )
        experiment = prepare(prepare_events(read_log(spark, planted_dir)))
        model = experiment.fit_baseline("naive_bayes")
        metrics = compare_on_test(experiment, {"naive_bayes": model}).first()

    train = experiment.part("train")
    test = experiment.part("test")
    assert metrics.n_rows == train.count() + test.count()
    assert_same_table(
        experiment.tally("train"),
        train.groupBy("label", *FEATURES).agg(F.count("*").alias("weight")),
    )
    expected_counts = confusion_counts(experiment.score_test(model), by=[]).first()
    assert [metrics[name] for name in CONFUSION_COUNTS] == list(expected_counts)


def test_baselines_classify_separable_data(spark):
    df = make_weighted_df(spark, [(0.0, [9.0, 1.0], 100), (1.0, [1.0, 9.0], 100)])
    examples = build_weighted_examples(df, width=2)
    counts = classifiers.compare_models(
        classifiers.fit_baselines(examples), df, "weight"
    )
    assert_same_rows(counts, [(name, 100, 100, 0, 0) for name in classifiers.BASELINES])


@pytest.mark.parametrize(
    "labels", [[], [0.0], [1.0]], ids=["no rows", "no churn", "only churn"]
)
def test_baselines_fit_empty_or_single_class_data(spark, labels):
    test_df = make_weighted_df(spark, [(0.0, [0.6, 0.8], 1)])
    examples = build_weighted_examples(
        make_weighted_df(spark, [(y, [0.6, 0.8], 50) for y in labels]), 2
    )
    for name, model in classifiers.fit_baselines(examples).items():
        probability = classifiers.score(model, test_df).first().probability
        assert math.isclose(
            probability, labels[0] if labels else 0.5, abs_tol=0.2
        ), name


def test_tuning_requires_at_least_two_folds(spark):
    examples = build_weighted_examples(
        make_weighted_df(spark, [(0.0, [1.0], 1)]), width=1
    )
    with pytest.raises(ValueError, match="two folds"):
        tune_boosted_trees(examples)
