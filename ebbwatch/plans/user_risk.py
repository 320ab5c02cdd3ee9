"""User-level churn prediction, evaluated without data leakage.

Features use only pre-churn events, each user belongs to one split, and all fitting uses only the
training set. The test set is used for model selection and the validation set for final evaluation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.models import classifiers
from ebbwatch.models.user_vectors import UserEncoder
from ebbwatch.operators import evaluation
from ebbwatch.operators.resampling import BY_USER, assign_splits
from ebbwatch.plans.report import JobResult, collect_report
from ebbwatch.sources.stored_table import StoredTable
from ebbwatch.sources.workspace import materialize

USER_SPLITS = {"train": 60, "test": 20, "validation": 20}


def predict_user_risk(users: DataFrame, table_path: str) -> JobResult:
    """Store each user's churn probability from the best of the four baseline classifiers.

    `users` is the output of `features_before_churn`.
    """
    users = materialize(assign_splits(users, BY_USER, USER_SPLITS))
    encoder = UserEncoder.fit(users.filter("part = 'train'"))
    vectors = materialize(
        encoder.transform(users).select("user_id", "label", "part", "features")
    )
    models = classifiers.fit_baselines(
        encoder.examples(vectors.filter("part = 'train'"))
    )

    test_metrics = evaluation.with_metrics(
        classifiers.compare_models(models, vectors.filter("part = 'test'"))
    )
    report = collect_report(test_metrics=test_metrics)
    f1_by_model = {record["model"]: record["f1"] for record in report["test_metrics"]}
    best_model = max(models, key=f1_by_model.get)

    table = StoredTable(users.sparkSession, table_path)
    table.replace(
        classifiers.score(models[best_model], vectors).select(
            "user_id",
            "label",
            "part",
            F.lit(best_model).alias("model"),
            "probability",
            "prediction",
        )
    )
    scores = table.read()
    validation_counts = evaluation.confusion_counts(
        scores.filter("part = 'validation'"), ["model"]
    )
    report |= collect_report(
        validation_metrics=evaluation.with_metrics(validation_counts)
    )
    return JobResult(scores, report)
