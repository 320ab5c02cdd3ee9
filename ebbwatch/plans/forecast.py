"""Point-in-time churn forecasts for each Monday, with a two-week horizon."""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.concurrency import run_concurrently
from ebbwatch.models import classifiers
from ebbwatch.models.user_vectors import UserEncoder
from ebbwatch.operators import evaluation
from ebbwatch.operators.cleaning import prepare_events
from ebbwatch.operators.users import HORIZON_DAYS, weekly_snapshots
from ebbwatch.plans.ingest import open_log
from ebbwatch.plans.report import JobResult, collect_report
from ebbwatch.sources.stored_table import StoredTable
from ebbwatch.sources.tables import create_small_df
from ebbwatch.sources.workspace import spill

N_LISTED_USERS = 25

_FORECAST_SCHEMA = "as_of date, user_id int, label int, n_train bigint, probability double, prediction double"


def forecast_churn(spark: SparkSession, log_path: str, table_path: str) -> JobResult:
    """Store a forecast for each row of `weekly_snapshots` and evaluate those with a known label.

    A separate boosted trees model is fitted for each Monday, on the snapshots whose two-week
    horizon had elapsed by then. `probability` and `prediction` are null until that training data
    contains both classes.
    """
    events = prepare_events(open_log(spark, log_path))
    snapshots = spill(weekly_snapshots(events), "snapshots", partition_by=["as_of"])
    mondays = sorted(
        monday for (monday,) in snapshots.select("as_of").distinct().collect()
    )
    weekly_dfs = run_concurrently(
        spark, [partial(_forecast_week, snapshots, monday) for monday in mondays]
    )

    table = StoredTable(spark, table_path)
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    table.replace(
        reduce(union, weekly_dfs, create_small_df(spark, [], _FORECAST_SCHEMA)),
        ["as_of"],
    )
    forecasts = table.read()
    latest = forecasts.filter(
        F.col("as_of").isin(mondays[-1:]) & F.col("probability").isNotNull()
    )
    report = collect_report(
        weekly_quality=_weekly_quality(forecasts),
        likeliest_churn=latest.orderBy(F.desc("probability"), "user_id").limit(
            N_LISTED_USERS
        ),
    )
    return JobResult(forecasts, report)


def _forecast_week(snapshots: DataFrame, monday: date) -> DataFrame:
    train = snapshots.filter(F.col("as_of") <= monday - timedelta(HORIZON_DAYS))
    encoder = UserEncoder.fit(train, ["tenure_days", "idle_days"])
    n_retained = encoder.balance.n_majority
    n_churned = encoder.balance.n_minority
    users = snapshots.filter(F.col("as_of") == monday)
    columns = ["as_of", "user_id", "label", f"{n_retained + n_churned}L AS n_train"]
    if not (n_retained and n_churned):
        return users.selectExpr(*columns)
    examples = encoder.examples(encoder.transform(train))
    model = classifiers.fit(classifiers.BASELINES["boosted_trees"](), examples)
    scored = classifiers.score(model, encoder.transform(users))
    return spill(scored.selectExpr(*columns, "probability", "prediction"), "forecast")


def _weekly_quality(forecasts: DataFrame) -> DataFrame:
    """Compute ROC AUC, precision and recall for each scored week with known labels."""
    labelled = forecasts.dropna(subset=["label", "probability"])
    class_probs = labelled.withColumn(
        "probability", F.expr("array(1 - probability, probability)")
    )
    ranking_metrics = evaluation.ranking_quality(class_probs, ["as_of"])
    metrics = ranking_metrics.join(
        evaluation.confusion_matrix(labelled, ["as_of"]), "as_of"
    )
    return metrics.select("as_of", "roc_area", "precision", "recall").orderBy("as_of")
