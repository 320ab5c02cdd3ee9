"""Queries that evaluate the churn predictions of past model runs."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import evaluation
from ebbwatch.sources.tables import read_predictions

_WITH_DECIDED = """
WITH decided AS (FROM past_predictions WHERE label IN (0, 1) AND prediction IN (0, 1))"""

_WITH_SCORED = """
WITH scored AS (
    SELECT run_name, label, probability[2] AS score FROM past_predictions
    WHERE label IN (0, 1) AND probability[2] BETWEEN 0 AND 1)"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's true and false positives and negatives, with precision and recall."""
    return evaluation.confusion_matrix(read_predictions(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""{_WITH_DECIDED}
SELECT run_name,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    if(tp + fp = 0, 0, tp / (tp + fp)) AS "precision", if(tp + fn = 0, 0, tp / (tp + fn)) AS recall
FROM decided GROUP BY run_name
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runs by weighted F1, weighted precision, weighted recall and accuracy."""
    return evaluation.classification_metrics(read_predictions(spark, data_dir))


CLASSIFICATION_METRICS_SQL = f"""{_WITH_DECIDED},
classes AS (
    SELECT run_name, count(*) FILTER (label = class) AS n_true,
        count(*) FILTER (label = class AND prediction = class) AS n_right,
        coalesce(n_right / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
        coalesce(n_right / nullif(n_true, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM decided) GROUP BY run_name, class)
SELECT run_name, sum(n_true)::BIGINT AS n, sum(f * n_true) / n AS f1,
    sum(p * n_true) / n AS weighted_precision, sum(r * n_true) / n AS weighted_recall,
    sum(n_right) / n AS accuracy
FROM classes GROUP BY run_name
"""


def top_churn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's top 25 predictions by churn score."""
    return evaluation.top_predictions(read_predictions(spark, data_dir))


TOP_CHURN_PREDICTIONS_SQL = """
WITH raw AS (SELECT *, raw_prediction[1] AS raw_0, raw_prediction[2] AS raw_1 FROM past_predictions)
SELECT run_name,
    row_number() OVER (PARTITION BY run_name ORDER BY raw_0, raw_1, event_id)::INTEGER AS position,
    event_id, raw_0, raw_1, prediction
FROM raw WHERE NOT isnan(raw_0) AND NOT isnan(raw_1) QUALIFY position <= 25
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's threshold-independent ranking metrics: ROC AUC and average precision."""
    return evaluation.ranking_quality(read_predictions(spark, data_dir))


RANKING_QUALITY_SQL = f"""{_WITH_SCORED},
ranked AS (
    SELECT *, avg(label) OVER (PARTITION BY run_name ORDER BY score DESC) AS precision_here,
        rank() OVER (PARTITION BY run_name ORDER BY score)
            + (count(*) OVER (PARTITION BY run_name, score) - 1) / 2 AS mid_rank
    FROM scored)
SELECT run_name, count(*) FILTER (label = 1) AS n_positive,
    count(*) FILTER (label = 0) AS n_negative,
    (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS roc_area,
    avg(precision_here) FILTER (label = 1) AS average_precision
FROM ranked GROUP BY run_name
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision, recall and churn F1 across thresholds, and flag the best."""
    return evaluation.threshold_sweep(read_predictions(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""{_WITH_SCORED},
tried AS (SELECT *, unnest(range(1, 100))::INTEGER AS threshold_pct FROM scored)
SELECT run_name, threshold_pct,
    count(*) FILTER (label = 1 AND score > threshold_pct / 100) AS tp,
    count(*) FILTER (label = 0 AND score > threshold_pct / 100) AS fp,
    count(*) FILTER (label = 1) - tp AS fn, count(*) FILTER (label = 0) - fp AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS churn_f1,
    row_number() OVER (PARTITION BY run_name ORDER BY churn_f1 DESC, threshold_pct) = 1 AS is_best
FROM tried GROUP BY run_name, threshold_pct
"""


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's lift, cumulative gain and predicted vs. actual churn by score decile."""
    return evaluation.lift_by_decile(read_predictions(spark, data_dir))


LIFT_BY_DECILE_SQL = f"""{_WITH_SCORED},
ranked AS (
    SELECT *, nullif(avg(label) OVER run, 0) AS run_rate, nullif(sum(label) OVER run, 0) AS churns,
        (10 * (rank() OVER (run ORDER BY score DESC) - 1) // count(*) OVER run + 1)::INTEGER
            AS decile
    FROM scored WINDOW run AS (PARTITION BY run_name))
SELECT run_name, decile, count(*) AS n, count(*) FILTER (label = 1) AS n_churn,
    avg(score) AS mean_score, avg(label) AS churn_rate, churn_rate / run_rate AS lift,
    sum(n_churn) OVER (PARTITION BY run_name ORDER BY decile) / churns AS captured_share
FROM ranked GROUP BY run_name, decile, run_rate, churns
"""
