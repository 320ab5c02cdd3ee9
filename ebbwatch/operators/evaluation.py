"""Evaluate churn predictions for one or more model runs.

`by` lists the columns that identify a run. Every metric is derived from one aggregation that
supports map-side combining: the four confusion counts, or the label counts per distinct score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import sums, total
from ebbwatch.operators.ordering import add_running_totals
from ebbwatch.sources.workspace import materialize

BY_RUN = ("run_name",)
CONFUSION_COUNTS = ("tn", "tp", "fn", "fp")
WEIGHTED_METRICS = ("f1", "weighted_precision", "weighted_recall", "accuracy")

# The (label, prediction) pair for each confusion matrix cell.
_OUTCOMES = {"tn": (0, 0), "tp": (1, 1), "fn": (1, 0), "fp": (0, 1)}


def _ratio(numerator: str, denominator: str) -> str:
    return f"ifnull(try_divide({numerator}, {denominator}), 0D)"


def _weighted_by_support(positive_metric: str, negative_metric: str) -> str:
    return _ratio(
        f"(tp + fn) * {positive_metric} + (tn + fp) * {negative_metric}",
        "tn + tp + fn + fp",
    )


_PRECISION = _ratio("tp", "tp + fp")
_CHURN_F1 = _ratio("2 * tp", "2 * tp + fp + fn")
_ACCURACY = _ratio("tp + tn", "tn + tp + fn + fp")
_METRICS = {
    "n": "tn + tp + fn + fp",
    "precision": _PRECISION,
    "recall": _ratio("tp", "tp + fn"),
    "churn_f1": _CHURN_F1,
    "f1": _weighted_by_support(_CHURN_F1, _ratio("2 * tn", "2 * tn + fp + fn")),
    "weighted_precision": _weighted_by_support(_PRECISION, _ratio("tn", "tn + fn")),
    # Support-weighted recall is equal to accuracy.
    "weighted_recall": _ACCURACY,
    "accuracy": _ACCURACY,
}


def metric_columns(*names: str) -> list[Column]:
    """Return the named metrics as columns over the confusion counts. Division by zero gives 0."""
    return [F.expr(_METRICS[name]).alias(name) for name in names]


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add precision and recall for churn, and the weighted metrics, to confusion counts."""
    return counts.select("*", *metric_columns("precision", "recall", *WEIGHTED_METRICS))


def confusion_counts(
    scored: DataFrame, by: Sequence[str] = BY_RUN, weight: str = "1"
) -> DataFrame:
    """Compute `tn`, `tp`, `fn` and `fp` over rows whose label and prediction are both 0 or 1."""
    cells = (
        total(
            F.expr(f"if(label = {label} AND prediction = {prediction}, {weight}, 0)")
        ).alias(name)
        for name, (label, prediction) in _OUTCOMES.items()
    )
    return scored.groupBy(*by).agg(*cells)


def confusion_matrix(scored: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Return confusion counts with churn precision and recall, omitting runs with all-zero counts."""
    counts = confusion_counts(scored, by).filter("tn + tp + fn + fp > 0")
    return counts.select("*", *metric_columns("precision", "recall"))


def classification_metrics(scored: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Compute accuracy and support-weighted F1, precision and recall."""
    return confusion_matrix(scored, by).select(
        *by, *metric_columns("n", *WEIGHTED_METRICS)
    )


def top_predictions(
    scored: DataFrame,
    k: int = 25,
    by: Sequence[str] = BY_RUN,
    identity: Sequence[str] = ("event_id",),
) -> DataFrame:
    """Return each run's `k` rows most likely to churn, by lowest raw score for the negative class.

    `identity` lists the ID columns to output and use as tiebreakers. Rows missing a raw score are
    excluded. Spark applies a rank limit of up to 1,000 within each task, before the shuffle.
    """
    # Rank unscored rows last and drop them afterwards; filtering first would run the model twice
    # when the predictions are not materialized.
    unscored = F.expr("raw_0 IS NULL OR raw_1 IS NULL OR isnan(raw_0) OR isnan(raw_1)")
    rank_window = Window.partitionBy(*by).orderBy(unscored, "raw_0", "raw_1", *identity)
    return (
        scored.withColumns({f"raw_{i}": F.get("raw_prediction", i) for i in (0, 1)})
        .withColumn("position", F.row_number().over(rank_window))
        .filter((F.col("position") <= k) & ~unscored)
        .select(*by, "position", *identity, "raw_0", "raw_1", "prediction")
    )


def _count_labels_by_level(
    scored: DataFrame, by: Sequence[str], level: Column
) -> DataFrame:
    """Count `positive` and `negative` rows per value of `level`, an expression over `score`."""
    return (
        scored.withColumn("score", F.get("probability", 1))
        .filter("label IN (0, 1) AND score BETWEEN 0 AND 1")
        .groupBy(*by, level)
        .agg(
            F.expr("count_if(label = 1) AS positive"),
            F.expr("count_if(label = 0) AS negative"),
        )
    )


def _cumulative_counts_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    counts_by_score = materialize(_count_labels_by_level(scored, by, F.col("score")))
    return add_running_totals(
        counts_by_score, by, [F.desc("score")], ["positive", "negative"]
    )


def ranking_quality(scored: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Compute exact ROC AUC and average precision, without binning scores."""
    return (
        _cumulative_counts_by_score(scored, by)
        .groupBy(*by)
        .agg(
            F.sum("positive").alias("n_positive"),
            F.sum("negative").alias("n_negative"),
            F.expr(
                "sum(negative * (positive_running - positive / 2)) AS pairs_in_order"
            ),
            F.expr(
                "sum(positive * (positive_running / (positive_running + negative_running)))"
            ).alias("summed_precision"),
        )
        .selectExpr(
            *by,
            "n_positive",
            "n_negative",
            "try_divide(pairs_in_order, double(n_positive) * n_negative) AS roc_area",
            "try_divide(summed_precision, n_positive) AS average_precision",
        )
    )


def threshold_sweep(scored: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Compute confusion counts and churn metrics at each decision threshold from 1% to 99%.

    Scores above the threshold are classified as churn. `is_best` marks each run's lowest
    threshold with the highest churn F1.
    """
    # score * 100 has floating-point error, so use it only to find the nearest threshold, then
    # compare the score with that threshold directly.
    nearest_pct = "int(score * 100 + 0.5D)"
    highest_passed = F.expr(
        f"greatest({nearest_pct} - int(score <= {nearest_pct} / 100D), 0) AS passed"
    )
    thresholds = (
        _count_labels_by_level(scored, by, highest_passed)
        .selectExpr("*", "explode(sequence(1, 99)) AS threshold_pct")
        .groupBy(*by, "threshold_pct")
        .agg(
            F.expr("sum(if(passed >= threshold_pct, positive, 0)) AS tp"),
            F.expr("sum(if(passed >= threshold_pct, negative, 0)) AS fp"),
            F.expr("sum(if(passed < threshold_pct, positive, 0)) AS fn"),
            F.expr("sum(if(passed < threshold_pct, negative, 0)) AS tn"),
        )
        .select("*", *metric_columns("precision", "recall", "churn_f1"))
    )
    rank_window = Window.partitionBy(*by).orderBy(F.desc("churn_f1"), "threshold_pct")
    return thresholds.withColumn("is_best", F.row_number().over(rank_window) == 1)


def lift_by_decile(scored: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Compute predicted churn, observed churn and lift by score decile; ties share a decile."""
    deciles = (
        _cumulative_counts_by_score(scored, by)
        .selectExpr(
            "*",
            "positive + negative AS n",
            "positive_running + negative_running - positive - negative AS n_riskier",
            "positive_total + negative_total AS n_total",
        )
        .selectExpr("*", "int(10 * n_riskier div n_total) + 1 AS decile")
        .groupBy(*by, "positive_total", "n_total", "decile")
        .agg(
            *sums("n"),
            F.sum("positive").alias("n_churn"),
            F.expr("sum(score * n) / sum(n) AS mean_score"),
            F.max("positive_running").alias("captured"),
        )
    )
    return deciles.selectExpr(
        *by,
        "decile",
        "n",
        "n_churn",
        "mean_score",
        "n_churn / n AS churn_rate",
        "try_divide(n_churn / n, positive_total / n_total) AS lift",
        "try_divide(captured, positive_total) AS captured_share",
    )
