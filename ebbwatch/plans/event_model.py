"""Jobs for the event-level model, which classifies events as churn or non-churn.

Its metrics are inflated by data leakage: oversampled copies of a churn event appear in both train
and test, and user features include post-churn activity. To predict which users will churn, use
`plans.user_risk`.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.concurrency import run_concurrently
from ebbwatch.functions.numbers import total
from ebbwatch.models import classifiers, inspection
from ebbwatch.models.examples import Examples, build_event_examples
from ebbwatch.models.scorer import ChurnScorer
from ebbwatch.models.tuning import (
    BOOSTING_GRID,
    FOLDS,
    Grid,
    TuningResult,
    tune_boosted_trees,
)
from ebbwatch.operators import evaluation
from ebbwatch.operators.cleaning import (
    deduplicate_events,
    prepare_events,
    filter_user_events,
)
from ebbwatch.operators.encoding import (
    SOURCE_COLUMNS,
    ModelInput,
    add_vectors,
    aggregate_equivalent_events,
    weighted_events,
)
from ebbwatch.operators.engagement import filter_to_engaged_users
from ebbwatch.operators.profiling import describe_schema
from ebbwatch.operators.resampling import BY_ROW, BY_USER, assign_splits, oversample
from ebbwatch.plans.ingest import Delivery
from ebbwatch.plans.report import JobResult, collect_report
from ebbwatch.schema import FEATURES
from ebbwatch.sources import files
from ebbwatch.sources.stored_table import StoredTable
from ebbwatch.sources.workspace import spill


@dataclass(frozen=True)
class Experiment:
    """Model input for one log, split 80:20 into `train` and `test` by `split_keys`.

    `unencoded` holds the same events as `source` in `weighted_events` form, and is used for
    fitting and counting.
    """

    source: ModelInput
    split_keys: Sequence[str]
    unencoded: DataFrame

    @classmethod
    def prepare(cls, events: DataFrame) -> "Experiment":
        """Create an experiment that oversamples and then splits by row."""
        source = ModelInput.build(events, keep=["ts"])
        engaged = filter_to_engaged_users(
            weighted_events(events), source.encoder.for_own_log().users
        )
        return cls(source, BY_ROW, engaged)

    @classmethod
    def prepare_by_user(cls, events: DataFrame) -> "Experiment":
        """Create a stricter experiment that includes all users, each in one split and one fold.

        Only the training set is oversampled, and no test user data leaks into it.
        """
        # A user's events share a split and a fold, so they can be aggregated before assignment.
        aggregated = spill(
            aggregate_equivalent_events(weighted_events(filter_user_events(events))),
            "merged",
        )
        train = assign_splits(aggregated, BY_USER).filter("part = 'train'")
        return cls(
            ModelInput.build_without_leaks(events, train, "weight"), BY_USER, aggregated
        )

    def part(self, split: str) -> DataFrame:
        """Return the rows of the `train` or `test` split."""
        return self._rows_in(split, self._stored.rows())

    def class_totals(self) -> tuple[int, int]:
        """Return the total row count and the churn row count across both splits."""
        df = self.unencoded
        n_copies = self.source.balance.weight()
        if self.split_keys == BY_USER:
            df = assign_splits(df, BY_USER)
            n_copies = F.when(F.col("part") == "train", n_copies).otherwise(1)
        n_rows = F.col("weight") * n_copies
        return tuple(df.agg(total(n_rows), total(n_rows * F.col("churn"))).first())

    def tally(self, split: str) -> DataFrame:
        """Group a split by `label` and features, with the row count in `weight`."""
        return self.source.encoder.tally(self._unencoded_in(split))

    def examples(self, split: str = "train", folds: int = 0) -> Examples:
        """Build training examples from a split."""
        return build_event_examples(
            self._unencoded_in(split), self.source.encoder, folds, self.split_keys
        )

    def fit_baseline(self, name: str) -> Model:
        """Fit one of `classifiers.BASELINES` on the training set."""
        return classifiers.fit(classifiers.BASELINES[name](), self.examples())

    def tune(self, grid: Grid = BOOSTING_GRID, metric: str = "f1") -> TuningResult:
        """Cross-validate the boosted trees on the training set and refit the best model."""
        return tune_boosted_trees(self.examples(folds=FOLDS), grid, metric)

    def score_test(self, model: Model) -> DataFrame:
        """Return the scored test set. Each event is scored once, before oversampling."""
        scored = classifiers.score(model, add_vectors(self._stored.events))
        return self._rows_in("test", replace(self._stored, events=scored).rows())

    @cached_property
    def _stored(self) -> ModelInput:
        return self.source.stored()

    def _unencoded_in(self, split: str) -> DataFrame:
        return self._rows_in(split, oversample(self.unencoded, self.source.balance))

    def _rows_in(self, split: str, oversampled: DataFrame) -> DataFrame:
        df = assign_splits(oversampled, self.split_keys).filter(F.col("part") == split)
        return (
            df.filter("replica = 0")
            if (split, self.split_keys) == ("test", BY_USER)
            else df
        )


def tuning_sections(tuning: TuningResult, scored: DataFrame) -> dict[str, DataFrame]:
    """Build report sections on the grid search, parameters, feature importances and predictions."""
    spark = scored.sparkSession
    id_columns = ["user_id", "ts", "event_id", "replica"]
    return {
        "prediction_schema": describe_schema(scored),
        "likeliest_churn": evaluation.top_predictions(
            scored, by=["part"], identity=id_columns
        ),
        "grid": tuning.grid,
        "parameters": inspection.model_parameters(spark, tuning.model),
        "feature_importances": inspection.feature_importances(spark, tuning.model),
    }


def predict_churn(
    spark: SparkSession, source: str, grid: Grid = BOOSTING_GRID, metric: str = "f1"
) -> JobResult:
    """Tune boosted trees on the JSON log at `source` and score the held-out rows.

    Returns every model input row with its split in `part`. `probability` and `prediction` are
    null for training rows.
    """
    delivery = Delivery.parse(spark, source)
    experiment = Experiment.prepare(delivery.events())
    tuning, delivery_sections = run_concurrently(
        spark, [lambda: experiment.tune(grid, metric), delivery.report_sections]
    )
    scored = experiment.score_test(tuning.model)
    scored = spill(scored.drop("vector_features", "features"), "scores")
    report = collect_report(
        **delivery_sections,
        class_counts=experiment.source.balance.summary(spark),
        test_metrics=evaluation.with_metrics(
            evaluation.confusion_counts(scored, by=[])
        ),
        **tuning_sections(tuning, scored),
    )
    df = experiment.part("train").unionByName(scored, allowMissingColumns=True)
    return JobResult(
        df.select("label", *FEATURES, "part", "probability", "prediction"), report
    )


def study_models(
    spark: SparkSession, source: str, grid: Grid = BOOSTING_GRID, metric: str = "f1"
) -> JobResult:
    """Compare the four baselines and the tuned trees on one split of the JSON log at `source`."""
    experiment = Experiment.prepare(Delivery.parse(spark, source).events())
    train = experiment.examples(folds=FOLDS)
    baselines, tuning = run_concurrently(
        spark,
        [
            lambda: classifiers.fit_baselines(train),
            lambda: tune_boosted_trees(train, grid, metric),
        ],
    )
    report = collect_report(
        **tuning_sections(tuning, experiment.score_test(tuning.model))
    )
    comparison = compare_on_test(
        experiment, {**baselines, "tuned_boosted_trees": tuning.model}
    )
    return JobResult(comparison, report)


def compare_baselines(experiment: Experiment) -> DataFrame:
    """Fit the four baselines on the training set and compare them on the test set."""
    return compare_on_test(experiment, classifiers.fit_baselines(experiment.examples()))


def compare_on_test(experiment: Experiment, models: dict[str, Model]) -> DataFrame:
    """Return one row per model with the dataset size and its test confusion counts and metrics."""
    n_rows, n_churn_rows = experiment.class_totals()
    counts = classifiers.compare_models(
        models, add_vectors(experiment.tally("test")), "weight"
    ).select(
        "model",
        F.lit(n_rows).cast("bigint").alias("n_rows"),
        F.lit(n_churn_rows).cast("bigint").alias("n_churn_rows"),
        *evaluation.CONFUSION_COUNTS,
    )
    return evaluation.with_metrics(counts)


def feature_dataset(spark: SparkSession, source: str) -> DataFrame:
    """Build the label, feature columns and feature vectors from the JSON log at `source`."""
    events = Delivery.parse(spark, source).unnumbered_events(SOURCE_COLUMNS)
    df = add_vectors(ModelInput.build(events).rows())
    return df.select("label", *FEATURES, "vector_features", "features")


def export_features(
    spark: SparkSession, source: str, output_dir: str, single_file: bool = False
) -> DataFrame:
    """Write the `feature_dataset` to `output_dir` as JSON Lines and read it back.

    Raises `FileExistsError` rather than overwriting an existing directory. `single_file` writes
    everything from one task, so use it only for small exports.
    """
    if files.exists(spark, output_dir):
        raise FileExistsError(f"cannot export to {output_dir}, which already exists")
    df = feature_dataset(spark, source)
    # Unlike coalesce, repartition preserves the parallelism of the upstream stages.
    (df.repartition(1) if single_file else df).write.json(output_dir)
    return spark.read.schema(df.schema).json(output_dir)


def train_churn_scorer(
    log: DataFrame,
    baseline: str | None = None,
    grid: Grid = BOOSTING_GRID,
    metric: str = "f1",
) -> ChurnScorer:
    """Train tuned boosted trees or the named baseline, bundled with the encoder for saving."""
    experiment = Experiment.prepare(prepare_events(log))
    model = (
        experiment.fit_baseline(baseline)
        if baseline
        else experiment.tune(grid, metric).model
    )
    return ChurnScorer(experiment.source.encoder, model)


def score_feed(feed: DataFrame, scorer_path: str, table_path: str) -> DataFrame:
    """Score a feed's deduplicated events with a saved `ChurnScorer` and store the scores."""
    spark = feed.sparkSession
    table = StoredTable(spark, table_path)
    table.replace(
        ChurnScorer.load(spark, scorer_path).score_deliveries(prepare_events(feed))
    )
    return table.read()
