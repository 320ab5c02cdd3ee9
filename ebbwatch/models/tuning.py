"""Model selection and hyperparameter tuning with cross-validation.

MLlib's `CrossValidator` assigns whole rows to folds, so it cannot split an aggregated example's
weight across them, and it processes the folds sequentially.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row

from ebbwatch import settings
from ebbwatch.concurrency import run_concurrently
from ebbwatch.models import boosted_folds
from ebbwatch.models.classifiers import BASELINES, truncate_boosted_model, fit, score
from ebbwatch.models.examples import Examples
from ebbwatch.operators.evaluation import (
    WEIGHTED_METRICS,
    confusion_counts,
    metric_columns,
)
from ebbwatch.sources.tables import create_small_df

FOLDS = 5

# The values to try for each `GBTClassifier` parameter. Every combination is a candidate.
BOOSTING_GRID = {
    "maxDepth": (2, 4),
    "maxBins": (32,),
    "maxIter": (10,),
    "stepSize": (0.1,),
}

Grid = Mapping[str, Sequence]


@dataclass(frozen=True)
class Candidate:
    """A classifier from `BASELINES` with MLlib parameter overrides."""

    model: str
    parameters: Mapping[str, object] = field(default_factory=dict)

    def estimator(self) -> Estimator:
        """Create a new, unfitted classifier."""
        return BASELINES[self.model](**self.parameters)


@dataclass(frozen=True)
class CrossValidationResult:
    """Per-fold and mean scores, the best candidate's index, and its model refitted on all data."""

    folds: list[list[Row]]
    means: list[float]
    best: int
    model: Model


@dataclass(frozen=True)
class TuningResult:
    """The best model refitted on all examples, and the grid with each candidate's mean score."""

    model: GBTClassificationModel
    grid: DataFrame


def evaluate_model(model: Model, examples: Examples, metric: str) -> Row:
    """Return the model's four confusion counts and its score in a field named after `metric`."""
    counts = confusion_counts(score(model, examples.rows), [], "weight")
    return counts.select("*", *metric_columns(metric)).first()


def cross_validate(
    examples: Examples, candidates: Sequence[Candidate], metric: str
) -> CrossValidationResult:
    """Evaluate each candidate on each fold and refit the best, choosing the first on a tie."""
    n_folds = len(examples.fold_sizes)
    if n_folds < 2:
        raise ValueError("cross-validation needs examples with at least two folds")
    if metric not in WEIGHTED_METRICS or not candidates:
        raise ValueError(
            f"give at least one candidate and a metric among {WEIGHTED_METRICS}"
        )

    spark = examples.rows.sparkSession
    results = _cross_validate_boosted_trees(examples, candidates, metric)

    def evaluate_fold(indices: list[int], fold: int) -> None:
        *shorter_indices, longest_index = indices
        model = fit(candidates[longest_index].estimator(), examples.outside(fold))
        results[longest_index, fold] = evaluate_model(
            model, examples.inside(fold), metric
        )
        for index in shorter_indices:
            truncated_model = truncate_boosted_model(
                model, candidates[index].estimator().getMaxIter()
            )
            results[index, fold] = evaluate_model(
                truncated_model, examples.inside(fold), metric
            )

    trials_by_parallelism = defaultdict(list)
    for indices, fold in product(_group_by_shared_fit(candidates), range(n_folds)):
        if pending := [index for index in indices if (index, fold) not in results]:
            parallelism = _max_concurrent_fits(candidates[pending[0]], examples)
            trials_by_parallelism[parallelism].append(
                partial(evaluate_fold, pending, fold)
            )
    for parallelism, trials in trials_by_parallelism.items():
        run_concurrently(spark, trials, parallelism)
    folds = [
        [results[index, fold] for fold in range(n_folds)]
        for index in range(len(candidates))
    ]
    means = [
        fmean(result[metric] for result in candidate_results)
        for candidate_results in folds
    ]
    best_index = means.index(max(means))
    return CrossValidationResult(
        folds, means, best_index, fit(candidates[best_index].estimator(), examples)
    )


def _cross_validate_boosted_trees(
    examples: Examples, candidates: Sequence[Candidate], metric: str
) -> dict[tuple[int, int], Row]:
    """Evaluate supported boosted-tree candidates in shared passes over the data.

    Returns rows in the format of `evaluate_model`, keyed by (candidate index, fold). The result
    is empty if the data is small enough to fit each candidate separately.
    """
    spark = examples.rows.sparkSession
    if examples.n_merged <= settings.max_separate_fit_rows(spark):
        return {}
    trials = {
        (index, fold): (estimator, fold)
        for index, estimator in enumerate(map(Candidate.estimator, candidates))
        for fold, fold_size in enumerate(examples.fold_sizes)
        if boosted_folds.supports_estimator(estimator) and fold_size < examples.n_rows
    }
    if not trials:
        return {}
    counts = boosted_folds.compute_fold_confusion_counts(
        examples, list(trials.values())
    )
    counts_df = create_small_df(
        spark, counts, "tn bigint, tp bigint, fn bigint, fp bigint"
    )
    return dict(zip(trials, counts_df.select("*", *metric_columns(metric)).collect()))


def _group_by_shared_fit(candidates: Sequence[Candidate]) -> list[list[int]]:
    """Group the indices of candidates that can share one fit, sorted by boosting rounds.

    Boosting never changes an earlier tree, so candidates that differ only in `maxIter` can be
    derived by truncating the model of the last candidate in their group.
    """
    groups = defaultdict(list)
    for index, candidate in enumerate(candidates):
        rounds = (
            candidate.estimator().getMaxIter()
            if candidate.model == "boosted_trees"
            else 0
        )
        other_params = sorted(
            item for item in candidate.parameters.items() if item[0] != "maxIter"
        )
        groups[repr(other_params) if rounds else index].append((rounds, index))
    return [[index for _, index in sorted(group)] for group in groups.values()]


def _max_concurrent_fits(candidate: Candidate, examples: Examples) -> int:
    """Return how many fits can run concurrently within the cached row limit (at least one).

    A random forest caches unaggregated rows.
    """
    n_cached = (
        examples.n_rows if candidate.model == "random_forest" else examples.n_merged
    )
    return max(
        1, settings.max_cached_rows(examples.rows.sparkSession) // max(1, n_cached)
    )


def tune_boosted_trees(
    examples: Examples, grid: Grid = BOOSTING_GRID, metric: str = "f1"
) -> TuningResult:
    """Run a cross-validated grid search over boosted-tree parameters.

    Parameters missing from `grid` default to their first value in `BOOSTING_GRID`. The results
    table has an extra column for each parameter beyond the four in `BOOSTING_GRID`.
    """
    grid = {**{name: values[:1] for name, values in BOOSTING_GRID.items()}, **grid}
    extra_params = [name for name in grid if name not in (*BOOSTING_GRID, "seed")]
    candidates = [
        Candidate("boosted_trees", dict(zip(grid, v))) for v in product(*grid.values())
    ]
    cv_result = cross_validate(examples, candidates, metric)
    rows = [
        (
            *(candidate.parameters[name] for name in BOOSTING_GRID),
            candidate.estimator().getSeed(),
            len(examples.fold_sizes),
            examples.n_rows,
            cv_result.means[index],
            index == cv_result.best,
            *(str(candidate.parameters[name]) for name in extra_params),
        )
        for index, candidate in enumerate(candidates)
    ]
    columns = [
        "max_depth int, max_bins int, max_iter int, step_size double, seed bigint, folds int",
        f"n_train bigint, avg_{metric} double, is_best boolean",
        *(f"{name} string" for name in extra_params),
    ]
    return TuningResult(
        cv_result.model,
        create_small_df(examples.rows.sparkSession, rows, ", ".join(columns)),
    )
