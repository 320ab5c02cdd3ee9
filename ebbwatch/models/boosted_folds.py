"""Cross-validation of gradient-boosted trees that shares data passes across folds and candidates.

A standalone MLlib fit scans its own cache of row objects once per level of each tree. This module
instead discretizes the examples once into compact blocks of slots, where a slot is a bin index
over the union of all fits' bin edges. One Spark job per level then aggregates the histograms for
every fit. Below the root, only the lower-weight child of each split is aggregated; its sibling is
derived by histogram subtraction. Binning, loss and split selection match `GBTClassifier`.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject, JavaPackage
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Row

from ebbwatch.concurrency import run_concurrently
from ebbwatch.models.examples import Examples

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TUNABLE_PARAMETERS = ("maxDepth", "maxBins", "maxIter", "stepSize", "seed")
# These limits keep a node index within one byte and a level's histograms within a few megabytes.
_MAX_DEPTH = 8
_MAX_BINS = 256
_BATCHES_PER_BLOCK = 4

# The (fold, `maxBins`, `seed`) that determine how features are binned.
Binning = tuple[int, int, int]
# Sorted candidate split thresholds for each feature.
Edges = Sequence[np.ndarray]


@dataclass
class _Tree:
    """A regression tree stored level by level.

    `levels` holds each node's split as (feature, last slot of the left child), and `values` holds
    the leaf predictions. `is_lighter` marks the lower-weight leaf of each sibling pair.
    """

    levels: list[list[tuple[int, int]]] = field(default_factory=list)
    values: np.ndarray | None = None
    is_lighter: np.ndarray | None = None

    def leaves(self, slots: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        nodes = np.zeros(slots.shape[1], np.uint8)
        for splits in self.levels:
            goes_right = np.zeros(len(nodes), bool)
            for node, (feature, split_slot) in enumerate(splits):
                goes_right |= (nodes == node) & (slots[feature] > split_slot)
            nodes = nodes + nodes + goes_right
        return nodes.astype(np.intp)

    def deepen(self, histograms: np.ndarray, last_slots: np.ndarray) -> None:
        """Split each leaf to maximize variance reduction. If there is no gain, all rows go left."""
        splits, values, is_lighter = [], [], []
        for cumulative in histograms.cumsum(axis=-1):
            child_sums = np.stack([cumulative, cumulative[..., -1:] - cumulative])
            weights = child_sums[:, 0]
            means = child_sums[:, 1] / np.maximum(child_sums[:, 0], 1)
            gains = weights[0] * weights[1] * (means[0] - means[1]) ** 2
            n_bins = gains.shape[1]
            best_split = int(gains.argmax()) if gains.max() > 0 else n_bins - 1
            feature, split_bin = divmod(best_split, n_bins)
            splits.append((feature, int(last_slots[feature, split_bin])))
            values.extend(means[:, feature, split_bin])
            left_weight, right_weight = weights[:, feature, split_bin]
            is_lighter.extend([left_weight < right_weight, left_weight >= right_weight])
        self.levels.append(splits)
        self.values, self.is_lighter = np.array(values), np.array(is_lighter)

    def complete(
        self, lighter_histograms: np.ndarray, parent_histograms: np.ndarray
    ) -> np.ndarray:
        """Return all leaf histograms, subtracting each lower-weight leaf from its parent."""
        histograms = np.repeat(parent_histograms - lighter_histograms, 2, axis=0)
        histograms[self.is_lighter] = lighter_histograms
        # Zero out empty bins so that rounding errors cannot break ties between splits.
        return histograms * (histograms[:, :1] > 0)


@dataclass
class _FitState:
    """Training state for one candidate on one fold: the completed trees and the tree in progress.

    `last_slots` holds the last slot of each bin of each feature.
    """

    fold: int
    depth: int
    step: float
    last_slots: np.ndarray
    n_rounds: int = 0
    trees: list[_Tree] = field(default_factory=list)
    growing: _Tree = field(default_factory=_Tree)

    def margins(self, slots: np.ndarray, n_rounds: int) -> np.ndarray:
        """Return raw churn scores from the first `n_rounds` trees. The first tree has weight 1."""
        return sum(
            (tree.values * (self.step if i else 1.0))[tree.leaves(slots)]
            for i, tree in enumerate(self.trees[:n_rounds])
        )

    def histograms(self, slots: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Sum a block's training weights and weighted residuals by feature and bin.

        Covers the current tree's root if it has no splits yet, otherwise its lower-weight leaves.
        """
        tree = self.growing
        n_slots = self.last_slots.max() + 1
        n_nodes = 1
        offsets = np.intp(0)
        if tree.levels:
            leaves = tree.leaves(slots)
            rows = np.flatnonzero(tree.is_lighter[leaves])
            slots = slots.take(rows, axis=1)
            targets = targets.take(rows, axis=1)
            n_nodes = len(tree.levels[-1])
            offsets = (leaves[rows] >> 1) * n_slots
        labels, total_weights, *fold_weights = targets
        weights = total_weights - fold_weights[self.fold]
        residuals = signs = 2.0 * labels - 1
        if self.trees:
            residuals = (
                4
                * signs
                / (1 + np.exp(2 * signs * self.margins(slots, len(self.trees))))
            )
        # Pack both statistics into a complex number to accumulate them in a single pass.
        packed_stats = (
            np.stack([weights, weights * residuals], axis=1).view(complex).ravel()
        )
        by_slot = np.zeros((len(slots), n_nodes, n_slots), complex)
        for feature_sums, feature_slots in zip(by_slot, slots):
            np.add.at(feature_sums.reshape(-1), offsets + feature_slots, packed_stats)
        cumulative = np.take_along_axis(
            by_slot.cumsum(axis=-1), self.last_slots[:, None], axis=-1
        )
        by_bin = np.diff(cumulative, prepend=0).swapaxes(0, 1)
        return np.stack([by_bin.real, by_bin.imag], axis=1)

    def grow(
        self, histograms: np.ndarray, parent_histograms: np.ndarray | None
    ) -> np.ndarray:
        """Add a level from the aggregated `histograms` and return the next `parent_histograms`."""
        if self.growing.levels:
            histograms = self.growing.complete(histograms, parent_histograms)
        self.growing.deepen(histograms, self.last_slots)
        if len(self.growing.levels) == self.depth:
            self.trees.append(self.growing)
            self.growing = _Tree()
        return histograms

    def confusion(
        self, n_rounds: int, slots: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return a block's weighted held-out `tn`, `tp`, `fn` and `fp` after `n_rounds` trees."""
        labels, _, *fold_weights = targets
        preds = self.margins(slots, n_rounds) > 0
        return np.bincount(
            2 * (preds != labels) + preds, fold_weights[self.fold], 4
        ).astype(np.int64)


def supports_estimator(estimator: object) -> bool:
    """Return whether `compute_fold_confusion_counts` can reproduce this estimator's trees."""
    if not isinstance(estimator, GBTClassifier):
        return False
    return (
        all(
            param.name in _TUNABLE_PARAMETERS
            for param in estimator.params
            if estimator.isSet(param)
        )
        and 1 <= estimator.getMaxDepth() <= _MAX_DEPTH
        and 2 <= estimator.getMaxBins() <= _MAX_BINS
        and 0 < estimator.getStepSize() <= 1
        and estimator.getMaxIter() >= 1
    )


def compute_fold_confusion_counts(
    examples: Examples, trials: Sequence[tuple[GBTClassifier, int]]
) -> list[list[int]]:
    """Return held-out confusion counts for each (classifier, fold), training on the other folds.

    Classifiers that differ only in the number of boosting rounds share a fit.
    """
    binnings = [
        (fold, estimator.getMaxBins(), estimator.getSeed())
        for estimator, fold in trials
    ]
    n_train = examples.count_outside()
    edge_jobs = {
        (fold, *params): partial(
            _find_bin_edges, examples.outside(fold), n_train[fold], *params
        )
        for fold, *params in binnings
    }
    edges = dict(
        zip(edge_jobs, run_concurrently(examples.rows.sparkSession, edge_jobs.values()))
    )
    all_edges = [
        np.unique(np.concatenate(feature_edges))
        for feature_edges in zip(*edges.values())
    ]

    fits, evaluators = {}, []
    for (estimator, fold), binning in zip(trials, binnings):
        tree_params = (estimator.getMaxDepth(), estimator.getStepSize())
        last_slots = _bin_end_slots(edges[binning], all_edges)
        fit = fits.setdefault(
            (binning, *tree_params), _FitState(fold, *tree_params, last_slots)
        )
        fit.n_rounds = max(fit.n_rounds, estimator.getMaxIter())
        evaluators.append(partial(fit.confusion, estimator.getMaxIter()))

    blocks = _build_binned_blocks(examples, all_edges).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    parent_histograms = {}
    try:
        while active := {
            key: fit for key, fit in fits.items() if len(fit.trees) < fit.n_rounds
        }:
            sums = _sum_over_blocks(blocks, [fit.histograms for fit in active.values()])
            for (key, fit), histograms in zip(active.items(), sums):
                parent_histograms[key] = fit.grow(
                    histograms, parent_histograms.get(key)
                )
        return [counts.tolist() for counts in _sum_over_blocks(blocks, evaluators)]
    finally:
        blocks.unpersist()


def _sum_over_blocks(blocks: RDD, stat_fns: Sequence[Callable]) -> list[np.ndarray]:
    """Sum each function's output over all blocks in one pass, with a fan-in of at most about 64."""
    depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), 64)))
    block_stats = blocks.map(lambda block: [stat_fn(*block) for stat_fn in stat_fns])
    return block_stats.treeReduce(
        lambda left, right: list(map(np.add, left, right)), depth
    )


def _build_binned_blocks(examples: Examples, edges: Edges) -> RDD:
    """Build an RDD of (slots, targets) blocks. Targets are label, weight and per-fold weights."""
    n_features = examples.width
    slot_dtype = np.min_scalar_type(_max_bin_count(edges))
    target_cols = [
        "label",
        "weight",
        *(f"held_{k}" for k in range(len(examples.fold_sizes))),
    ]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
            block = pa.concat_batches(block_batches)
            features = (
                block["features"].flatten().to_numpy().reshape(-1, n_features).T.copy()
            )
            slots = np.array(list(map(np.searchsorted, edges, features)), slot_dtype)
            targets = np.array(
                [block[name].to_numpy() for name in target_cols], np.int64
            )
            yield pa.record_batch(
                {"slots": [slots.tobytes()], "numbers": [targets.tobytes()]}
            )

    def unpack(packed: Row) -> tuple[np.ndarray, np.ndarray]:
        targets = np.frombuffer(packed.numbers, np.int64).reshape(len(target_cols), -1)
        slots = np.frombuffer(packed.slots, slot_dtype).reshape(n_features, -1)
        return slots, targets.astype(np.min_scalar_type(targets.max()))

    arrays_df = examples.rows.select(
        vector_to_array("features").alias("features"), *target_cols
    )
    return arrays_df.mapInArrow(pack, "slots binary, numbers binary").rdd.map(unpack)


def _max_bin_count(edges: Edges) -> int:
    """Return the largest bin count of any feature. With a weighted sample it can exceed `maxBins`."""
    return max(map(len, edges)) + 1


def _bin_end_slots(edges: Edges, all_edges: Edges) -> np.ndarray:
    """Map each bin of each feature to its last slot in `all_edges`. Padding bins are empty."""
    last_slots = np.full(
        (len(edges), _max_bin_count(edges)), _max_bin_count(all_edges) - 1
    )
    for bin_ends, feature_edges, shared_edges in zip(last_slots, edges, all_edges):
        bin_ends[: len(feature_edges)] = np.searchsorted(shared_edges, feature_edges)
    return last_slots


def _find_bin_edges(train: Examples, n_merged: int, max_bins: int, seed: int) -> Edges:
    """Return the bin edges that MLlib would use when fitting on these `n_merged` examples."""
    jvm = train.rows.sparkSession.sparkContext._jvm
    ml = jvm.org.apache.spark.ml
    column_params = GBTClassifier(weightCol="weight")._to_java()
    # MLlib has no public API for this step, and different bins would produce different trees.
    dataset_utils = _get_scala_object(ml.util, "DatasetUtils")
    no_classes = jvm.scala.Option.empty()
    instances = dataset_utils.extractInstances(
        column_params, train.rows._jdf, no_classes
    )
    metadata = _build_tree_metadata(train, n_merged, min(max_bins, n_merged))
    splits = _get_scala_object(ml.tree.impl, "RandomForest").findSplits(
        instances, metadata, seed
    )
    return [
        np.array([split.threshold() for split in feature_splits])
        for feature_splits in splits
    ]


def _build_tree_metadata(train: Examples, n_merged: int, n_bins: int) -> JavaObject:
    """Build the metadata for MLlib's `findSplits` from known sizes to avoid a counting pass."""
    gateway = train.rows.sparkSession.sparkContext._gateway
    jvm = gateway.jvm
    bins_by_feature = gateway.new_array(gateway.jvm.int, train.width)
    bins_by_feature[:] = [n_bins] * train.width
    factories = (
        _get_scala_object(jvm.scala.collection.immutable, name)
        for name in ("Map", "Set")
    )
    sizes = (train.width, n_merged, float(train.n_rows))
    n_classes = 0
    # `findSplits` ignores the impurity, quantile strategy and tree limits.
    unused_args = (None, None, 0, 0, 0.0, 0.0, 0, 0)
    return jvm.org.apache.spark.ml.tree.impl.DecisionTreeMetadata(
        *sizes,
        n_classes,
        n_bins,
        *(f.empty() for f in factories),
        bins_by_feature,
        *unused_args,
    )


def _get_scala_object(package: JavaPackage, name: str) -> JavaObject:
    return getattr(getattr(package, f"{name}$"), "MODULE$")
