"""Training examples with duplicate rows merged into sample weights.

Half of an oversampled log consists of duplicates, and a user's events within the same hour of the
week also have identical features. The classifiers treat a weight exactly like that many rows, so
each of their many passes computes the same loss from a fraction of the data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.draws import hash_uniform
from ebbwatch.functions.numbers import total
from ebbwatch.operators.encoding import FeatureEncoder, add_vectors
from ebbwatch.operators.resampling import BY_ROW
from ebbwatch.schema import FEATURES, SEED
from ebbwatch.sources.workspace import materialize

# Tree models compute bin edges from an unweighted row sample. Capping weights keeps that sample
# representative. Examples above the cap are split into several rows, preserving total weight.
MAX_EXAMPLE_WEIGHT = 32

_MAX_BLOCK_WEIGHT = 65_536
_MIN_EXAMPLES_PER_TASK = 25_000
_MAX_EXAMPLES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Examples:
    """A weighted dataset that represents `n_rows` unweighted rows.

    The columns are `label`, `features` (a vector of size `width`) and `weight`. With folds,
    `held_<k>` is the portion of each row's weight assigned to fold k.
    """

    rows: DataFrame
    n_rows: int
    width: int
    fold_sizes: tuple[int, ...] = ()

    @cached_property
    def n_merged(self) -> int:
        """The number of weighted rows."""
        return self.rows.count()

    def inside(self, fold: int) -> "Examples":
        """Return the validation set: the examples in the given fold."""
        return self._reweighted(f"held_{fold}", self.fold_sizes[fold])

    def outside(self, fold: int) -> "Examples":
        """Return the training set: the examples in all other folds."""
        return self._reweighted(
            f"weight - held_{fold}", self.n_rows - self.fold_sizes[fold]
        )

    def count_outside(self) -> tuple[int, ...]:
        """Count the weighted rows in each fold's training set in a single pass."""
        count_exprs = (
            f"count_if(weight > held_{fold})" for fold in range(len(self.fold_sizes))
        )
        return tuple(self.rows.selectExpr(*count_exprs).first())

    def one_by_one(self) -> DataFrame:
        """Expand to unit-weight rows, for classifiers that must sample rows individually."""
        merged_df = self.rows.groupBy("label", "features").agg(
            F.sum("weight").alias("weight")
        )
        return _split_and_repartition(
            merged_df, ["weight"], max_weight=1, n_examples=self.n_rows
        )

    def _reweighted(self, weight_expr: str, n_rows: int) -> "Examples":
        df = self.rows.selectExpr(
            "label", "features", f"{weight_expr} AS weight"
        ).filter("weight > 0")
        return Examples(df, n_rows, self.width)


def build_event_examples(
    events: DataFrame,
    encoder: FeatureEncoder,
    n_folds: int = 0,
    fold_keys: Sequence[str] = BY_ROW,
    seed: int = SEED,
) -> Examples:
    """Aggregate and encode events with a `weight` column into L2-normalized examples.

    Folds are assigned by hashing `fold_keys` before aggregation, so they match standard
    cross-validation.
    """
    fold_weights = {
        f"held_{k}": F.expr(f"if(fold = {k}, weight, 0)") for k in range(n_folds)
    }
    assigned_df = events.withColumn(
        "fold", F.floor(hash_uniform(seed, *fold_keys) * n_folds)
    )
    merged_df = encoder.tally(
        assigned_df.withColumns(fold_weights), ["weight", *fold_weights]
    )
    return build_weighted_examples(add_vectors(merged_df), len(FEATURES), n_folds)


def build_weighted_examples(
    weighted_df: DataFrame, width: int, n_folds: int = 0
) -> Examples:
    """Build checkpointed examples from `label`, `features` (an array) and `weight` columns."""
    weight_cols = ["weight", *(f"held_{k}" for k in range(n_folds))]
    materialized_df = materialize(
        weighted_df.select(
            F.col("label").cast("double"),
            array_to_vector("features").alias("features"),
            *weight_cols,
        )
    )
    n_examples, n_rows, *fold_sizes = materialized_df.agg(
        total(F.ceil(F.col("weight") / MAX_EXAMPLE_WEIGHT)), *map(total, weight_cols)
    ).first()
    df = materialize(
        _split_and_repartition(
            materialized_df, weight_cols, MAX_EXAMPLE_WEIGHT, n_examples
        )
    )
    return Examples(df, n_rows, width, tuple(fold_sizes))


def _split_and_repartition(
    df: DataFrame, weight_cols: Sequence[str], max_weight: int, n_examples: int
) -> DataFrame:
    """Split rows to at most `max_weight` each, spreading very large weights across partitions.

    MLlib samples per partition for binning and bootstrapping. The partition count therefore
    depends only on the data, and rows are hash-partitioned by content and sorted. This makes a
    seeded fit reproducible on any cluster, even after executor loss. Both the number and the size
    of partitions grow with the data.
    """
    n_at_min_size = math.ceil(n_examples / _MIN_EXAMPLES_PER_TASK)
    n_at_max_size = math.ceil(n_examples / _MAX_EXAMPLES_PER_TASK)
    n_partitions = max(
        1, min(n_at_min_size, 2 * math.isqrt(n_at_min_size)), n_at_max_size
    )
    partitioned_df = (
        _split_weights(df, _MAX_BLOCK_WEIGHT, weight_cols)
        .withColumn("content", F.xxhash64("features", "label", "piece"))
        .repartition(n_partitions, "content")
        .sortWithinPartitions("content", *weight_cols)
    )
    return _split_weights(partitioned_df, max_weight, weight_cols).select(*df.columns)


def _split_weights(
    df: DataFrame, max_weight: int, weight_cols: Sequence[str]
) -> DataFrame:
    """Explode each row into numbered pieces of at most `max_weight`, preserving weight totals."""
    n_pieces = f"((weight + {max_weight - 1}) div {max_weight})"
    piece_weights = {
        name: F.expr(f"({name} + piece) div {n_pieces}") for name in weight_cols
    }
    exploded_df = df.withColumn(
        "piece", F.expr(f"explode(sequence(0L, {n_pieces} - 1))")
    )
    return exploded_df.withColumns(piece_weights)
