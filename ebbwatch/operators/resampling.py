"""Oversampling of the minority churn class, deterministic sampling and dataset splits."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch import settings
from ebbwatch.functions.draws import hash_percent_bucket, hash_uniform
from ebbwatch.functions.numbers import total
from ebbwatch.schema import SEED
from ebbwatch.sources.tables import create_small_df

TRAIN_TEST = {"train": 80, "test": 20}

# Keys for assigning splits per oversampled row or per user.
BY_ROW = ("event_id", "replica")
BY_USER = ("user_id",)

_REPLICAS_PER_BLOCK = 65_536
_MIN_REPLICAS_PER_TASK = 50_000
_MAX_REPLICAS_PER_TASK = 10_000_000


def resample_summary(events: DataFrame, weight_expr: str = "1") -> DataFrame:
    """Return one row with the class counts, their floored ratio and the totals after oversampling.

    The ratio is 1 when churn is absent or is the larger class, so no rows are dropped.
    `weight_expr` is a SQL expression for the number of events per row.
    """
    n_majority, n_minority = (
        total(F.expr(f"if(churn = {label}, {weight_expr}, 0)")) for label in (0, 1)
    )
    return _summarize(
        events.agg(n_majority.alias("n_majority"), n_minority.alias("n_minority"))
    )


def _summarize(class_counts: DataFrame) -> DataFrame:
    ratio_expr = "greatest(n_majority div nullif(n_minority, 0), 1) AS ratio"
    return class_counts.selectExpr("*", ratio_expr).selectExpr(
        "*",
        "n_majority + n_minority AS n_before",
        "n_majority + n_minority * ratio AS n_after",
        "n_majority AS n_class0",
        "n_minority * ratio AS n_class1",
    )


@dataclass(frozen=True)
class ClassBalance:
    """Row counts per class and the oversampling ratio for churn rows."""

    n_majority: int
    n_minority: int
    ratio: int

    @classmethod
    def measure(cls, events: DataFrame, weight_expr: str = "1") -> "ClassBalance":
        """Compute the class balance of any DataFrame with a `churn` column."""
        summary = resample_summary(events, weight_expr).first()
        return cls(summary.n_majority, summary.n_minority, summary.ratio)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Build the `resample_summary` output from the stored counts, without rescanning the data."""
        counts = [(self.n_majority, self.n_minority)]
        return _summarize(
            create_small_df(spark, counts, "n_majority bigint, n_minority bigint")
        )

    def weight(self, label_col: str = "churn") -> Column:
        """Return each row's oversampling weight, which can be summed instead of replicating rows."""
        return F.when(F.col(label_col) == 1, self.ratio).otherwise(1).cast("bigint")


def split_by_class(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into (non-churn, churn) DataFrames."""
    return events.filter("churn = 0"), events.filter("churn = 1")


def replicate(minority: DataFrame, balance: ClassBalance) -> DataFrame:
    """Replicate each row `balance.ratio` times, adding a 0-based `replica` index.

    Blocks of replicas are repartitioned before they are exploded, so neither a large ratio nor
    churn rows clustered in the input can overload a single task.
    """
    max_replica = balance.ratio - 1
    n_tasks = settings.task_count(
        minority.sparkSession,
        balance.n_minority * balance.ratio,
        _MIN_REPLICAS_PER_TASK,
        _MAX_REPLICAS_PER_TASK,
    )
    block_end = f"_first + least({_REPLICAS_PER_BLOCK - 1}, {max_replica} - _first)"
    return (
        minority.selectExpr(
            "*", f"explode(sequence(0, {max_replica}, {_REPLICAS_PER_BLOCK})) AS _first"
        )
        .repartition(n_tasks, "event_id", "_first")
        .selectExpr("*", f"explode(sequence(_first, {block_end})) AS replica")
        .drop("_first")
    )


def oversample(events: DataFrame, balance: ClassBalance) -> DataFrame:
    """Return churn rows `balance.ratio` times and non-churn rows once, indexed by `replica`."""
    majority, minority = split_by_class(events)
    # With a literal 0, Spark pushes per-row hashing below joins and hashes rows they later drop.
    indexed_majority = majority.withColumn("replica", F.explode(F.array(F.lit(0))))
    balanced = indexed_majority.unionByName(replicate(minority, balance))
    other_cols = (name for name in events.columns if name != "event_id")
    return balanced.select("event_id", "replica", *other_cols)


def sample_rows(
    df: DataFrame, fraction: float = 0.2, key: str = "event_id", seed: int = SEED
) -> DataFrame:
    """Sample each row with probability `fraction`, deterministically for a given key and seed."""
    return df.filter(hash_uniform(seed, key) < fraction)


def assign_splits(
    df: DataFrame,
    keys: Sequence[str] = BY_ROW,
    percentages: Mapping[str, int] = TRAIN_TEST,
    seed: int = SEED,
) -> DataFrame:
    """Add a `part` column that splits rows by the hash of `keys` in the given percentages.

    The default assigns each oversampled row independently, so replicas of an event leak across
    train and test and inflate test scores. `BY_USER` keeps each user in a single split.
    """
    if sum(percentages.values()) != 100:
        raise ValueError(f"the parts must add up to 100 percent: {dict(percentages)}")
    *split_bounds, (last_split, _) = zip(percentages, accumulate(percentages.values()))
    split = F.lit(last_split)
    for name, upper_bound in reversed(split_bounds):
        split = F.when(F.col("_draw") < upper_bound, name).otherwise(split)
    bucketed = df.withColumn("_draw", hash_percent_bucket(seed, *keys))
    return bucketed.withColumn("part", split).drop("_draw")
