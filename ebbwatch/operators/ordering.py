"""Skew-tolerant running totals and row numbers.

A standard window processes each group in a single task. These operators check group sizes first,
then range-partition oversized groups, sum each partition and combine the results using offsets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import sums
from ebbwatch.operators.skew import build_hot_key_predicate
from ebbwatch.sources.workspace import materialize, spill


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add `<name>_running` (including the current row) and `<name>_total` for each count column.

    `order_by` must be unique within a group, and `count_cols` must not contain nulls. `df` is
    read twice, so materialize it first if it is expensive to compute.
    """
    is_hot = build_hot_key_predicate(df, keys)
    if is_hot is None:
        return _window_totals(df, keys, order_by, count_cols)
    flagged = spill(df.withColumn("is_hot", is_hot), "groups", partition_by=["is_hot"])
    non_hot_df, hot_df = (
        flagged.filter(predicate).drop("is_hot")
        for predicate in ("NOT is_hot", "is_hot")
    )
    hot_totals = _range_partitioned_totals(hot_df, keys, order_by, count_cols)
    return _window_totals(non_hot_df, keys, order_by, count_cols).unionByName(
        hot_totals
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group. The requirements of `add_running_totals` apply."""
    numbered = add_running_totals(
        df.withColumn("_row", F.lit(1)), keys, order_by, ["_row"]
    )
    return numbered.select(
        *df.columns, F.col("_row_running").cast("int").alias(output_col)
    )


def _window_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(
            F.sum(name).over(running_window).alias(f"{name}_running")
            for name in count_cols
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in count_cols),
    )


def _range_partitioned_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint first to keep partition assignments stable.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_totals = partitioned.groupBy(*keys, "_slice").agg(*sums(*count_cols))
    join_key = F.struct(*keys, "_slice").alias("_place")
    # Ranges are contiguous, so this has fewer rows than hot keys plus shuffle partitions.
    offsets = _window_totals(partition_totals, keys, ["_slice"], count_cols).select(
        join_key,
        *(F.expr(f"{name}_running - {name} AS {name}_before") for name in count_cols),
        *(f"{name}_total" for name in count_cols),
    )
    local_running_totals = _window_totals(
        partitioned, [*keys, "_slice"], order_by, count_cols
    ).select(*df.columns, join_key, *(f"{name}_running" for name in count_cols))
    return local_running_totals.join(F.broadcast(offsets), "_place").select(
        *df.columns,
        *(
            F.expr(f"{name}_before + {name}_running AS {name}_running")
            for name in count_cols
        ),
        *(f"{name}_total" for name in count_cols),
    )
