"""Approximate distinct user counts using theta sketches.

A theta sketch retains the smallest hashes of its input. It has a fixed size, can be merged across
tasks and days, and is unaffected by row order or duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions import times
from ebbwatch.operators.cleaning import (
    filter_timestamped_user_events,
    filter_user_events,
)

# 2^14 hashes: exact up to 16,384 distinct values, with a 0.8% standard error above that.
SKETCH_BITS = 14


def page_reach(events: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Return the event count and approximate distinct user and session counts for each page."""

    def estimate_distinct(column: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(column, sketch_bits))

    session_hash = F.when(
        F.col("session_id").isNotNull(), F.xxhash64("user_id", "session_id")
    )
    return (
        filter_user_events(events.filter("page IS NOT NULL"))
        .groupBy("page")
        .agg(
            F.count("*").alias("n_events"),
            estimate_distinct(F.col("user_id")).alias("approx_users"),
            estimate_distinct(session_hash).alias("approx_sessions"),
        )
    )


def rolling_active_users(
    events: DataFrame, spans: Sequence[int] = (1, 7, 28), sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate active users over trailing windows of `spans` days, for each day with events.

    Events are aggregated into daily sketches, and only the sketches are replicated across windows.
    """

    def estimate_active_users(span: int) -> Column:
        sketch_in_window = F.when(F.col("age") < span, F.col("users"))
        return F.theta_sketch_estimate(F.theta_union_agg(sketch_in_window, sketch_bits))

    return (
        filter_timestamped_user_events(events)
        .groupBy(times.event_date().alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.theta_sketch_agg("user_id", sketch_bits).alias("users"),
        )
        .selectExpr("*", f"explode(sequence(0, {max(spans) - 1})) AS age")
        .groupBy(F.date_add("day", "age").alias("event_date"))
        .agg(
            F.expr("sum(n) FILTER (WHERE age = 0) AS n_events"),
            *(estimate_active_users(span).alias(f"users_{span}d") for span in spans),
        )
        .filter("n_events IS NOT NULL")
    )
