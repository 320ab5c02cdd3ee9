"""Compare churned and retained users.

`users` is the output of `users.features_before_churn`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.events import fill_missing_category
from ebbwatch.functions.numbers import sums
from ebbwatch.operators.ordering import add_running_totals
from ebbwatch.operators.profiling import stack_values
from ebbwatch.operators.users import USER_CATEGORIES
from ebbwatch.schema import ACTIONS, USER_FEATURES
from ebbwatch.sources.workspace import materialize

# Approximate quantiles have a relative rank error of at most 1 / accuracy within each group.
_QUANTILE_ACCURACY = 10_000


def churned_vs_stayed(users: DataFrame) -> DataFrame:
    """Compute each action's frequency by label: per user, per active day and per 100 songs.

    The median is exact. It is computed from a histogram of counts, so no task holds all users.
    """
    histogram = materialize(
        users.withColumn("songs", F.col("num_songs"))
        .unpivot(["label", "active_days", "songs"], list(ACTIONS), "action", "times")
        .groupBy("label", "action", "times")
        .agg(F.count("*").alias("n"), *sums("active_days", "songs"))
    )
    return (
        add_running_totals(histogram, ["label", "action"], ["times"], ["n"])
        .groupBy("label", "action")
        .agg(
            F.expr("sum(n) AS n_users"),
            F.expr("sum(n * times) AS total"),
            F.expr(
                "min(times) FILTER (WHERE 2 * n_running >= n_total) AS lower_middle"
            ),
            F.expr("min(times) FILTER (WHERE 2 * n_running > n_total) AS upper_middle"),
            *sums("active_days", "songs"),
        )
        .selectExpr(
            "label",
            "action",
            "n_users",
            "total",
            "total / n_users AS mean_per_user",
            "(lower_middle + upper_middle) / 2 AS median_per_user",
            "total / active_days AS per_active_day",
            "try_divide(100 * total, songs) AS per_100_songs",
        )
    )


def _aggregate_churn_rates(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_users"),
        F.sum("label").alias("n_churned"),
        F.avg("label").alias("churn_rate"),
    )


def churn_rate_by_segment(users: DataFrame) -> DataFrame:
    """Compute the churn rate for each category value and its lift over the overall (`all`) rate."""
    dimensions = {
        "all": F.lit("all"),
        **{name: fill_missing_category(name) for name in USER_CATEGORIES},
    }
    stacked = stack_values(users, dimensions, ["label"], "dimension")
    rates = materialize(_aggregate_churn_rates(stacked, "dimension", "value"))
    overall_rate = rates.filter("dimension = 'all'").agg(F.max("churn_rate")).scalar()
    return rates.withColumn("lift", F.try_divide("churn_rate", overall_rate))


def churn_by_action_rate(
    users: DataFrame, band_width: int = 2, max_band: int = 20
) -> DataFrame:
    """Compute churn rates with users binned by how often they take each action per 100 songs.

    Action rates are rounded down to a multiple of `band_width` and capped at `max_band`.
    """
    actions = [action for action in ACTIONS if action != "num_songs"]
    band = f"least({max_band}, {band_width} * ((100 * times) div ({band_width} * num_songs)))"
    banded = (
        users.filter("num_songs > 0")
        .unpivot(["label", "num_songs"], actions, "action", "times")
        .selectExpr("label", "action", f"int({band}) AS band")
    )
    return _aggregate_churn_rates(banded, "action", "band")


def feature_quantiles(
    users: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles with one mergeable sketch per label and engagement feature."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        users.unpivot("label", list(USER_FEATURES), "feature", "value")
        .groupBy("label", "feature")
        .agg(
            F.count("*").alias("n_users"),
            F.percentile_approx("value", quantiles, _QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .withColumn("percent", F.lit(list(percentiles)))
        .select(
            "label", "feature", "n_users", F.inline(F.arrays_zip("percent", "estimate"))
        )
        .select("label", "feature", "percent", "n_users", "estimate")
    )
