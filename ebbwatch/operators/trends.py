"""Time series metrics: daily activity, weekly engagement, cohort retention and survival.

Events are aggregated by day or week before any window function, so window size is bounded by the
valid date range (see `times.is_valid_time`) regardless of how many events a user has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions import times
from ebbwatch.functions.events import fill_missing_category, page_counts
from ebbwatch.functions.numbers import sums
from ebbwatch.operators.cleaning import filter_timestamped_user_events
from ebbwatch.schema import (
    ADVERT,
    CANCELLATION,
    DOWNGRADE,
    PLAY,
    THUMBS_DOWN,
    THUMBS_UP,
)
from ebbwatch.sources.workspace import materialize

_DAILY_PAGES = {
    "n_songs": PLAY,
    "n_cancellations": CANCELLATION,
    "n_downgrades": DOWNGRADE,
}
_WEEKLY_PAGES = {
    "n_songs": PLAY,
    "thumbs_up": THUMBS_UP,
    "thumbs_down": THUMBS_DOWN,
    "n_adverts": ADVERT,
}


def daily_activity(events: DataFrame) -> DataFrame:
    """Compute exact daily counts of sessions, songs, and active, new, paid and churning users."""
    user_days = (
        filter_timestamped_user_events(events)
        .groupBy("user_id", times.event_date().alias("event_date"))
        .agg(
            F.count_distinct("session_id").alias("n_sessions"),
            F.expr("bool_or(level = 'paid') AS paid"),
            F.max("churn").alias("churn"),
            *page_counts(_DAILY_PAGES),
        )
        .withColumn(
            "first_date", F.min("event_date").over(Window.partitionBy("user_id"))
        )
    )
    return user_days.groupBy("event_date").agg(
        F.expr("count(*) AS active_users"),
        F.expr("count_if(event_date = first_date) AS new_users"),
        F.expr("count_if(paid) AS paid_users"),
        F.expr("count_if(n_cancellations > 0) AS cancelling_users"),
        F.expr("count_if(n_downgrades > 0) AS downgrading_users"),
        *sums("n_sessions", "n_songs"),
        F.avg("churn").alias("churn_rate"),
    )


def weekly_user_engagement(events: DataFrame, baseline_weeks: int = 4) -> DataFrame:
    """Compute weekly engagement per user and compare plays with their trailing average.

    Inactive weeks between a user's first and last active week are filled with zeros.
    """
    user_window = Window.partitionBy("user_id").orderBy("week")
    exploded_weeks = (
        filter_timestamped_user_events(events)
        .withColumn("weekday", times.day_of_week())
        .groupBy("user_id", times.epoch_week().alias("week"))
        .agg(
            F.expr("bigint(bit_count(bit_or(shiftleft(1, weekday)))) AS active_days"),
            *page_counts(_WEEKLY_PAGES),
            F.max("churn").alias("churn"),
        )
        .withColumn(
            "silent_weeks", F.lead("week").over(user_window) - F.col("week") - 1
        )
        .selectExpr("*", "explode(sequence(0, ifnull(silent_weeks, 0))) AS later")
    )
    count_cols = ("active_days", *_WEEKLY_PAGES)
    zero_filled = exploded_weeks.selectExpr(
        "user_id",
        "week + later AS week",
        *(f"if(later = 0, {name}, 0) AS {name}" for name in (*count_cols, "churn")),
    )
    baseline = F.avg("n_songs").over(user_window.rowsBetween(-baseline_weeks, -1))
    return zero_filled.withColumn("prior_mean_songs", baseline).select(
        "user_id",
        times.week_start("week").alias("week_start"),
        *count_cols,
        "prior_mean_songs",
        F.try_divide("n_songs", "prior_mean_songs").alias("song_trend"),
        (F.col("churn") == 1).alias("churned"),
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention and cumulative churn for cohorts defined by first active week."""
    user_window = Window.partitionBy("user_id")
    user_weeks = (
        filter_timestamped_user_events(events)
        .groupBy("user_id", times.epoch_week().alias("week"))
        .agg(F.max("churn").alias("churn"))
        .withColumns(
            {
                "cohort": F.min("week").over(user_window),
                "churn_week": F.min(F.when(F.col("churn") == 1, F.col("week"))).over(
                    user_window
                ),
            }
        )
    )
    cohort_activity = materialize(
        user_weeks.groupBy("cohort", "week").agg(
            F.expr("count(*) AS active_users"),
            F.expr("count_if(week = churn_week) AS churning"),
        )
    )
    week_spine = (
        cohort_activity.filter("week = cohort")
        .withColumn("last_week", cohort_activity.agg(F.max("week")).scalar())
        .withColumn("week", F.explode(F.sequence("cohort", "last_week")))
        .selectExpr("cohort", "week", "active_users AS cohort_size")
    )
    running_window = Window.partitionBy("cohort").orderBy("week")
    return (
        week_spine.join(cohort_activity, ["cohort", "week"], "left")
        .fillna(0, ["active_users", "churning"])
        .select(
            times.week_start("cohort").alias("cohort_week"),
            F.expr("week - cohort AS weeks_since"),
            "cohort_size",
            "active_users",
            F.expr("active_users / cohort_size AS retention"),
            F.sum("churning").over(running_window).alias("churned_users"),
        )
    )


def survival_curve(events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve over days of tenure, grouped by initial tier.

    Users who never churn are censored at their last event.
    """
    churn_ts = F.min(F.when(F.col("churn") == 1, F.col("ts")))
    users = (
        filter_timestamped_user_events(events)
        .groupBy("user_id")
        .agg(
            fill_missing_category(F.min_by("level", F.struct("ts", "event_id"))).alias(
                "first_level"
            ),
            (F.coalesce(churn_ts, F.max("ts")) - F.min("ts")).alias("tenure_ms"),
            F.max("churn").alias("churn"),
        )
        .selectExpr("*", f"int(tenure_ms div {times.DAY_MS}) AS tenure_day")
    )
    tenure_counts = users.groupBy("first_level", "tenure_day").agg(
        F.expr("count_if(churn = 1) AS n_churned"),
        F.expr("count_if(churn = 0) AS n_censored"),
    )
    tier_window = Window.partitionBy("first_level")
    at_risk = F.sum(F.expr("n_churned + n_censored")).over(
        tier_window.orderBy(F.desc("tenure_day"))
    )
    survival = F.product(F.expr("1 - n_churned / at_risk")).over(
        tier_window.orderBy("tenure_day")
    )
    return tenure_counts.select(
        "first_level", "tenure_day", at_risk.alias("at_risk"), "n_churned", "n_censored"
    ).withColumn("survival", survival)
