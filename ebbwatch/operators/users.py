"""User-level churn labels and features, computed up to the first churn or as weekly snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions import times
from ebbwatch.functions.devices import device_columns
from ebbwatch.functions.events import page_counts
from ebbwatch.functions.numbers import sums
from ebbwatch.operators.cleaning import add_region, filter_timestamped_user_events
from ebbwatch.operators.engagement import songs_per_session
from ebbwatch.operators.skew import Lookup, join_lookup
from ebbwatch.schema import ACTION_PAGES, ACTIONS, CANCELLATION, DOWNGRADE
from ebbwatch.sources.workspace import spill

USER_CATEGORIES = ("gender", "level", "os", "browser", "region")

# Feature lookback window and label horizon for weekly snapshots.
LOOKBACK_WEEKS = 4
HORIZON_DAYS = 14

_DESCRIPTION = ("gender", "level", "user_agent", "location")
# Numeric sort key for (ts, event_id), with null ids first. Taking the max of a number lets Spark
# use hash aggregation, whereas the max of a struct would sort all rows in each task.
_RECENCY = f"CAST(ts AS decimal(13)) * {10**20} + ifnull(event_id, {-(10**19)})"


def churn_labels(events: DataFrame) -> DataFrame:
    """Return each user's churn label, first churn time and page, and tenure in days.

    A cancellation takes precedence over a downgrade with the same timestamp. Tenure ends at the
    first churn, or at the last event for retained users.
    """
    users = (
        filter_timestamped_user_events(events)
        .groupBy("user_id")
        .agg(
            F.max("churn").alias("churned"),
            *page_counts({"n_cancellations": CANCELLATION, "n_downgrades": DOWNGRADE}),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min(F.when(F.col("churn") == 1, F.col("ts"))).alias("first_churn_ts"),
            F.min(F.when(F.col("page") == CANCELLATION, F.col("ts"))).alias(
                "first_cancel_ts"
            ),
        )
    )
    page = F.when(
        F.col("first_cancel_ts") == F.col("first_churn_ts"), CANCELLATION
    ).when(F.col("churned") == 1, DOWNGRADE)
    tenure = (
        F.coalesce("first_churn_ts", "last_ts") - F.col("first_ts")
    ) / times.DAY_MS
    labelled = users.withColumns({"first_churn_page": page, "tenure_days": tenure})
    return labelled.drop("first_cancel_ts")


def events_before_churn(events: DataFrame) -> DataFrame:
    """Return events strictly before each user's first churn, with the user's churn `label`."""
    churn_events = filter_timestamped_user_events(events.filter("churn = 1"))
    first_churn = churn_events.groupBy("user_id").agg(F.min("ts").alias("churn_ts"))
    return (
        join_lookup(
            filter_timestamped_user_events(events),
            Lookup.compute(first_churn),
            ["user_id"],
            "left",
        )
        .filter("churn_ts IS NULL OR ts < churn_ts")
        .withColumn("label", F.col("churn_ts").isNotNull().cast("int"))
        .drop("churn_ts")
    )


def features_before_churn(events: DataFrame) -> DataFrame:
    """Build one labelled feature row per user, without target leakage.

    Counts include only events before the first churn. Categorical features come from the latest
    of those events.
    """
    session_days = spill(
        _session_days(events_before_churn(events), "label"), "session-days"
    )
    return _user_features(session_days, "label").drop("last_day")


def weekly_snapshots(events: DataFrame) -> DataFrame:
    """Build a snapshot for each Monday (`as_of`) of recently active users who have not churned.

    Features cover the preceding four weeks. `tenure_days` and `idle_days` are the days since the
    user's first and latest event. `label` indicates churn in the two weeks starting at `as_of`,
    and is null until the log covers that whole horizon.
    """
    session_days = spill(
        _session_days(filter_timestamped_user_events(events), "churn"), "session-days"
    )
    user_lifecycles = session_days.groupBy("user_id").agg(
        F.min("day").alias("first_day"),
        F.expr("min(day) FILTER (WHERE churn = 1) AS churn_day"),
    )
    exploded = session_days.selectExpr(
        "*", f"explode(sequence(1, {LOOKBACK_WEEKS})) AS ahead"
    )
    snapshot_date = times.week_start(times.epoch_week() + F.col("ahead"))
    features = _user_features(exploded.withColumn("as_of", snapshot_date), "as_of")

    as_of_day = F.unix_date("as_of")
    log_end_day = session_days.agg(F.max("day") + 1).scalar()
    will_churn = F.coalesce(F.col("churn_day") < as_of_day + HORIZON_DAYS, F.lit(False))
    return (
        features.join(user_lifecycles, "user_id")
        .filter(
            (as_of_day <= log_end_day)
            & (F.coalesce("churn_day", as_of_day) >= as_of_day)
        )
        .select(
            "as_of",
            "user_id",
            F.when(
                as_of_day + HORIZON_DAYS <= log_end_day, will_churn.cast("int")
            ).alias("label"),
            *features.drop("as_of", "user_id", "last_day").columns,
            (as_of_day - F.col("first_day")).alias("tenure_days"),
            (as_of_day - F.col("last_day")).alias("idle_days"),
        )
    )


def _session_days(events: DataFrame, extra_key: str) -> DataFrame:
    """Aggregate action counts and recency by session, `day`, `extra_key` and user attributes."""
    keys = (
        "user_id",
        extra_key,
        "session_id",
        times.epoch_day().alias("day"),
        *_DESCRIPTION,
    )
    return events.groupBy(*keys).agg(
        F.max("ts").alias("ts"),
        F.expr(f"max({_RECENCY}) AS recency"),
        *page_counts(ACTION_PAGES),
    )


def _user_features(session_days: DataFrame, extra_key: str) -> DataFrame:
    """Roll up materialized `_session_days` to features and `last_day` per user and `extra_key`."""
    keys = ["user_id", extra_key]
    # Wrap the id in a struct so that count_distinct counts a null session as one session.
    song_session = F.when(F.col("num_songs") > 0, F.struct("session_id"))
    distinct_counts = session_days.groupBy(*keys).agg(
        F.count_distinct("day").alias("active_days"),
        F.count_distinct(song_session).alias("song_sessions"),
    )
    users = (
        session_days.groupBy(*keys, *_DESCRIPTION)
        .agg(
            F.max("recency").alias("recency"), F.max("ts").alias("ts"), *sums(*ACTIONS)
        )
        .groupBy(*keys)
        .agg(
            F.max(F.struct("recency", "ts", *_DESCRIPTION)).alias("latest"),
            *sums(*ACTIONS),
        )
        .join(distinct_counts, keys)
    )
    return add_region(
        users.select("*", "latest.*").withColumns(device_columns())
    ).select(
        "user_id",
        extra_key,
        *USER_CATEGORIES,
        "active_days",
        *ACTIONS,
        F.coalesce(songs_per_session(), F.lit(0.0)).alias("songs_persession"),
        times.epoch_day().alias("last_day"),
    )
