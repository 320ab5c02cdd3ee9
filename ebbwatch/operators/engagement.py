"""Per-user engagement features and selection of the users eligible for modelling.

All counts come from one pass that aggregates by session and then by user. This limits skew from
shared accounts, which are distributed by session and reach the final stage as a few partial rows.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.events import page_counts
from ebbwatch.functions.numbers import sums
from ebbwatch.operators.cleaning import filter_user_events
from ebbwatch.operators.resampling import ClassBalance
from ebbwatch.operators.skew import Lookup, join_lookup
from ebbwatch.schema import ACTION_PAGES, ACTIONS, USER_FEATURES

# Required actions in the order the attrition report applies them, with song plays last.
REQUIRED_ACTIONS = (
    *(action for action in ACTIONS if action != "num_songs"),
    "num_songs",
)


def session_counts(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Count events, churn events and actions per session, grouping null session IDs per user."""
    return (
        filter_user_events(events)
        .groupBy("user_id", "session_id", *extra_keys)
        .agg(
            F.count("*").alias("n_events"),
            F.sum("churn").alias("n_churn_events"),
            *page_counts(ACTION_PAGES),
        )
    )


def user_counts(sessions: DataFrame) -> DataFrame:
    """Aggregate `session_counts` by user, adding `song_sessions`: the count of sessions with a play."""
    return sessions.groupBy("user_id").agg(
        *sums("n_events", "n_churn_events", *ACTIONS),
        F.count_if(F.col("num_songs") > 0).alias("song_sessions"),
    )


def songs_per_session() -> Column:
    """Return mean plays over sessions with at least one play, or null for users with no plays."""
    return F.try_divide("num_songs", "song_sessions").alias("songs_persession")


def engagement_features(
    events: DataFrame, balance: ClassBalance, plays_only: bool = False
) -> DataFrame:
    """Compute the nine engagement features for each user.

    `num_songs` is the event model's volume feature: it counts all of the user's oversampled rows,
    on any page. This leaks the churn label; with `plays_only` it counts only song plays.
    """
    users = user_counts(session_counts(events)).select("*", songs_per_session())
    if not plays_only:
        replicas = F.col("n_churn_events") * (balance.ratio - 1)
        users = users.withColumn("num_songs", F.col("n_events") + replicas)
    return users.select("user_id", *USER_FEATURES)


def is_fully_engaged() -> Column:
    """Return a predicate on user features that is true if all eight feature pages were visited."""
    return F.expr(" AND ".join(f"{feature} > 0" for feature in USER_FEATURES))


def select_fully_engaged_users(events: DataFrame) -> DataFrame:
    """Return the users eligible for the event model, with their event and churn event counts."""
    users = user_counts(session_counts(events)).select("*", songs_per_session())
    return users.filter(is_fully_engaged()).select(
        "user_id", "n_events", "n_churn_events"
    )


def cohort_attrition(events: DataFrame) -> DataFrame:
    """Count the users, churners and events remaining after each cumulative required-page filter."""
    users = (
        filter_user_events(events)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n"),
            F.max("churn").alias("churn"),
            *page_counts(ACTION_PAGES),
        )
    )
    pages = ["any", *(ACTION_PAGES[action] for action in REQUIRED_ACTIONS)]
    first_missing = " ".join(
        f"WHEN {action} = 0 THEN {step}" for step, action in enumerate(REQUIRED_ACTIONS)
    )
    last_step = f"CASE {first_missing} ELSE {len(REQUIRED_ACTIONS)} END AS last_step"
    steps = (
        f"""struct({step} AS step, '{page}' AS required_page,
                   count_if(last_step >= {step}) AS n_users,
                   count_if(last_step >= {step} AND churn = 1) AS n_churners,
                   ifnull(sum(n) FILTER (WHERE last_step >= {step}), 0) AS n_events,
                   count_if(last_step = {step - 1}) AS users_lost)"""
        for step, page in enumerate(pages)
    )
    return (
        users.selectExpr("n", "churn", last_step)
        .selectExpr(f"array({', '.join(steps)}) AS steps")
        .selectExpr("inline(steps)")
    )


def filter_to_engaged_users(events: DataFrame, users: Lookup) -> DataFrame:
    """Return the events of fully engaged users.

    Only the keys are joined, as they can be broadcast at sizes where the full features cannot.
    """
    keys = Lookup.measure(users.rows.filter(is_fully_engaged()).select("user_id"))
    return join_lookup(events, replace(keys, demand=users.demand), ["user_id"])


def attach_user_features(
    events: DataFrame, users: Lookup, engaged_only: bool = True
) -> DataFrame:
    """Add `engagement_features` to each user's events in a single join.

    By default only fully engaged users are kept. Otherwise every event with a `user_id` is kept,
    missing features are filled with 0, and `known_user` flags whether the user is in `users`.
    """
    if engaged_only:
        return join_lookup(
            events, users.subset(users.rows.filter(is_fully_engaged())), ["user_id"]
        )
    joined = join_lookup(filter_user_events(events), users, ["user_id"], "left")
    flagged = joined.withColumn("known_user", F.col("num_songs").isNotNull())
    return flagged.fillna(0, list(USER_FEATURES))
