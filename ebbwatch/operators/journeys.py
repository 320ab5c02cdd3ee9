"""Event sequence analysis: sessions, tier changes and activity preceding churn."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions import times
from ebbwatch.functions.events import page_counts
from ebbwatch.functions.numbers import sums, total
from ebbwatch.operators.cleaning import (
    filter_by_pages,
    filter_timestamped_user_events,
    filter_user_events,
)
from ebbwatch.operators.ordering import add_row_numbers, add_running_totals
from ebbwatch.operators.skew import Lookup, join_lookup
from ebbwatch.schema import ADVERT, CANCELLATION, DOWNGRADE, ERROR, PLAY
from ebbwatch.sources.tables import create_small_df
from ebbwatch.sources.workspace import materialize

# Funnel name -> (entry page, completion page).
CHURN_FUNNELS = {
    "cancel": ("Cancel", CANCELLATION),
    "downgrade": ("Downgrade", DOWNGRADE),
}


def session_summary(events: DataFrame) -> DataFrame:
    """Return event counts, listening time, time range, last page and churn flag per session."""
    has_valid_ts = times.is_valid_time()
    length = F.col("length")
    # Spark orders NaN above infinity, so the upper bound excludes both.
    is_valid_play = (F.col("page") == PLAY) & (length > 0) & (length < float("inf"))
    return (
        filter_user_events(events.filter("session_id IS NOT NULL"))
        .groupBy("user_id", "session_id")
        .agg(
            F.count("*").alias("n_events"),
            *page_counts({"n_songs": PLAY, "n_adverts": ADVERT, "n_errors": ERROR}),
            total(F.when(is_valid_play, length)).alias("listen_seconds"),
            (F.max("churn") == 1).alias("churned"),
            F.min(F.when(has_valid_ts, F.col("ts"))).alias("start_ts"),
            F.max(F.when(has_valid_ts, F.col("ts"))).alias("end_ts"),
            F.max_by("page", F.when(has_valid_ts, F.struct("ts", "event_id"))).alias(
                "last_page"
            ),
        )
    )


def tier_spells(events: DataFrame) -> DataFrame:
    """Return each user's contiguous free and paid periods. The last period has a null `end_ts`."""
    tier_events = filter_timestamped_user_events(
        events.filter(F.col("level").isin("free", "paid"))
    ).selectExpr(
        "user_id",
        "ts",
        "event_id",
        "int(level = 'paid') AS paid",
        "int(level = 'free') AS free",
        f"page = '{PLAY}' AS is_song",
    )
    # Gaps and islands: the other tier's running count is constant within a period and identifies it.
    periods = materialize(
        add_running_totals(
            tier_events, ["user_id"], ["ts", "event_id"], ["paid", "free"]
        )
        .groupBy(
            "user_id",
            "paid",
            F.expr("if(paid = 1, free_running, paid_running) AS island"),
        )
        .agg(
            F.expr("min(paid_running + free_running) AS first_row"),
            F.min("ts").alias("start_ts"),
            F.count("*").alias("n_events"),
            F.count_if("is_song").alias("n_songs"),
        )
    )
    numbered = add_row_numbers(periods, ["user_id"], ["first_row"], "spell_number")
    end_times = numbered.selectExpr(
        "user_id", "spell_number - 1 AS spell_number", "start_ts AS end_ts"
    )
    return numbered.join(end_times, ["user_id", "spell_number"], "left").selectExpr(
        "user_id",
        "spell_number",
        "if(paid = 1, 'paid', 'free') AS level",
        "start_ts",
        "end_ts",
        "n_events",
        "n_songs",
    )


def churn_funnel(
    events: DataFrame, funnels: Mapping[str, tuple[str, str]] = CHURN_FUNNELS
) -> DataFrame:
    """Compute each funnel's in-session completion rate and mean time to completion.

    A session counts as direct if it has a completion event but none at or after an entry event.
    """
    spark = events.sparkSession
    steps = [
        (name, page, page == entry_page)
        for name, (entry_page, completion_page) in funnels.items()
        for page in (entry_page, completion_page)
    ]
    steps_df = create_small_df(
        spark, steps, "funnel string, page string, opens boolean"
    )
    funnel_events = (
        filter_timestamped_user_events(
            filter_by_pages(events, *(page for _, page, _ in steps))
        )
        .filter("session_id IS NOT NULL")
        .join(F.broadcast(steps_df), "page")
    )
    session_keys = ["funnel", "user_id", "session_id"]
    entry_times = (
        funnel_events.filter("opens")
        .groupBy(*session_keys)
        .agg(F.min("ts").alias("opened_ts"))
    )
    sessions = (
        join_lookup(funnel_events, Lookup.compute(entry_times), session_keys, "left")
        .groupBy(*session_keys)
        .agg(
            F.expr("bool_or(opens) AS opened"),
            F.expr("bool_or(NOT opens) AS closed"),
            F.expr(
                "min(ts - opened_ts) FILTER (WHERE NOT opens AND ts >= opened_ts) AS wait_ms"
            ),
        )
    )
    # Add a placeholder row per funnel so that funnels without sessions are still reported.
    placeholders = create_small_df(
        spark, [(name,) for name in funnels], "funnel string"
    )
    return (
        sessions.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("funnel")
        .agg(
            F.expr("count_if(opened) AS sessions_opened"),
            F.expr("count(wait_ms) AS sessions_completed"),
            F.expr("count(DISTINCT user_id) FILTER (WHERE opened) AS users_opened"),
            F.expr(
                "count(DISTINCT user_id) FILTER (WHERE wait_ms >= 0) AS users_completed"
            ),
            F.expr("count_if(closed AND wait_ms IS NULL) AS sessions_direct"),
            F.expr("try_divide(count(wait_ms), count_if(opened)) AS completion_rate"),
            F.expr("avg(wait_ms) / 1000 AS mean_seconds"),
        )
    )


def pages_before_churn(events: DataFrame, window_ms: int = times.DAY_MS) -> DataFrame:
    """Compute each page's lift in the `window_ms` before a churn event by the same user.

    Timestamps are bucketed by `window_ms`. An event is near churn if it precedes the last churn
    in its bucket, or the first churn in the next bucket is within the window. This needs one
    lookup per event and avoids a range join between events and churn events.
    """
    bucketed = events.selectExpr("*", f"ts div {window_ms} AS slot")
    churn_times = (
        filter_timestamped_user_events(bucketed.filter("churn = 1"))
        .selectExpr("user_id", "ts", "slot", "explode(array(0, 1)) AS ahead")
        .groupBy("user_id", F.expr("slot - ahead AS slot"))
        .agg(
            F.expr("max(ts) FILTER (WHERE ahead = 0) AS last_in_slot"),
            F.expr("min(ts) FILTER (WHERE ahead = 1) AS first_in_next"),
        )
    )
    non_churn_events = filter_timestamped_user_events(
        bucketed.filter("churn = 0 AND page IS NOT NULL")
    )
    is_near_churn = f"last_in_slot > ts OR first_in_next <= ts + {window_ms}"
    page_stats = materialize(
        join_lookup(
            non_churn_events, Lookup.compute(churn_times), ["user_id", "slot"], "left"
        )
        .groupBy("page", F.expr(f"if({is_near_churn}, user_id, NULL) AS near_user"))
        .agg(F.count("*").alias("n_events"))
        .groupBy("page")
        .agg(
            *sums("n_events"),
            F.expr("sum(if(near_user IS NULL, 0, n_events)) AS n_near"),
            F.count("near_user").alias("users_near"),
        )
    )
    baseline_rate = page_stats.selectExpr("sum(n_near) / sum(n_events)").scalar()
    return page_stats.withColumn(
        "lift", F.try_divide(F.expr("n_near / n_events"), baseline_rate)
    )


def add_lookback_counts(
    anchors: DataFrame, events: DataFrame, pages: Mapping[str, str], window_ms: int
) -> DataFrame:
    """Add counts of the user's events in the `window_ms` before each anchor row.

    `pages` maps output columns to the pages they count. Each event increments a running sum just
    after its timestamp and decrements it one window later. The sum is partitioned into buckets of
    `window_ms` and deltas are aggregated per millisecond, so a window partition has at most
    `window_ms` rows for a user and anchors are never joined to individual events.
    """
    next_bucket_start = f"(ts div {window_ms} + 1) * {window_ms}"
    deltas = events.selectExpr(
        "user_id",
        "page",
        f"""inline(array(
            struct(ts div {window_ms} AS slot, ts + 1 AS at, 1 AS step),
            struct(ts div {window_ms} + 1 AS slot, {next_bucket_start} AS at, 1 AS step),
            struct(ts div {window_ms} + 1 AS slot, ts + {window_ms} + 1 AS at, -1 AS step)))""",
    )
    anchor_times = anchors.selectExpr(
        "user_id", f"ts div {window_ms} AS slot", "ts AS at", "true AS probe"
    )
    timeline = (
        deltas.unionByName(anchor_times, allowMissingColumns=True)
        .groupBy("user_id", "slot", "at")
        .agg(
            F.bool_or("probe").alias("probe"),
            *(
                total(F.when(F.col("page") == page, F.col("step"))).alias(name)
                for name, page in pages.items()
            ),
        )
    )
    running_window = Window.partitionBy("user_id", "slot").orderBy("at")
    counts = (
        timeline.withColumns({name: F.sum(name).over(running_window) for name in pages})
        .filter("probe")
        .select("user_id", F.col("at").alias("ts"), *pages)
    )
    return anchors.join(counts, ["user_id", "ts"]).select(*anchors.columns, *pages)
