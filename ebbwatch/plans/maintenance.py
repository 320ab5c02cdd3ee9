"""Incremental updates to stored tables from a feed of new and corrected events."""

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import sums, integer_divide
from ebbwatch.operators.cleaning import deduplicate_events, prepare_events
from ebbwatch.operators.engagement import session_counts, songs_per_session, user_counts
from ebbwatch.operators.pruning import build_range_filter
from ebbwatch.operators.skew import Lookup
from ebbwatch.schema import ACTIONS, EVENT_COLUMNS
from ebbwatch.sources.stored_table import USER_RANGES, RangePartitioning, StoredTable
from ebbwatch.sources.tables import create_small_df
from ebbwatch.sources.workspace import materialize, spill

EVENTS_PER_RANGE = 10_000_000

# Percentiles that summarize each task's id distribution, from minimum to maximum.
_ID_PERCENTILES = [step / 20 for step in range(21)]
_COUNTS = ("n_events", "n_churn_events", *ACTIONS)
_USER_COUNTS = (*_COUNTS, "song_sessions")
# A struct makes the join key null-safe, so rows with a null session_id still match.
_SESSION = "struct(user_id, session_id) AS session"


def store_log(
    log: DataFrame, table_path: str, events_per_range: int = EVENTS_PER_RANGE
) -> StoredTable:
    """Return the stored log table, creating it from `log` if it does not exist.

    The table is range-partitioned by `event_id`, with about `events_per_range` events per range.
    """
    spark = log.sparkSession
    table = StoredTable(spark, table_path)
    if table.exists:
        return table
    id_stats = _estimate_id_distribution(log, events_per_range)
    range_width = min(int(id_stats.ids_per_event) * events_per_range, 1 << 62)
    # Ranges consist of whole blocks, so a task writes at most one file per block. For sparse ids,
    # the number of ranges between the task's minimum and maximum id is a tighter bound.
    max_files = min(
        id_stats.n_blocks, id_stats.span / range_width + 2 * id_stats.n_tasks
    )
    table = StoredTable(
        spark, table_path, ["event_id"], RangePartitioning("event_id", range_width)
    )
    null_received_at = "CAST(NULL AS timestamp_ntz) AS received_at"
    df = log.selectExpr("event_id", *EVENT_COLUMNS, null_received_at, "'log' AS origin")
    table.load(df, id_stats.n_tasks, max_files)
    return table


def _estimate_id_distribution(log: DataFrame, block_size: int) -> Row:
    """Estimate the density of ids and their distribution across `n_tasks` tasks in a single pass.

    `ids_per_event` is based on the interquartile range. `n_blocks` sums each task's count of
    distinct blocks of `block_size` ids, and `span` sums each task's id range (max - min).
    """
    task_stats = log.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"),
        F.approx_count_distinct(integer_divide("event_id", block_size)).alias(
            "n_blocks"
        ),
        F.percentile_approx("event_id", _ID_PERCENTILES, accuracy=100).alias("ids"),
    )
    summary = task_stats.selectExpr("*", "posexplode(ids) AS (place, id)").selectExpr(
        "percentile(id, array(0.25, 0.75), n) AS quartiles",
        "count_if(place = 0) AS n_tasks",
        "sum(n) FILTER (WHERE place = 0) AS n_events",
        "sum(n_blocks) FILTER (WHERE place = 0) AS n_blocks",
        "sum(double(array_max(ids)) - id) FILTER (WHERE place = 0) AS span",
    )
    ids_per_event = (
        "greatest(2 * (quartiles[1] - quartiles[0]) / n_events, 1) AS ids_per_event"
    )
    return (
        summary.selectExpr(ids_per_event, "n_tasks", "n_blocks", "span")
        .fillna(0)
        .first()
    )


def merge_feed(table: StoredTable, feed: DataFrame) -> None:
    """Upsert a feed into the stored log by `event_id`. The merge is idempotent.

    `origin` records whether an event `replaced` one from the original log or was `added`. Only
    the affected id ranges are read and rewritten (copy-on-write), so reads remain a plain scan.
    Ids are joined separately, so stored rows are shuffled only if too many match to broadcast.
    """
    updates = deduplicate_events(feed).select("event_id", *EVENT_COLUMNS, "received_at")

    def apply_updates(stored: DataFrame) -> DataFrame:
        ids = stored.selectExpr("event_id", "origin != 'added' AS is_original")
        lookup = Lookup.compute(
            ids.join(feed.select("event_id").distinct(), "event_id")
        )
        matched_ids = F.broadcast(lookup.rows) if lookup.is_small else lookup.rows
        origin = "if(is_original, 'replaced', 'added') AS origin"
        upserts = updates.join(matched_ids, "event_id", "left").selectExpr(
            *updates.columns, origin
        )
        unchanged = stored.join(matched_ids, "event_id", "left_anti")
        if lookup.is_small:
            return unchanged.unionByName(table.gather(upserts))
        return table.gather(unchanged.unionByName(upserts))

    table.rewrite(feed, apply_updates)


class UserFeatureStore:
    """Per-user features, initialized from the log and updated incrementally one day at a time.

    New events are first written to a journal, along with the log rows they replace. Each day of a
    refresh is one numbered journal *step*. A table of plays per session detects when a session's
    play count changes to or from zero, which cannot be derived from per-user totals. Each table
    checkpoints its number of applied steps, so an interrupted refresh resumes where it stopped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.users = StoredTable(spark, f"{path}/users", ["user_id"], USER_RANGES)
        self.sessions = StoredTable(spark, f"{path}/sessions", ["session"], USER_RANGES)
        self.journal = StoredTable(
            spark, f"{path}/journal", ranges=RangePartitioning("step", 1)
        )

    @property
    def applied_days(self) -> list[date]:
        """The `received_at` dates of the events applied to the user table."""
        return sorted(set(self._step_days[: _n_steps(self.users)]))

    def read(self) -> DataFrame:
        """Return the current features for every user with at least one event."""
        churned = F.expr("int(n_churn_events > 0) AS churned")
        users = self.users.read().filter("n_events > 0")
        return users.select(
            "user_id", "n_events", *ACTIONS, songs_per_session(), churned
        )

    def refresh(
        self, log: DataFrame, feed: DataFrame, through: date | None = None
    ) -> list[date]:
        """Apply pending feed events, one commit per `received_at` date, and return those dates.

        `log` is the history before any feed and must be the same on every call. Events are
        deduplicated across calls, so it is safe to refresh a partially received day. `through` is
        an optional inclusive cutoff date.
        """
        self._initialize(log)
        feed = feed.withColumn("day", F.col("received_at").cast("date"))
        self._book(
            log, feed if through is None else feed.filter(F.col("day") <= through)
        )
        pending_days = self._step_days[_n_steps(self.users) :]
        if _n_steps(self.sessions) < len(self._step_days):
            self._apply_open_steps()
        return pending_days

    @property
    def _step_days(self) -> list[date]:
        return [
            date.fromisoformat(day) for day in self.journal.progress.get("days", [])
        ]

    def _steps(self, days: list[date]) -> DataFrame:
        return create_small_df(
            self.journal.spark, enumerate(days), "step int, day date"
        )

    def _initialize(self, log: DataFrame) -> None:
        if not self.users.exists:
            sessions = spill(session_counts(prepare_events(log)), "sessions")
            self.sessions.replace(sessions.selectExpr(_SESSION, "user_id", "num_songs"))
            self.users.replace(user_counts(sessions))

    def _book(self, log: DataFrame, feed: DataFrame) -> None:
        """Append new events to the journal with `sign` 1, and the log rows they replace with -1."""
        journal_days = self._step_days
        if journal_days:
            # Duplicates of an event share the same day, so prune the journal to the feed's days.
            matching_steps = self._steps(journal_days).join(
                feed.select("day").distinct(), "day"
            )
            seen_ids = self.journal.read(near=matching_steps).select("event_id")
            feed = feed.join(seen_ids, "event_id", "left_anti")
        columns = ["event_id", "day", "user_id", "session_id", "page", "churn"]
        updates = spill(
            prepare_events(feed, keep=["day"]).select(*columns).distinct(), "arrivals"
        )
        days = journal_days + sorted(
            day for (day,) in updates.select("day").distinct().collect()
        )
        if days == journal_days:
            return
        pruned_log = log.filter(build_range_filter(updates, "event_id"))
        replaced = prepare_events(pruned_log).join(
            updates.select("event_id", "day"), "event_id"
        )
        entries = updates.selectExpr("*", "1 AS sign").union(
            replaced.selectExpr(*columns, "-1")
        )
        new_steps = self._steps(days).filter(F.col("step") >= len(journal_days))
        self.journal.append(
            entries.join(new_steps, "day"), days=[day.isoformat() for day in days]
        )

    def _apply_open_steps(self) -> None:
        """Upsert each pending step into the user table, then update sessions in a single commit."""
        n_steps = len(self._step_days)
        changes = materialize(self._session_changes())
        totals = self._user_totals(
            changes.filter(F.col("step") >= _n_steps(self.users))
        )
        for step in range(_n_steps(self.users), n_steps):
            self.users.upsert(
                totals.filter(F.col("step") == step).drop("step"), n_steps=step + 1
            )
        latest_plays = F.max_by("plays", "step").alias("num_songs")
        session_plays = changes.groupBy("session", "user_id").agg(latest_plays)
        self.sessions.upsert(session_plays, n_steps=n_steps)

    def _session_changes(self) -> DataFrame:
        """Return per-session deltas and cumulative `plays` for the session table's pending steps.

        Here and in `_user_totals`, a null `step` marks the stored state, so a window partition
        holds at most one row per pending step plus the stored row.
        """
        pending_steps = self._steps(self._step_days).filter(
            F.col("step") >= _n_steps(self.sessions)
        )
        changes = session_counts(
            self.journal.read(near=pending_steps), "step", "sign"
        ).selectExpr(
            _SESSION,
            "user_id",
            "step",
            *(f"sign * {name} AS {name}" for name in _COUNTS),
        )
        stored = _read_matching_rows(self.sessions, changes, "session")
        plays = F.sum("num_songs").over(
            Window.partitionBy("session", "user_id").orderBy("step")
        )
        return (
            changes.unionByName(stored, allowMissingColumns=True)
            .groupBy("session", "user_id", "step")
            .agg(*sums(*_COUNTS))
            .withColumn("plays", plays)
            .filter("step IS NOT NULL")
            .selectExpr(
                "*", "int(plays > 0) - int(plays - num_songs > 0) AS song_sessions"
            )
        )

    def _user_totals(self, session_changes: DataFrame) -> DataFrame:
        """Return each affected user's running totals after each step."""
        changes = session_changes.groupBy("user_id", "step").agg(*sums(*_USER_COUNTS))
        stored = _read_matching_rows(self.users, changes, "user_id")
        user_window = Window.partitionBy("user_id").orderBy("step")
        totals = changes.unionByName(stored, allowMissingColumns=True).withColumns(
            {name: F.sum(name).over(user_window) for name in _USER_COUNTS}
        )
        return spill(
            totals.filter("step IS NOT NULL"), "user-steps", partition_by=["step"]
        )


def _read_matching_rows(
    table: StoredTable, changes: DataFrame, join_key: str
) -> DataFrame:
    return table.read(
        near=changes, only=lambda df: df.join(changes, join_key, "left_semi")
    )


def _n_steps(table: StoredTable) -> int:
    return table.progress.get("n_steps", 0)
