"""Score streaming events with a saved model and maintain each user's churn risk."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ebbwatch.functions.numbers import sums
from ebbwatch.models.scorer import ChurnScorer
from ebbwatch.operators.cleaning import prepare_events, filter_user_events
from ebbwatch.operators.encoding import load_user_features
from ebbwatch.operators.skew import Lookup, join_lookup
from ebbwatch.sources.stored_table import USER_RANGES, StoredTable
from ebbwatch.sources.workspace import materialize
from ebbwatch.streaming import runtime

# Decimal sums are exact, so a user's mean does not depend on micro-batch boundaries.
_EXACT_DECIMAL_TYPE = "decimal(38, 22)"
_RISK_SCHEMA = (
    "user_id int, known_user boolean, n_scored bigint, n_flagged bigint, "
    f"summed_probability {_EXACT_DECIMAL_TYPE}, max_probability double"
)
_SCORING_INPUT = ("event_id", "user_id", "gender", "level", "user_agent", "ts", "churn")


def start(
    feed_df: DataFrame,
    scorer_path: str,
    output_dir: str,
    trigger_interval: str | None = None,
    state_ttl: str | None = None,
) -> StreamingQuery:
    """Start a query that deduplicates events and scores them with the model at `scorer_path`.

    Features and risks are partitioned by user range, so a batch reads only the ranges it needs.
    """
    spark = feed_df.sparkSession
    scorer = ChurnScorer.load(spark, scorer_path)
    table = _table(spark, output_dir)
    table.create(StructType.fromDDL(_RISK_SCHEMA))

    def process_batch(events_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.progress.get("batch_id", -1):
            # Committed before a restart. Consume it anyway to record its ids in the dedup state.
            events_df.write.format("noop").mode("append").save()
            return
        # Materialize the batch: a self-join would miss the cache and rerun the deduplication.
        events_df = materialize(events_df)
        encoder = replace(
            scorer.encoder, users=load_user_features(spark, scorer_path, near=events_df)
        )
        risks_df = _updated_risks(table, replace(scorer, encoder=encoder), events_df)
        table.upsert(risks_df, batch_id=batch_id)

    input_df = filter_user_events(prepare_events(feed_df)).select(*_SCORING_INPUT)
    deduplicated_df = runtime.deduplicate_stream(input_df, ["event_id"], state_ttl)
    writer = deduplicated_df.writeStream.foreachBatch(process_batch)
    return runtime.start(spark, writer, f"{output_dir}/checkpoint", trigger_interval)


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each user's scored and flagged event counts and mean and max churn probability."""
    # Cap the mean at the max, since rounding can push the mean of equal values above it.
    mean_expr = "least(double(summed_probability) / n_scored, max_probability) AS mean_probability"
    columns = (
        "user_id",
        "known_user",
        "n_scored",
        mean_expr,
        "max_probability",
        "n_flagged",
    )
    return _table(spark, output_dir).read().selectExpr(*columns)


def _updated_risks(
    table: StoredTable, scorer: ChurnScorer, events_df: DataFrame
) -> DataFrame:
    """Score a batch and return the updated risk aggregates for its users."""
    # Filter both stored tables to the batch's users first so a small batch doesn't shuffle them.
    active_users = Lookup.compute(events_df.select("user_id").distinct())

    def filter_active_users(df: DataFrame) -> DataFrame:
        return join_lookup(df, active_users, ["user_id"], spread_by="user_id")

    user_features = scorer.encoder.users
    encoder = replace(
        scorer.encoder,
        users=user_features.subset(filter_active_users(user_features.rows)),
    )
    scores_df = ChurnScorer(encoder, scorer.model).score_events(events_df)
    increments_df = scores_df.selectExpr(
        "user_id",
        "known_user",
        "1L AS n_scored",
        "bigint(prediction) AS n_flagged",
        f"CAST(probability AS {_EXACT_DECIMAL_TYPE}) AS summed_probability",
        "probability AS max_probability",
    )
    return (
        increments_df.unionByName(table.read(near=events_df, only=filter_active_users))
        .groupBy("user_id")
        .agg(
            F.bool_or("known_user").alias("known_user"),
            *sums("n_scored", "n_flagged", "summed_probability"),
            F.max("max_probability").alias("max_probability"),
        )
    )


def _table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/risk", ["user_id"], USER_RANGES)
