"""Exploratory data analysis of an event log."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.places import extract_state_field
from ebbwatch.functions.times import day_of_week, digit_count, hour_of_day
from ebbwatch.operators import profiling
from ebbwatch.operators.cleaning import prepare_events
from ebbwatch.operators.profiling import describe_schema, preview, value_counts
from ebbwatch.operators.quality import add_quality_status
from ebbwatch.operators.resampling import ClassBalance
from ebbwatch.plans.ingest import Delivery, store_delivery
from ebbwatch.plans.report import JobResult, collect_report
from ebbwatch.sources.workspace import materialize


def explore_log(log: DataFrame, n_examples: int = 5) -> JobResult:
    """Profile the log and report its schema, first row, and sample user agents and timestamps."""
    examples = materialize(preview(log, n_examples))
    report = collect_report(
        schema=describe_schema(log),
        first_row=preview(examples, 1),
        user_agents=examples.select("user_agent"),
        times=examples.select("ts", digit_count().alias("ts_digits")),
    )
    return JobResult(profiling.activity_profile(log), report)


def explore_delivery(spark: SparkSession, source: str, table_path: str) -> JobResult:
    """Ingest the JSON log at `source` for downstream jobs, then validate and profile the table.

    Returns a count `n` per `section` and `value`, covering line types, event quality statuses, the
    activity profile, plays by hour and weekday, and oversampled events by class, location and
    device. The report describes the raw input.
    """
    delivery = Delivery.parse(spark, source, with_layouts=True)
    log = store_delivery(delivery, table_path)
    categories, hours, locations, user_agents = _aggregate_events(log)
    balance = ClassBalance.measure(categories, "weight")

    quality_counts = (
        add_quality_status(log).groupBy("verdict").agg(F.count("*").alias("n"))
    )
    per_hour = profiling.songs_per_hour(hours, "weight")
    per_weekday = profiling.songs_per_weekday(hours, "weight")
    location_counts = locations.withColumn("n", balance.weight() * F.col("weight"))
    location_columns = {"location": F.col("location"), "state": extract_state_field()}
    sections = [
        value_counts(delivery.line_counts(), {"lines": F.col("kind")}),
        value_counts(quality_counts, {"verdict": F.col("verdict")}),
        profiling.activity_profile(
            categories.withColumnRenamed("gender_raw", "gender"), "weight"
        ),
        value_counts(per_hour, {"songs_per_hour": F.col("hour")}),
        value_counts(per_weekday, {"songs_per_weekday": F.col("day_of_week")}),
        value_counts(
            location_counts, {"churn_oversampled": F.col("churn"), **location_columns}
        ),
        profiling.device_distribution(user_agents, balance, "weight"),
    ]
    counts = reduce(
        DataFrame.union, (df.select("section", "value", "n") for df in sections)
    )
    return JobResult(counts, collect_report(**delivery.report_sections()))


def _aggregate_events(log: DataFrame) -> list[DataFrame]:
    """Count events separately by categorical columns, hour of the week, location and user agent.

    Each group keeps its minimum `ts` to represent all timestamps in the same hour of the week.
    """
    derived = {
        "gender_raw": F.col("gender"),
        "day_of_week": day_of_week(),
        "hour": hour_of_day(),
    }
    events = prepare_events(log.withColumns(derived), keep=list(derived))
    grouping_sets = [
        ["churn", "auth", "gender_raw", "level", "page", "status"],
        ["page", "day_of_week", "hour"],
        ["churn", "location"],
        ["churn", "user_agent"],
    ]
    return profiling.aggregate_grouping_sets(
        events, grouping_sets, F.min("ts").alias("ts")
    )
