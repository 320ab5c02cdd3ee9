"""Event log profiling: schema, previews and distributions. Distributions count events, not users."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions import devices, places, times
from ebbwatch.functions.events import (
    fill_missing_gender,
    is_churn,
    fill_missing_category,
)
from ebbwatch.functions.numbers import ratio_or_zero, sums, total
from ebbwatch.operators.cleaning import filter_by_pages
from ebbwatch.operators.ordering import add_row_numbers
from ebbwatch.operators.resampling import ClassBalance
from ebbwatch.schema import ERROR, PLAY
from ebbwatch.sources.tables import create_small_df
from ebbwatch.sources.workspace import materialize


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the `position`, `name` and `data_type` of each column."""
    columns = [
        (position, *column) for position, column in enumerate(df.dtypes, start=1)
    ]
    return create_small_df(
        df.sparkSession, columns, "position int, name string, data_type string"
    )


def preview(df: DataFrame, k: int, key: str = "event_id") -> DataFrame:
    """Return the `k` rows with the smallest keys as a deterministic preview."""
    # Collect the keys first to avoid scanning every column of the whole table.
    smallest_keys = [row[key] for row in df.select(key).orderBy(key).take(k)]
    return df.filter(F.col(key).isin(smallest_keys)).orderBy(key).limit(k)


def stack_values(
    df: DataFrame,
    dimensions: Mapping[str, Column],
    id_cols: Sequence[str],
    dimension_col: str = "section",
) -> DataFrame:
    """Unpivot `dimensions` into (`dimension_col`, `value`) rows to count them in one pass."""
    string_cols = (
        value.cast("string").alias(name) for name, value in dimensions.items()
    )
    return df.select(*id_cols, *string_cols).unpivot(
        list(id_cols), list(dimensions), dimension_col, "value"
    )


def value_counts(
    counts: DataFrame, dimensions: Mapping[str, Column], dimension_col: str = "section"
) -> DataFrame:
    """Sum `n` by dimension and value, treating null as a separate value."""
    return (
        stack_values(counts, dimensions, ["n"], dimension_col)
        .groupBy(dimension_col, "value")
        .agg(*sums("n"))
    )


def aggregate_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], *aggregates: Column
) -> list[DataFrame]:
    """Aggregate in one pass and return a DataFrame per grouping set, with row counts in `weight`."""
    columns = list(dict.fromkeys(chain(*grouping_sets)))
    aggregated = materialize(
        df.groupingSets(grouping_sets, *columns).agg(
            F.grouping_id().alias("_grouping"),
            F.count("*").alias("weight"),
            *aggregates,
        )
    )

    def select_grouping_set(grouping_set: Sequence[str]) -> DataFrame:
        excluded_cols = [name for name in columns if name not in grouping_set]
        # The grouping ID is a bitmask of excluded columns, with the last column as the lowest bit.
        grouping_id = sum(2 ** columns[::-1].index(name) for name in excluded_cols)
        return aggregated.filter(F.col("_grouping") == grouping_id).drop(
            "_grouping", *excluded_cols
        )

    return [select_grouping_set(grouping_set) for grouping_set in grouping_sets]


def most_frequent_first() -> list[Column]:
    """Return the sort order for a distribution: `n` descending, then `value` with nulls last."""
    return [F.desc("n"), F.asc_nulls_last("value")]


def activity_profile(event_log: DataFrame, weight_expr: str = "1") -> DataFrame:
    """Compute event counts and shares by churn flag, auth state, gender, tier, page and status.

    Values are ranked by descending frequency, except tiers, which are ranked by name descending.
    Throughout this module, `weight_expr` is a SQL expression for the number of events per row.
    """
    dimensions = {
        "churn": is_churn().cast("int"),
        "auth": F.col("auth"),
        "gender_raw": F.col("gender"),
        "gender": fill_missing_gender(),
        "level": F.col("level"),
        "page": F.col("page"),
        "status": F.col("status"),
    }
    aggregated = event_log.groupBy("auth", "gender", "level", "page", "status").agg(
        _n_events(weight_expr)
    )
    counts = materialize(value_counts(aggregated, dimensions))
    n_events = counts.filter("section = 'churn'").agg(F.sum("n")).scalar()
    tier_order = F.when(F.col("section") == "level", F.col("value")).desc_nulls_last()
    return add_row_numbers(
        counts, ["section"], [tier_order, *most_frequent_first()]
    ).select(
        "section", "position", "value", "n", (F.col("n") / n_events).alias("share")
    )


def device_distribution(
    events: DataFrame, balance: ClassBalance, weight_expr: str = "1"
) -> DataFrame:
    """Count oversampled events by browser (before and after filling missing values) and by OS."""
    user_agent_counts = events.groupBy("user_agent").agg(
        F.sum(balance.weight() * F.expr(weight_expr)).alias("n")
    )
    dimensions = {"browser_raw": devices.parse_browser(), **devices.device_columns()}
    counts = materialize(value_counts(user_agent_counts, dimensions))
    ranked = add_row_numbers(counts, ["section"], most_frequent_first())
    return ranked.select("section", "position", "value", "n")


def top_locations(events: DataFrame, balance: ClassBalance, k: int = 20) -> DataFrame:
    """Return the top `k` locations by oversampled event count. Ties sort by name, nulls first."""
    order_by = [F.desc("n"), F.asc_nulls_first("location")]
    top_k = (
        events.groupBy("location")
        .agg(F.sum(balance.weight()).alias("n"))
        .orderBy(order_by)
        .limit(k)
    )
    return top_k.select(
        F.row_number().over(Window.orderBy(order_by)).alias("position"), "location", "n"
    )


def distinct_values(df: DataFrame, column: Column, output_col: str) -> DataFrame:
    """Return the distinct values of `column` as strings, numbered in ascending order, nulls first."""
    values = materialize(stack_values(df, {output_col: column}, []).distinct())
    ranked = add_row_numbers(values, ["section"], [F.asc_nulls_first("value")])
    return ranked.select("position", F.col("value").alias(output_col))


def distinct_states(event_log: DataFrame) -> DataFrame:
    """Return the distinct states parsed from locations, numbered in order, for manual review."""
    return distinct_values(
        event_log.select("location").distinct(), places.extract_state_field(), "state"
    )


def songs_per_hour(event_log: DataFrame, weight_expr: str = "1") -> DataFrame:
    """Count plays by hour of day, omitting empty hours. Invalid timestamps get a null hour."""
    plays = filter_by_pages(event_log, PLAY)
    return plays.groupBy(times.hour_of_day().alias("hour")).agg(_n_events(weight_expr))


def songs_per_weekday(event_log: DataFrame, weight_expr: str = "1") -> DataFrame:
    """Count plays by day of week, omitting empty days. Invalid timestamps get a null day."""
    plays = filter_by_pages(event_log, PLAY)
    counts = plays.groupBy(times.day_of_week().alias("day_of_week")).agg(
        _n_events(weight_expr)
    )
    day_name = times.day_name("day_of_week").alias("day_name")
    return counts.select("day_of_week", day_name, "n")


def _n_events(weight_expr: str) -> Column:
    return total(F.expr(weight_expr)).alias("n")


def failures_by_device(events: DataFrame) -> DataFrame:
    """Count 307s, 404s, error pages and users who saw an error page, by OS and browser."""
    count_cols = ("n_events", "n_answered", "n_307", "n_404", "n_error_pages")
    per_user = (
        events.groupBy("user_agent", "user_id")
        .agg(
            F.count("*").alias("n_events"),
            F.count("status").alias("n_answered"),
            F.count_if(F.col("status") == 307).alias("n_307"),
            F.count_if(F.col("status") == 404).alias("n_404"),
            F.count_if(F.col("page") == ERROR).alias("n_error_pages"),
        )
        .withColumns(devices.device_columns())
        .groupBy("os", "browser", "user_id")
        .agg(*sums(*count_cols))
    )
    per_device = per_user.groupBy("os", "browser").agg(
        *sums(*count_cols),
        F.count("user_id").alias("n_users"),
        F.expr(
            "count_if(user_id IS NOT NULL AND n_error_pages > 0) AS users_with_error"
        ),
    )
    return per_device.selectExpr(
        "os",
        "browser",
        "n_events",
        "n_307",
        "n_404",
        "try_divide(n_307 + n_404, n_answered) AS failure_share",
        "n_error_pages",
        "n_users",
        "users_with_error",
    )


def category_drift(event_log: DataFrame, new_events: DataFrame) -> DataFrame:
    """Compare category shares between the event log and new events, and measure drift per field.

    `field_distance` is the total variation distance: 0 for identical distributions, 1 if disjoint.
    """
    source_cols = ("gender", "level", "page", "user_agent")
    fields = {
        "gender": fill_missing_gender(),
        "level": fill_missing_category("level"),
        "page": fill_missing_category("page"),
        **devices.device_columns(),
    }
    all_events = event_log.selectExpr(
        *source_cols, "1 AS n_log", "0 AS n_feed"
    ).unionByName(new_events.selectExpr(*source_cols, "0 AS n_log", "1 AS n_feed"))
    aggregated = all_events.groupBy(*source_cols).agg(*sums("n_log", "n_feed"))
    counts = materialize(
        stack_values(aggregated, fields, ["n_log", "n_feed"], "field")
        .groupBy("field", "value")
        .agg(*sums("n_log", "n_feed"))
    )
    n_log, n_feed = (
        counts.filter("field = 'gender'").agg(total("n_log"), total("n_feed")).first()
    )
    shares = counts.withColumns(
        {
            "share_log": ratio_or_zero("n_log", F.lit(n_log)),
            "share_feed": ratio_or_zero("n_feed", F.lit(n_feed)),
            "presence": F.expr("if(n_log = 0, 'new', if(n_feed = 0, 'gone', 'both'))"),
        }
    )
    field_distances = shares.groupBy("field").agg(
        F.expr("sum(abs(share_log - share_feed)) / 2 AS field_distance")
    )
    return shares.join(F.broadcast(field_distances), "field")
