"""Data quality checks for stored events and raw input files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions import times
from ebbwatch.functions.events import parse_user_id
from ebbwatch.functions.numbers import sums, total
from ebbwatch.operators.ordering import add_row_numbers, add_running_totals
from ebbwatch.schema import EVENT_COLUMNS
from ebbwatch.sources.json_lines import (
    is_blank,
    parse_keys,
    parse_value_types,
    unpack_layout,
)
from ebbwatch.sources.workspace import materialize

WHOLE_DELIVERY = "(all)"


def add_quality_status(event_log: DataFrame) -> DataFrame:
    """Add a `verdict` column with each event's first failed check, or `ok`.

    The checks are `no_user`, `bad_user`, `no_session`, `bad_time` and `repeat`. A `repeat` is a
    duplicate, across all twelve columns, of an event with a smaller ID.
    """
    quality_status = (
        F.when(F.col("user_id").isNull() | ~F.col("user_id").rlike(r"\S"), "no_user")
        .when(parse_user_id().isNull(), "bad_user")
        .when(F.col("session_id").isNull(), "no_session")
        .when(~times.is_valid_time(), "bad_time")
        .when(F.col("copies_running") > 1, "repeat")
        .otherwise("ok")
    )
    # Put the timestamp first so the sort rarely needs to compare other columns.
    dedup_keys = ["ts", *(name for name in EVENT_COLUMNS if name != "ts")]
    with_counts = add_running_totals(
        event_log.withColumn("copies", F.lit(1)), dedup_keys, ["event_id"], ["copies"]
    )
    return with_counts.select(*event_log.columns, quality_status.alias("verdict"))


def missing_values(event_log: DataFrame) -> DataFrame:
    """Count null, blank and distinct values per event column, for identified and anonymous users."""
    field_by_type = {"string": "text", "bigint": "whole", "double": "real"}

    def build_struct_expr(name: str) -> str:
        field_exprs = (
            f"{name if dtype == EVENT_COLUMNS[name] else f'CAST(NULL AS {dtype})'} AS {field}"
            for dtype, field in field_by_type.items()
        )
        return f"struct('{name}' AS column_name, {', '.join(field_exprs)})"

    value_counts = (
        event_log.withColumn("has_user", parse_user_id().isNotNull())
        .selectExpr(
            "has_user",
            f"inline(array({', '.join(map(build_struct_expr, EVENT_COLUMNS))}))",
        )
        .groupBy("column_name", "has_user", *field_by_type.values())
        .count()
    )
    is_null = F.expr("text IS NULL AND whole IS NULL AND real IS NULL")
    return (
        value_counts.groupBy("column_name", "has_user")
        .agg(
            total("count").alias("n_rows"),
            total(F.when(is_null, F.col("count"))).alias("n_null"),
            total(F.when(F.trim("text") == "", F.col("count"))).alias("n_blank"),
            F.count_if(~is_null).alias("n_distinct"),
        )
        .selectExpr("*", "(n_null + n_blank) / n_rows AS missing_share")
    )


def delivery_stats(lines: DataFrame) -> DataFrame:
    """Count lines, records, malformed records and distinct JSON keys, per file and overall."""
    count_cols = ("n_lines", "n_rows", "n_unreadable")
    # There are few distinct key layouts, so explode keys once per layout instead of once per line.
    layouts = materialize(
        parse_keys(lines)
        .groupBy("file_name", "keys")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(~is_blank()).alias("n_rows"),
            F.count_if(~is_blank() & F.col("keys").isNull()).alias("n_unreadable"),
        )
    )
    exploded_keys = layouts.select(
        "file_name", *count_cols, F.posexplode_outer("keys").alias("place", "key")
    )
    is_first_in_layout = F.coalesce("place", F.lit(0)) == 0
    aggregates = [
        *(
            total(F.when(is_first_in_layout, F.col(name))).alias(name)
            for name in count_cols
        ),
        F.count_distinct("key").cast("int").alias("n_columns"),
    ]
    overall_stats = exploded_keys.agg(
        F.lit(WHOLE_DELIVERY).alias("file_name"), *aggregates
    )
    return (
        exploded_keys.groupBy("file_name").agg(*aggregates).unionByName(overall_stats)
    )


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer the type and count the non-null values of each top-level field in valid JSON lines.

    Mixed numeric types widen to `double`; other mixed types and all-null fields become `string`.
    `lines` may be pre-aggregated to a count `n` per `layout`.
    """
    if "layout" in lines.columns:
        layouts = unpack_layout(lines.selectExpr("layout", "n AS n_values"))
    else:
        layouts = (
            parse_value_types(lines)
            .groupBy("keys", "kinds")
            .agg(F.count("*").alias("n_values"))
        )
    # If a line has duplicate keys, keep the last occurrence.
    is_last_occurrence = F.expr(
        "array_position(reverse(keys), field) = size(keys) - place"
    )
    type_counts = (
        layouts.select("*", F.posexplode("keys").alias("place", "field"))
        .filter(is_last_occurrence)
        .groupBy("field", F.expr("kinds[place] AS kind"))
        .agg(*sums("n_values"))
    )
    data_type = (
        F.when(F.count("kind") == 1, F.max("kind"))
        .when(F.bool_and(F.col("kind").isin("bigint", "double")), "double")
        .otherwise("string")
    )
    fields = type_counts.groupBy("field").agg(
        data_type.alias("data_type"),
        total(F.when(F.col("kind").isNotNull(), F.col("n_values"))).alias("n_values"),
        F.lit(WHOLE_DELIVERY).alias("scope"),
    )
    ranked = add_row_numbers(materialize(fields), ["scope"], ["field"])
    return ranked.select("field", "position", "data_type", "n_values")
