"""Aggregation, deduplication and filtering helpers for data with skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.skew import Lookup
from ebbwatch.sources.workspace import spill

_N_SALTS = 1024


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Add per-group aggregates to each row, as a skew-tolerant alternative to a window function.

    Aggregates are combined map-side before the shuffle. Rows are salted by `spread_by`, columns
    that distinguish rows within a group, and the aggregates are replicated to each salt in use.
    Rows with a null key are dropped. `rows` is read twice, so materialize it first if it is
    expensive to compute.
    """
    salted = rows.withColumn("_salt", hash_bucket(_N_SALTS, *spread_by))
    replicated_totals = (
        salted.groupBy(*keys)
        .agg(
            F.collect_set("_salt").alias("_salt"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .withColumn("_salt", F.explode("_salt"))
    )
    return salted.join(replicated_totals, [*keys, "_salt"]).drop("_salt")


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash `keys` to a uniformly distributed bucket id in [0, `n_buckets`)."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def deduplicate_by_id(
    rows: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `content_col` for each id.

    The id column is checked first, to avoid shuffling full rows in the common case of unique ids.
    """
    rows = rows.filter(F.col(id_col).isNotNull())
    if rows.groupBy(id_col).count().filter(F.col("count") > 1).isEmpty():
        return rows
    deduplicated = rows.groupBy(id_col).agg(
        F.max_by(F.struct("*"), F.struct(content_col)).alias("row")
    )
    return deduplicated.select("row.*")


def select_texts_by_unique_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, deduplicated by id."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )


def drop_documents(
    docs: DataFrame, find_rejected: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate by `doc_id` and drop the ids in `find_rejected(docs)`, preserving all columns.

    The rejected ids are broadcast when their size allows, to avoid shuffling the texts.
    """
    docs = deduplicate_by_id(docs)
    rejected = Lookup.measure(
        spill(find_rejected(docs).selectExpr("doc_id AS rejected_id"), "rejected")
    )
    rejected_ids = F.broadcast(rejected.rows) if rejected.is_small else rejected.rows
    return docs.join(
        rejected_ids, F.col("doc_id") == rejected_ids["rejected_id"], "left_anti"
    )
