"""Many-to-one joins that handle key skew by broadcasting or salting."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch import settings
from ebbwatch.functions.numbers import total
from ebbwatch.schema import SEED
from ebbwatch.sources.workspace import materialize

# Any key outside the top 10,000 has under 0.01% of the rows and does not need splitting.
MAX_HOT_KEYS = 10_000
_SALTS_PER_PARTITION = 4
# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 200
_WORD_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key and a measured upper bound on its size in bytes.

    `demand` optionally holds the join keys and their estimated probe-side row counts, `n`.
    """

    rows: DataFrame
    n_bytes: int
    demand: DataFrame | None = None

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        return self.n_bytes <= settings.max_broadcast_bytes(self.rows.sparkSession)

    @classmethod
    def compute(cls, df: DataFrame) -> "Lookup":
        """Create a lookup by materializing `df` and measuring its size."""
        return cls.measure(materialize(df))

    @classmethod
    def measure(cls, df: DataFrame) -> "Lookup":
        """Create a lookup by measuring a materialized DataFrame of numeric and string columns."""
        string_sizes = [
            f"ifnull(octet_length(`{c}`), 0)"
            for c, dtype in df.dtypes
            if dtype == "string"
        ]
        row_bytes = " + ".join(
            [f"{_WORD_BYTES * (len(df.columns) + 1)}L", *string_sizes]
        )
        return cls(df, df.agg(total(F.expr(row_bytes))).first()[0])

    def subset(self, df: DataFrame) -> "Lookup":
        """Return a lookup over a subset of this table's rows or columns, reusing its size bound."""
        return replace(self, rows=df)


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or None if there are none.

    The predicate only selects between equivalent plans, so it can be approximate: keys are matched
    by hash, and their counts are estimated from a small sample to avoid shuffling every key.
    """
    fraction = min(
        1.0, _SAMPLED_ROWS_PER_HOT_KEY / settings.max_group_rows(df.sparkSession)
    )
    sample = df.select(*keys).sample(fraction, SEED)
    key_counts = sample.groupBy(_key_hash(keys)).agg(
        (F.count("*") / fraction).alias("n")
    )
    return _hot_key_predicate_from_counts(key_counts, keys)


def _hot_key_predicate_from_counts(
    key_counts: DataFrame, keys: Sequence[str]
) -> Column | None:
    hot_keys = (
        key_counts.filter(F.col("n") > settings.max_group_rows(key_counts.sparkSession))
        .orderBy(F.desc("n"), "fingerprint")
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    return (
        F.xxhash64(*keys).isin([row.fingerprint for row in hot_keys])
        if hot_keys
        else None
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys).alias("fingerprint")


def join_lookup(
    df: DataFrame,
    lookup: Lookup,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "event_id",
) -> DataFrame:
    """Add the lookup's columns to `df` with an `inner` or `left` join.

    A lookup within the broadcast threshold is broadcast. Larger ones use a shuffle join in which
    hot keys are salted by `spread_by`, a column that uniquely identifies rows. Only the lookup
    rows for hot keys are replicated across salt values.
    """
    spark = df.sparkSession
    if lookup.is_small:
        return df.join(F.broadcast(lookup.rows), list(keys), how)
    if lookup.demand is None:
        is_hot = build_hot_key_predicate(df, keys)
    else:
        is_hot = _hot_key_predicate_from_counts(
            lookup.demand.select(_key_hash(keys), "n"), keys
        )
    if is_hot is None:
        return df.join(lookup.rows, list(keys), how)

    n_salts = F.when(
        is_hot, _SALTS_PER_PARTITION * settings.shuffle_partitions(spark)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(spread_by), n_salts))
    # Align the join key types, since equal values of different types can hash differently.
    aligned_lookup = lookup.rows.withColumns(
        {k: F.col(k).cast(df.schema[k].dataType) for k in keys}
    )
    salted_lookup = aligned_lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")
