"""Feature encoding for events: category dictionaries, model input and L2-normalized vectors."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.concurrency import run_concurrently
from ebbwatch.functions import times
from ebbwatch.functions.devices import device_columns
from ebbwatch.functions.numbers import sums
from ebbwatch.operators.engagement import attach_user_features, engagement_features
from ebbwatch.operators.ordering import add_row_numbers
from ebbwatch.operators.profiling import most_frequent_first, value_counts
from ebbwatch.operators.resampling import ClassBalance, oversample
from ebbwatch.operators.skew import Lookup, join_lookup
from ebbwatch.schema import CATEGORY_FIELDS, FEATURES
from ebbwatch.sources.stored_table import USER_RANGES, StoredTable
from ebbwatch.sources.workspace import materialize, spill

_ENTRY_OVERHEAD_BYTES = 32
_MODEL_COLUMNS = ("event_id", "user_id", "churn", "label", *FEATURES)
# Together with the hour of the week, these columns determine an event's label and features.
_ATTRIBUTE_COLUMNS = ("user_id", "churn", "gender", "level", "user_agent")
_BATCHES_PER_GROUP = 16

# The columns that `ModelInput` reads from the prepared events.
SOURCE_COLUMNS = ("event_id", "session_id", "page", "ts", *_ATTRIBUTE_COLUMNS)


@dataclass(frozen=True)
class Dictionaries:
    """Value-to-index dictionaries, ordered by descending frequency.

    They are stored as a table of `field`, `value`, `n` and `category_index` rather than in memory,
    because OS and browser values are parsed from free text and have no fixed vocabulary.
    `counts_demand` means that `n` was counted over the rows being encoded, so it gives their join
    key frequencies.
    """

    entries: DataFrame
    n_entries: dict[str, int]
    n_bytes: dict[str, int]
    counts_demand: bool = False

    @classmethod
    def measure(cls, entries: DataFrame) -> "Dictionaries":
        """Wrap materialized entries, computing each field's entry count and estimated size."""
        entry_bytes = F.octet_length("value") + _ENTRY_OVERHEAD_BYTES
        field_stats = (
            entries.groupBy("field").agg(F.count("*"), F.sum(entry_bytes)).collect()
        )
        return cls(
            entries,
            {field: count for field, count, _ in field_stats},
            {field: size for field, _, size in field_stats},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Dictionaries":
        """Load dictionary entries from Parquet."""
        return cls.measure(spark.read.parquet(path))

    def encode(self, df: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Add a `<field>_int` index column for each field, and `n_unseen`.

        A null or unseen value gets the field's next unused index and is counted in `n_unseen`.
        """
        for field in fields:
            entries = self.entries.filter(F.col("field") == field).selectExpr(
                f"value AS {field}", f"category_index AS {field}_int", "n"
            )
            key_counts = entries if self.counts_demand else None
            lookup = Lookup(entries.drop("n"), self.n_bytes.get(field, 0), key_counts)
            df = join_lookup(df, lookup, [field], "left")
        n_unseen = " + ".join(f"int({field}_int IS NULL)" for field in fields)
        unseen_indices = {
            f"{field}_int": float(self.n_entries.get(field, 0)) for field in fields
        }
        return df.selectExpr("*", f"{n_unseen} AS n_unseen").fillna(unseen_indices)


def build_dictionary_entries(
    category_counts: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Index each field's non-null values by descending sum of `n`, breaking ties by value."""
    counts = value_counts(
        category_counts, {field: F.col(field) for field in fields}, "field"
    )
    non_null_counts = materialize(counts.filter(F.col("value").isNotNull()))
    return add_row_numbers(
        non_null_counts, ["field"], most_frequent_first()
    ).selectExpr("field", "value", "n", "double(position - 1) AS category_index")


def build_event_dictionary_entries(
    events: DataFrame, balance: ClassBalance, weight: str = "1"
) -> DataFrame:
    """Build dictionary entries for gender, tier, OS and browser from oversampled event counts."""
    n_oversampled = F.sum(balance.weight() * F.expr(weight)).alias("n")
    counts = events.groupBy("gender", "level", "user_agent").agg(n_oversampled)
    return build_dictionary_entries(
        counts.withColumns(device_columns()), CATEGORY_FIELDS
    )


def encode_events(events: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Add the six event-level features. Weekday and hour default to 0 for invalid timestamps."""
    enriched = events.withColumns(
        {
            **device_columns(),
            "day_of_week": F.coalesce(times.day_of_week(), F.lit(0)),
            "hour": F.coalesce(times.hour_of_day(), F.lit(0)),
        }
    )
    return dictionaries.encode(enriched, CATEGORY_FIELDS)


def weighted_events(events: DataFrame) -> DataFrame:
    """Select the encoder's input columns and add a `weight` of 1."""
    return events.selectExpr("event_id", "ts", *_ATTRIBUTE_COLUMNS, "1L AS weight")


def aggregate_equivalent_events(
    events: DataFrame, weight_columns: Sequence[str] = ("weight",)
) -> DataFrame:
    """Aggregate each user's `weighted_events` that encode identically, summing `weight_columns`."""
    return (
        events.groupBy(*_ATTRIBUTE_COLUMNS, _hour_of_week())
        .agg(
            F.min("event_id").alias("event_id"),
            F.min("ts").alias("ts"),
            *sums(*weight_columns),
        )
        .drop("_hour")
    )


def collect_equivalent_events(events: DataFrame) -> DataFrame:
    """Partially aggregate each user's events that encode identically, collecting `event_ids`.

    Each task aggregates a chunk of Arrow batches at a time. This avoids a shuffle and bounds the
    list size even for very active users. Equivalent events in different chunks stay separate.
    """
    df = events.select(*_ATTRIBUTE_COLUMNS, "event_id", "ts")
    schema = df.withColumn("event_ids", F.array("event_id")).schema
    aggregates = [("event_id", "min"), ("ts", "min"), ("event_id", "list")]
    columns = [*_ATTRIBUTE_COLUMNS, *map("_".join, aggregates)]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_GROUP)):
            groups = pa.Table.from_batches(chunk).group_by(
                [*_ATTRIBUTE_COLUMNS, "_hour"], use_threads=False
            )
            aggregated = groups.aggregate(aggregates).select(columns)
            yield from aggregated.rename_columns(schema.names).to_batches()

    return df.select("*", _hour_of_week()).mapInArrow(aggregate_batches, schema)


def _hour_of_week() -> Column:
    return (times.day_of_week() * 24 + times.hour_of_day()).alias("_hour")


@dataclass(frozen=True)
class FeatureEncoder:
    """The fitted dictionaries and user features needed to encode an event as 15 features."""

    dictionaries: Dictionaries
    users: Lookup

    @classmethod
    def fit(
        cls,
        events: DataFrame,
        train: DataFrame,
        balance: ClassBalance,
        plays_only: bool = False,
        weight: str = "1",
    ) -> "FeatureEncoder":
        """Fit the dictionaries on oversampled `train` rows and compute features for all users.

        `weight` is a SQL expression for the number of events each row of `train` represents.
        """

        def fit_dictionaries() -> Dictionaries:
            entries = build_event_dictionary_entries(train, balance, weight)
            return Dictionaries.measure(materialize(entries))

        def compute_user_features() -> Lookup:
            return Lookup.compute(engagement_features(events, balance, plays_only))

        return cls(
            *run_concurrently(
                events.sparkSession, [fit_dictionaries, compute_user_features]
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        """Load an encoder written by `save`."""
        return cls(
            Dictionaries.load(spark, f"{path}/dictionaries"),
            load_user_features(spark, path),
        )

    def save(self, path: str) -> None:
        """Write the dictionaries and user features to a new directory."""
        self.dictionaries.entries.write.parquet(f"{path}/dictionaries")
        table = _user_table(self.users.rows.sparkSession, path)
        table.replace(self.users.rows, n_bytes=self.users.n_bytes)

    def for_own_log(self) -> "FeatureEncoder":
        """Return an encoder for the log it was fitted on, reusing its counts to detect hot keys."""
        key_counts = self.users.rows.selectExpr("user_id", "num_songs AS n")
        dictionaries = replace(self.dictionaries, counts_demand=True)
        return FeatureEncoder(dictionaries, replace(self.users, demand=key_counts))

    def transform(self, events: DataFrame, engaged_only: bool = True) -> DataFrame:
        """Add `label` and the 15 features. See `attach_user_features` for `engaged_only`."""
        with_user_features = attach_user_features(events, self.users, engaged_only)
        encoded = encode_events(with_user_features, self.dictionaries)
        return encoded.withColumn("label", F.col("churn").cast("double"))

    def transform_merged(self, aggregated: DataFrame) -> DataFrame:
        """Apply `transform` to all users' aggregated events, avoiding a costly recomputation."""
        if not self.users.is_small:
            # A shuffle join scans its input an extra time to detect hot keys.
            aggregated = spill(aggregated, "merged")
        return self.transform(aggregated, engaged_only=False)

    def tally(
        self, events: DataFrame, weight_columns: Sequence[str] = ("weight",)
    ) -> DataFrame:
        """Encode `weighted_events` and sum `weight_columns` by `label` and the 15 features.

        Events are pre-aggregated, so user agent parsing and user lookups run on far fewer rows.
        """
        encoded = self.transform_merged(
            aggregate_equivalent_events(events, weight_columns)
        )
        return encoded.groupBy("label", *FEATURES).agg(*sums(*weight_columns))


def load_user_features(
    spark: SparkSession, path: str, near: DataFrame | None = None
) -> Lookup:
    """Load a saved encoder's user features, pruned to the user ID ranges in `near` if given."""
    table = _user_table(spark, path)
    return Lookup(table.read(near), table.progress["n_bytes"])


def _user_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, f"{path}/user_features", ranges=USER_RANGES)


@dataclass(frozen=True)
class ModelInput:
    """The event model's training data, kept as one row per event until oversampling is needed."""

    balance: ClassBalance
    encoder: FeatureEncoder
    events: DataFrame
    is_stored: bool = False

    @classmethod
    def build(
        cls, events: DataFrame, engaged_only: bool = True, keep: Sequence[str] = ()
    ) -> "ModelInput":
        """Measure the class balance, fit the encoder on all events, and encode the user events.

        `keep` lists extra event columns to pass through.
        """
        # Aggregate once so the class balance and the dictionaries share one scan of the events.
        categories = events.groupBy("churn", "gender", "level", "user_agent")
        aggregated = materialize(categories.agg(F.count("*").alias("weight")))
        balance = ClassBalance.measure(aggregated, "weight")
        encoder = FeatureEncoder.fit(events, aggregated, balance, weight="weight")
        encoded = encoder.for_own_log().transform(events, engaged_only)
        return cls(balance, encoder, encoded.select(*_MODEL_COLUMNS, *keep))

    @classmethod
    def build_without_leaks(
        cls, events: DataFrame, train: DataFrame, weight: str = "1"
    ) -> "ModelInput":
        """Encode all user events, fitting the class balance and dictionaries on the `train` split.

        User features exclude oversampled copies of churn events to avoid target leakage. `train`
        may be pre-aggregated, with `weight` giving each row's event count.
        """
        balance = ClassBalance.measure(train, weight)
        encoder = FeatureEncoder.fit(
            events, train, balance, plays_only=True, weight=weight
        )
        encoded = encoder.transform(events, engaged_only=False)
        return cls(balance, encoder, encoded.select(*_MODEL_COLUMNS))

    def stored(self) -> "ModelInput":
        """Eagerly materialize the encoded events for jobs that scan them more than once."""
        if self.is_stored:
            return self
        return replace(self, events=spill(self.events, "encoded"), is_stored=True)

    def rows(self) -> DataFrame:
        """Return oversampled rows with `event_id`, `replica`, `user_id`, `label` and features."""
        # Oversampling scans the events once per class; materialize to avoid repeating a shuffle join.
        source = self if self.encoder.users.is_small else self.stored()
        return oversample(source.events, self.balance).drop("churn")

    def weighted_rows(self) -> DataFrame:
        """Return one row per event, with its oversampling factor in `weight`."""
        return self.events.withColumn("weight", self.balance.weight()).drop("churn")


def add_vectors(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add the feature array `vector_features` and its normalized form, `features`.

    Each row is scaled to unit L2 norm. All-zero rows are left unchanged.
    """
    values = [f"double({name})" for name in features]
    l2_norm = f"sqrt({' + '.join(f'{value} * {value}' for value in values)})"
    scaled = (f"{value} / _length" for value in values)
    return (
        df.selectExpr("*", f"greatest({l2_norm}, {sys.float_info.min}) AS _length")
        .selectExpr(
            "*",
            f"array({', '.join(values)}) AS vector_features",
            f"array({', '.join(scaled)}) AS features",
        )
        .drop("_length")
    )


def unpacked_features(size: int = len(FEATURES)) -> list[str]:
    """Return SQL expressions that unpack the `features` array into columns `f_0`, `f_1`, ..."""
    return [f"features[{index}] AS f_{index}" for index in range(size)]
