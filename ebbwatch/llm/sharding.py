"""A seeded two-pass external shuffle of documents into shards, using only the DataFrame API.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniform permutation
of the corpus, which is split into shards. Records cross the network only once.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import total
from ebbwatch.llm.groups import hash_bucket
from ebbwatch.operators.ordering import add_running_totals
from ebbwatch.sources.workspace import spill

BUCKET_BYTES = 32 << 20
SEED = 20_240_229

# Estimated bytes of memory per record, excluding its text. Also bounds a bucket's row count.
_RECORD_OVERHEAD = 256
# Use smaller buckets if the corpus would fill fewer than this many, to increase parallelism.
_TARGET_BUCKET_COUNT = 1024
_SMALL_BUCKET_BYTES = 8 << 20


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle the rows and add `shard` and `slot`, a contiguous zero-based index within the shard.

    Shard row counts differ by at most one. The order depends on the rows, `seed` and
    `bucket_bytes`, not on the cluster. Rows containing nulls are kept. Rows are hashed by
    `doc_id` and `text`, so duplicate texts and rows from the same source are distributed evenly.
    The relative order of rows that match on both columns is unspecified.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    records = docs.drop("shard", "slot").select(
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + _RECORD_OVERHEAD).alias("size"),
        F.struct("*").alias("record"),
    )
    record_sizes = spill(records.drop("record"), "shard-census")
    skewed_keys = (
        record_sizes.groupBy("key", "size")
        .count()
        .filter(f"(count - 1) * size > {bucket_bytes}")
    )
    if not skewed_keys.isEmpty():
        records = record_sizes = _with_unique_keys(records)
    n_rows, n_bytes = record_sizes.agg(F.count("*"), total("size")).first()
    n_small_buckets = min(
        _TARGET_BUCKET_COUNT, math.ceil(n_bytes / _SMALL_BUCKET_BYTES)
    )
    n_buckets = max(1, n_small_buckets, math.ceil(n_bytes / bucket_bytes))
    bucket = hash_bucket(n_buckets, "key").alias("bucket")

    def repartition_by_bucket(df: DataFrame) -> DataFrame:
        return df.repartitionById(n_buckets, "bucket")

    counts = add_running_totals(
        record_sizes.groupBy(F.lit(0).alias("corpus"), bucket).count(),
        ["corpus"],
        ["bucket"],
        ["count"],
    )
    offsets = repartition_by_bucket(
        counts.selectExpr("bucket", "count_running - count AS offset")
    )
    bucketed = (
        repartition_by_bucket(records.select("key", "record", bucket))
        .groupBy("bucket")
        .agg(F.collect_list(F.struct("key", "record")).alias("entries"))
    )
    shuffled = (
        bucketed.select(
            "bucket",
            F.posexplode(_shuffle_bucket_records(seed)).alias("place", "record"),
        )
        .join(offsets.hint("shuffle_hash"), "bucket")
        .selectExpr("record", "offset + place AS position")
    )
    shard = F.expr(f"position * {n_shards} div {max(n_rows, 1)}")
    shard_start = F.expr(f"(shard * {n_rows} + {n_shards - 1}) div {n_shards}")
    return shuffled.withColumn("shard", shard).select(
        "record.*",
        F.col("shard").cast("int"),
        (F.col("position") - shard_start).alias("slot"),
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle `docs`, write them to a new directory partitioned by shard, and read them back.

    Each Parquet file holds a contiguous range of slots, sorted by slot.
    """
    shuffled = shuffle_into_shards(docs, n_shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def fisher_yates(swap_indices: Column) -> Column:
    """Permute `0, 1, ...` by swapping positions `i` and `swap_indices[i]` for each `i` in order.

    `swap_indices[i]` must be at most `i`. SQL arrays are immutable and copying one per swap would
    be quadratic, so all swaps are resolved at once. Swap `i` makes two writes: write `2i` (a copy)
    copies the value at `swap_indices[i]` to position `i`, and write `2i + 1` (a put) stores the
    value `i` at `swap_indices[i]`. Each copy points to the write it read from, and pointer doubling
    resolves those chains to values. The last write to each position gives the result. Runs in
    O(n log n).
    """

    def build_swap_writes(swap_index: Column, i: Column) -> Column:
        copy = F.struct(i.alias("place"), (2 * i).alias("number"))
        put = F.struct(
            swap_index.cast("int").alias("place"), (2 * i + 1).alias("number")
        )
        return F.array(copy, put)

    def resolve_final_values(writes: Column) -> Column:
        last_writes = F.filter(
            writes,
            lambda write, k: ~write["place"].eqNullSafe(F.get(writes, k + 1)["place"]),
        )
        return _let(
            _resolve_write_origins(writes),
            lambda origins: F.transform(
                last_writes, lambda write: F.shiftright(origins[write["number"]], 1)
            ),
        )

    return _let(
        F.sort_array(F.flatten(F.transform(swap_indices, build_swap_writes))),
        resolve_final_values,
    )


def _resolve_write_origins(writes: Column) -> Column:
    """Map each write number to the number of its source put. `writes` must be in position order."""
    # At a given position, a put follows either the same swap's copy or the write that copy read.
    put_indices = F.filter(_indices(writes), lambda k: writes[k]["number"] % 2 == 1)
    pairs = F.transform(
        put_indices, lambda k: F.array(writes[k]["number"], writes[k - 1]["number"])
    )
    pointers = F.flatten(F.transform(F.sort_array(pairs), F.reverse))
    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.size(writes))))
    return F.aggregate(
        rounds, pointers, lambda acc, _: F.transform(acc, lambda ptr: acc[ptr])
    )


def _with_unique_keys(records: DataFrame) -> DataFrame:
    """Salt each key with a per-key row number so that duplicates cannot overflow one bucket."""
    tagged = records.withColumns(
        {"tag": F.monotonically_increasing_id(), "n": F.lit(1)}
    )
    numbered = add_running_totals(spill(tagged, "records"), ["key"], ["tag"], ["n"])
    salted = numbered.selectExpr("xxhash64(key, n_running) AS key", "size", "record")
    return spill(salted, "records")


def _shuffle_bucket_records(seed: int) -> Column:
    """Shuffle a bucket's records, sorting by key first so that input order has no effect."""
    entries = F.col("entries")
    sorted_keys = F.sort_array(
        F.transform(
            entries, lambda entry, k: F.struct(entry["key"].alias("key"), k.alias("at"))
        )
    )
    swap_indices = F.transform(
        _indices(entries), lambda i: F.pmod(F.xxhash64(F.lit(seed), "bucket", i), i + 1)
    )
    return _let(
        sorted_keys,
        lambda keys: F.transform(
            fisher_yates(swap_indices), lambda k: entries[keys[k]["at"]]["record"]
        ),
    )


def _indices(array: Column) -> Column:
    return F.transform(array, lambda _, k: k)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
