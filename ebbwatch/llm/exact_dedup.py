"""Whitespace-insensitive exact deduplication using counting quotient filters.

Each task counts its document fingerprints in one filter per slice of the fingerprint space. The
filters for each slice are then merged losslessly. A fingerprint with a count of one guarantees that
its document is unique, so only the remaining texts are compared byte for byte. A heavily duplicated
document needs only one counter per task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch import settings
from ebbwatch.llm.arrays import run_starts
from ebbwatch.llm.groups import (
    drop_documents,
    select_texts_by_unique_id,
    with_group_totals,
)
from ebbwatch.llm.quotient_filter import QuotientFilter
from ebbwatch.llm.words import WHITE_SPACE
from ebbwatch.llm.workers import prepare_workers
from ebbwatch.sources.workspace import spill

MAX_FINGERPRINT_BITS = 60

_FINGERPRINTS_PER_TASK = 1_000_000


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 48) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Texts are compared with ASCII whitespace removed, so null, empty and blank texts form one
    group; `text_sha256` is the digest of that normalized text. Each group keeps the document with
    the longest original text, breaking ties by smallest id. Lowering `fingerprint_bits` sends more
    unique documents to the full comparison but never changes the result.
    """
    if not 1 <= fingerprint_bits <= MAX_FINGERPRINT_BITS:
        raise ValueError(f"fingerprint_bits must be from 1 to {MAX_FINGERPRINT_BITS}")
    texts = select_texts_by_unique_id(docs).fillna({"text": ""})
    leading_bits = F.conv(
        F.substring("text_sha256", 1, MAX_FINGERPRINT_BITS // 4), 16, 10
    )
    fingerprint = F.shiftright(
        leading_bits.cast("long"), MAX_FINGERPRINT_BITS - fingerprint_bits
    )
    digests = texts.select(
        "doc_id", F.sha2(_text_without_whitespace(), 256).alias("text_sha256")
    )
    digests = spill(digests.withColumn("fingerprint", fingerprint), "digests")

    # Both join sides are materialized, so AQE can split partitions skewed by a hot fingerprint.
    repeated = spill(
        _find_repeated_fingerprints(digests, fingerprint_bits), "repeated-fingerprints"
    )
    candidates = digests.join(repeated, "fingerprint", "left_semi")
    groups = _group_by_exact_text(texts.join(candidates, "doc_id", "left_semi"))

    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(groups, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that `find_exact_duplicates` keeps, preserving all columns."""
    return drop_documents(docs, lambda df: find_exact_duplicates(df).filter("NOT kept"))


def _text_without_whitespace() -> Column:
    text = F.col("text")
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text


def _find_repeated_fingerprints(digests: DataFrame, fingerprint_bits: int) -> DataFrame:
    """Return the fingerprints with a count greater than one in the merged filters."""
    spark = digests.sparkSession
    prepare_workers(spark)
    n_slices = max(
        settings.shuffle_partitions(spark),
        math.ceil(digests.count() / _FINGERPRINTS_PER_TASK),
    )
    # Fingerprints in a slice are equal modulo `n_slices`, so its filters only store the quotient.
    slice_bits = (((1 << fingerprint_bits) - 1) // n_slices).bit_length()

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprints in _concat_fingerprint_batches(batches):
            quotients, slices = np.divmod(
                fingerprints[np.argsort(fingerprints % n_slices)], n_slices
            )
            slice_starts = run_starts(slices)
            filters = [
                QuotientFilter.of(chunk, np.ones_like(chunk), slice_bits).to_bytes()
                for chunk in np.split(quotients, slice_starts[1:])
            ]
            yield pa.record_batch({"slice": slices[slice_starts], "filter": filters})

    def merge_filters(partials: pa.Table) -> pa.Table:
        filters = map(QuotientFilter.from_bytes, partials["filter"].to_pylist())
        quotients, counts = QuotientFilter.merge(filters, slice_bits).items()
        return pa.table(
            {
                "fingerprint": quotients[counts > 1] * n_slices
                + partials["slice"][0].as_py()
            }
        )

    filters = digests.select("fingerprint").mapInArrow(
        build_filters, "slice long, filter binary"
    )
    return filters.groupBy("slice").applyInArrow(merge_filters, "fingerprint long")


def _concat_fingerprint_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Concatenate a partition's fingerprints into arrays, flushing at `_FINGERPRINTS_PER_TASK`."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        n_buffered += len(batch)
        if n_buffered >= _FINGERPRINTS_PER_TASK:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _group_by_exact_text(candidates: DataFrame) -> DataFrame:
    """Group documents by full normalized text, returning `doc_id`, `keep_id` and `group_size`."""
    normalized = candidates.select(
        "doc_id",
        _text_without_whitespace().alias("compact"),
        (-F.length("text")).alias("shortness"),
    )
    grouped = with_group_totals(
        spill(normalized, "suspected-copies"),
        ["compact"],
        ["doc_id"],
        best=F.min(F.struct("shortness", "doc_id")),
        group_size=F.count("*"),
    )
    return grouped.select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size")
