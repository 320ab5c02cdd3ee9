"""Packing tokenized documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. The pieces are hash-partitioned into pools of
bounded size, each a representative sample of the corpus, and every pool is packed by best-fit
decreasing and local search (`bin_search`). Packing uses only piece lengths, never the tokens.

Each pool then promotes its least-filled sequences to a pool at the next level, where they are
repacked with those from other pools. The last level is a single pool that consolidates the
remaining free space.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.bin_search import assign_bins, improve_bins
from ebbwatch.llm.groups import hash_bucket, select_texts_by_unique_id
from ebbwatch.llm.text_encoder import text_encoder
from ebbwatch.llm.token_ids import ID_BYTES, pack_ids
from ebbwatch.llm.workers import map_text_batches, prepare_workers
from ebbwatch.sources.workspace import spill

SEQUENCE_LENGTH = 2048
POOL_PIECES = 20_000

_PIECE_KEY = ["doc_id", "piece"]

# Number of pools that feed one next-level pool. Each gets an equal share of its capacity.
_FAN_IN = 8


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append `end_id`, and split them into pieces of up to `max_length` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and the
    packed `ids`. `tokenizer_file` is the path to a `tokenizers` library file on the driver.
    No special tokens are added, and special-token strings in the input are encoded as plain text.
    A null or empty text yields the single token `end_id`.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    schema = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "ids": pa.binary()})
    end_token = pack_ids([end_id])
    piece_bytes = max_length * ID_BYTES

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_json.value)
        pieces = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encode(batch["text"].fill_null(""))
        ):
            ids += end_token
            pieces += [
                {
                    "doc_id": doc_id,
                    "piece": pos // piece_bytes,
                    "ids": ids[pos : pos + piece_bytes],
                }
                for pos in range(0, len(ids), piece_bytes)
            ]
        yield pa.RecordBatch.from_pylist(pieces, schema)

    pieces = map_text_batches(
        select_texts_by_unique_id(docs),
        tokenize_batch,
        "doc_id long, piece int, ids binary",
    )
    return pieces.selectExpr(
        *_PIECE_KEY,
        f"piece * {max_length}L AS start",
        f"octet_length(ids) div {ID_BYTES} AS length",
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset`. Pieces in a sequence are contiguous from 0.

    `pieces` is the output of `tokenize_into_pieces`, or any table with the same key and a `length`
    from 1 to `capacity`. Pieces of equal length are placed in key order. Sequence ids are not
    consecutive. A larger `pool_pieces` uses more memory per task but leaves fewer sequences
    underfilled.
    """
    prepare_workers(pieces.sparkSession)
    pieces = spill(pieces.drop("sequence_id", "offset"), "pieces")
    has_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    n_pieces, n_invalid = pieces.agg(
        F.count("*"), F.count_if(~has_valid_length)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")
    n_pools = max(1, math.ceil(n_pieces / pool_pieces))
    return pieces.join(
        _assign_sequence_positions(pieces, capacity, n_pools, pool_pieces // _FAN_IN),
        _PIECE_KEY,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, packed `ids`, and per-piece `doc_ids`, `offsets`.

    `packed` is the output of `pack_pieces`, including the `ids` column. Sequences are not padded.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _assign_sequence_positions(
    pieces: DataFrame, capacity: int, n_pools: int, max_promoted: int
) -> DataFrame:
    """Return each piece's key, `sequence_id` and `offset`, as assigned by its final pool."""

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([(name, "ascending") for name in _PIECE_KEY])
        lengths = pool["length"].to_numpy()
        if "sequence_id" in pool.column_names:
            previous_ids = pool["sequence_id"].to_numpy()
            bins = improve_bins(lengths, previous_ids, capacity)
            sequence_ids = np.unique(previous_ids)[bins]
        else:
            bins = assign_bins(lengths, capacity)
            sequence_ids = bins * n_pools + pool["pool"].to_numpy()
        return (
            pool.select([*_PIECE_KEY, "length", "pool"])
            .append_column("sequence_id", pa.array(sequence_ids))
            .append_column("offset", pa.array(_offsets_within_bins(bins, lengths)))
            .append_column(
                "passed",
                pa.array(_emptiest_bins_mask(bins, lengths, capacity, max_promoted)),
            )
        )

    def pack_pools(pooled: DataFrame) -> DataFrame:
        return pooled.groupBy("pool").applyInArrow(
            pack_pool,
            "doc_id long, piece int, length long, pool int, "
            "sequence_id long, offset long, passed boolean",
        )

    pool = hash_bucket(n_pools, *_PIECE_KEY).alias("pool")
    assignments = pack_pools(
        pieces.select(*_PIECE_KEY, F.col("length").cast("long"), pool)
    )
    finalized, n_active_pools = [], n_pools
    while n_active_pools > 1:
        assignments = spill(assignments, "places")
        finalized.append(assignments.filter("NOT passed"))
        next_pool = (F.col("pool") / _FAN_IN).cast("int")
        assignments = pack_pools(
            assignments.filter("passed").withColumn("pool", next_pool)
        )
        n_active_pools = math.ceil(n_active_pools / _FAN_IN)
    for level_assignments in finalized:
        assignments = assignments.union(level_assignments)
    return assignments.select(*_PIECE_KEY, "sequence_id", "offset")


def _emptiest_bins_mask(
    bins: np.ndarray, lengths: np.ndarray, capacity: int, max_items: int
) -> np.ndarray:
    """Flag items in the emptiest underfull bins: at least one bin, and more up to `max_items`."""
    loads = np.bincount(bins, lengths)
    underfull = np.argsort(loads, kind="stable")[: np.count_nonzero(loads < capacity)]
    n_bins = np.searchsorted(
        np.cumsum(np.bincount(bins)[underfull]), max_items, side="right"
    )
    return np.isin(bins, underfull[: max(1, n_bins)])


def _offsets_within_bins(bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each item's offset: the total length of the preceding items in its bin."""
    order = np.argsort(bins, kind="stable")
    prefix_sums = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty_like(prefix_sums)
    offsets[order] = (
        prefix_sums - prefix_sums[np.searchsorted(bins[order], bins[order])]
    )
    return offsets
