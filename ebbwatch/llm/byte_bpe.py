"""Byte-level BPE encoding and decoding, with chunked pre-tokenization for long texts.

A long text is split into overlapping chunks that are pre-tokenized in parallel. A chunk starts at
an arbitrary character, so its first pre-tokens may be wrong. However, the split pattern has no
lookbehind, so once two scans share a boundary, all later boundaries match. Adjacent chunks are
merged at such a boundary, and the resulting pre-tokens are then encoded.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import Ragged
from ebbwatch.llm.groups import select_texts_by_unique_id
from ebbwatch.llm.rank_file import LOOKAHEAD_CHARS, RankFile
from ebbwatch.llm.token_ids import ID_BYTES, unpack_ids
from ebbwatch.llm.workers import make_arrow_udf, map_text_batches

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256


def encode_documents(
    docs: DataFrame,
    ranks: RankFile,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Encode each document as `doc_id`, `n_tokens` and packed `ids`, without special tokens.

    The ids match those of unchunked encoding for any chunk and overlap size. Texts that fit in one
    chunk skip the chunk shuffle. Null or empty text produces no tokens.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError(
            "chunk_chars must be positive and overlap_chars must not be negative"
        )
    ranks_bc = docs.sparkSession.sparkContext.broadcast(ranks)
    texts_df = select_texts_by_unique_id(docs).fillna({"text": ""})
    is_long = F.octet_length("text") > chunk_chars
    scanned_df = _scan_in_chunks(
        texts_df.filter(is_long), ranks_bc, chunk_chars, overlap_chars
    )

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vocabulary = ranks_bc.value
        pre_tokens = [
            (
                merge_chunk_scans(text, scans, vocabulary)
                if scans
                else vocabulary.split(text)
            )
            for text, scans in zip(
                batch["text"].to_pylist(), _iter_nested_lists(batch["scans"])
            )
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": vocabulary.encode(pre_tokens)}
        )

    combined_df = texts_df.filter(~is_long).unionByName(
        scanned_df, allowMissingColumns=True
    )
    return map_text_batches(combined_df, encode, "doc_id long, ids binary").selectExpr(
        "doc_id", f"octet_length(ids) div {ID_BYTES} AS n_tokens", "ids"
    )


def decode_ids(encoded_df: DataFrame, ranks: RankFile) -> DataFrame:
    """Add a `decoded` column with the concatenated bytes of the tokens in `ids`.

    The result is binary because a token sequence may end partway through a character. It is null
    if `ids` is null or contains an out-of-vocabulary id.
    """
    ranks_bc = encoded_df.sparkSession.sparkContext.broadcast(ranks)

    def decode(ids: pa.Array) -> pa.Array:
        packed = Ragged.of_texts(ids)
        tokens = ranks_bc.value.token_bytes(unpack_ids(packed.values))
        tokens_per_row = pa.LargeListArray.from_arrays(
            packed.offsets // ID_BYTES, tokens
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens_per_row, b""), None)

    decode_udf = make_arrow_udf(encoded_df.sparkSession, decode, "binary")
    return encoded_df.withColumn("decoded", decode_udf("ids"))


def scan_chunk(chunk: str, start: int, ranks: RankFile) -> list[int]:
    """Return `start` and the chunk's pre-token boundaries, omitting any truncation may affect."""
    limit = start + len(chunk) - LOOKAHEAD_CHARS
    ends = accumulate(map(len, ranks.split(chunk)), initial=start)
    return [end for end in ends if end == start or end <= limit]


def merge_chunk_scans(text: str, scans: list[list[int]], ranks: RankFile) -> list[str]:
    """Merge a text's ordered `scan_chunk` results and return its pre-tokens.

    If a chunk has not resynchronized by the end of the overlap, e.g. inside a very long word,
    the previous scan is extended until they share a boundary.
    """
    boundaries = [0]
    for scan in [*scans, [len(text)]]:
        while boundaries[-1] < scan[-1]:
            index = bisect_left(scan, boundaries[-1])
            if scan[index] == boundaries[-1]:
                boundaries += scan[index + 1 :]
            else:
                boundaries.append(_next_boundary(text, boundaries[-1], ranks))
    return [text[start:end] for start, end in pairwise(boundaries)]


def _next_boundary(text: str, start: int, ranks: RankFile) -> int:
    window_chars = 16
    while start + window_chars < len(text):
        scan = scan_chunk(text[start : start + window_chars], start, ranks)
        if len(scan) > 1:
            return scan[1]
        window_chars *= 2
    return start + len(ranks.split(text[start:])[0])


def _scan_in_chunks(
    texts_df: DataFrame, ranks_bc: Broadcast, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Distribute each text's chunks across tasks to scan, returning `doc_id`, `text` and `scans`."""

    def split_into_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        size = chunk_chars + overlap_chars
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "doc_id": doc["doc_id"],
                    "start": start,
                    "text": doc["text"][start : start + size],
                }
                for doc in batch.to_pylist()
                for start in range(0, len(doc["text"]), chunk_chars)
            ]
        )

    def scan_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        scans = [
            scan_chunk(row["text"], row["start"], ranks_bc.value)
            for row in batch.to_pylist()
        ]
        yield batch.append_column("scan", pa.array(scans, pa.list_(pa.int32())))

    schema = "doc_id long, start long, text string"
    chunks_df = map_text_batches(texts_df, split_into_chunks, schema).repartition(
        "doc_id", "start"
    )
    chunk_struct = F.struct(
        "start", F.substring("text", 1, chunk_chars).alias("text"), "scan"
    )
    return (
        map_text_batches(chunks_df, scan_batch, f"{schema}, scan array<int>")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(chunk_struct)).alias("chunks"))
        .selectExpr(
            "doc_id", "array_join(chunks.text, '') AS text", "chunks.scan AS scans"
        )
    )


def _iter_nested_lists(scans: pa.Array) -> Iterator[list[list[int]]]:
    """Yield each row as nested Python lists via NumPy, which is much faster than `to_pylist`."""
    for row in scans:
        yield [scan.values.to_numpy().tolist() for scan in row] if row.is_valid else []
