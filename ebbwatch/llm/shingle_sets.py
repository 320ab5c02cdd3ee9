"""Per-document word shingle sets, sorted in a corpus-wide order with the rarest first.

Joining a frequency to every shingle of every document would shuffle many times the corpus size.
Instead, documents are hash-partitioned into blocks of a few megabytes. Each block sends its
distinct shingles and their counts to hash buckets as packed arrays, and receives a one-byte
quantized frequency per shingle. Even a shingle in every document costs only one entry per block.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import Ragged, distinct_per_row, run_starts
from ebbwatch.llm.groups import hash_bucket
from ebbwatch.llm.prefix_filter import Threshold, choose_match_counts
from ebbwatch.llm.words import shingle_hashes, word_hashes
from ebbwatch.llm.workers import prepare_workers

BLOCK_BYTES = 4 << 20

_BLOCKS_PER_BUCKET = 2
# Frequencies are quantized into steps on a log scale. Step 0 is a frequency of exactly 1.
_STEPS_PER_DOUBLING = 3
_HASH_BITS = 56

_SETS_SCHEMA = "doc_id long, size long, shared array<long>, probe_length long, index_length long, matches long"


def build_ordered_shingle_sets(
    texts: DataFrame,
    excluded: DataFrame,
    n_bytes: int,
    width: int,
    threshold: Threshold,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the shingle set `size` for each row of `texts` whose `doc_id` is not in `excluded`.

    Documents that share enough shingles with the rest of the corpus to possibly meet `threshold`
    also get their `shared` shingles, as sorted integers, and the prefix parameters chosen by
    `prefix_filter`. Those columns are null otherwise. `n_bytes` is the total size of `texts`.
    """
    prepare_workers(texts.sparkSession)
    n_blocks = max(1, math.ceil(n_bytes / block_bytes))
    n_buckets = math.ceil(n_blocks / _BLOCKS_PER_BUCKET)

    def count_block_shingles(block: pa.Table) -> pa.Table:
        hashes, sets = _build_shingle_sets(block, width)
        buckets = ((hashes >> 32) * n_buckets >> 32).astype(np.int32)
        bucket_starts = run_starts(buckets)
        counts = np.bincount(sets.values, minlength=len(hashes))
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(bucket_starts)),
                "bucket": buckets[bucket_starts],
                "tags": _pack_binary_array(hashes.astype("<u4"), bucket_starts),
                "counts": _pack_binary_array(counts.astype("<u4"), bucket_starts),
            }
        )

    def sort_block_shingles(block: pa.Table, block_frequencies: pa.Table) -> pa.Table:
        steps = Ragged.of_texts(
            block_frequencies.sort_by("bucket")["steps"]
        ).values.astype(np.int64)
        return _build_prefixed_sets(
            block["doc_id"], *_build_shingle_sets(block, width), steps, threshold
        )

    # Implement the anti-join within the block repartition so the texts are shuffled only once.
    blocks = (
        texts.unionByName(excluded.select("doc_id"), allowMissingColumns=True)
        .withColumn("block", hash_bucket(n_blocks, "doc_id"))
        .repartition("block")
        .withColumn(
            "mentions", F.count("*").over(Window.partitionBy("block", "doc_id"))
        )
        .filter("mentions = 1")
        .groupBy("block")
    )
    frequencies = (
        blocks.applyInArrow(
            count_block_shingles, "block int, bucket int, tags binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            _compute_bucket_frequencies, "block int, bucket int, steps binary"
        )
    )
    return blocks.cogroup(frequencies.groupBy("block")).applyInArrow(
        sort_block_shingles, _SETS_SCHEMA
    )


def _build_shingle_sets(block: pa.Table, width: int) -> tuple[np.ndarray, Ragged]:
    """Return a block's sorted distinct shingle hashes and each document's indices into them."""
    shingles = shingle_hashes(word_hashes(block["text"]), width)
    hashes, hash_indices = np.unique(shingles.values, return_inverse=True)
    return hashes, distinct_per_row(shingles.row_numbers, hash_indices, len(shingles))


def _compute_bucket_frequencies(questions: pa.Table) -> pa.Table:
    """Sum the counts per 32-bit hash tag and return the quantized frequency of each block's tags.

    Tag collisions within a bucket inflate frequencies. This only makes the affected shingles sort
    later, which is safe because any order works as long as all documents use the same one.
    """
    tags = Ragged.of_texts(questions["tags"])
    counts = Ragged.of_texts(questions["counts"]).values.view("<u4")
    _, tag_indices = np.unique(tags.values.view("<u4"), return_inverse=True)
    steps = np.rint(
        _STEPS_PER_DOUBLING * np.log2(np.bincount(tag_indices, counts))
    ).astype(np.uint8)
    packed_steps = _pack_binary_array(steps[tag_indices], tags.offsets[:-1] // 4)
    return questions.select(["block", "bucket"]).append_column("steps", packed_steps)


def _build_prefixed_sets(
    doc_ids: pa.ChunkedArray,
    hashes: np.ndarray,
    sets: Ragged,
    steps: np.ndarray,
    threshold: Threshold,
) -> pa.Table:
    """Sort each of a block's sets, drop shingles unique to one document, and choose prefixes."""
    sizes = sets.lengths
    n_shared = sets.sums(steps[sets.values] > 0)
    is_candidate = (sizes > 0) & (threshold.probe_length(sizes, n_shared) > 0)
    candidates = sets.take(np.flatnonzero(is_candidate))
    tokens = steps << _HASH_BITS | (hashes >> 64 - _HASH_BITS).view(np.int64)
    is_shared = steps[candidates.values] > 0
    values = tokens[candidates.values[is_shared]]
    rows = candidates.row_numbers[is_shared]
    shared = Ragged.of_lengths(
        values[np.lexsort((values, rows))], n_shared[is_candidate]
    )

    frequencies = np.rint(np.exp2((shared.values >> _HASH_BITS) / _STEPS_PER_DOUBLING))
    prefix_columns = {
        "shared": shared.to_arrow(),
        "probe_length": threshold.probe_length(sizes[is_candidate], shared.lengths),
        "index_length": threshold.index_length(sizes[is_candidate], shared.lengths),
        "matches": choose_match_counts(
            sizes[is_candidate], Ragged(frequencies, shared.offsets), threshold
        ),
    }
    indices = pa.array(np.cumsum(is_candidate) - 1, mask=~is_candidate)
    padded = {
        name: pa.array(column).take(indices) for name, column in prefix_columns.items()
    }
    return pa.table({"doc_id": doc_ids, "size": sizes, **padded})


def _pack_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split `values` at each index in `starts` and serialize each slice as one binary value."""
    return pa.array(
        [part.tobytes() for part in np.split(values, starts)[1:]], pa.binary()
    )
