"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are deduplicated, the rest are hash-partitioned into shards, and a graph is built
for each shard. Every vector then queries every shard: each task takes a pair of shards and searches
each graph with the other's vectors, at the beam width chosen by its recall audit. Tasks emit link
counts and a spanning forest, which avoids materializing every pair in a large cluster.

Cost scales with vectors times shards, so make shards as large as executor memory allows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import total
from ebbwatch.llm.arrays import Ragged
from ebbwatch.llm.components import connected_components, with_components
from ebbwatch.llm.groups import hash_bucket, deduplicate_by_id, with_group_totals
from ebbwatch.llm.hnsw import Graph
from ebbwatch.llm.vector_shard import VectorShard, normalize_vectors
from ebbwatch.llm.workers import prepare_workers
from ebbwatch.sources.workspace import spill

_SHARD_SCHEMA = (
    "dimension int, shard int, ids binary, copies binary, vectors binary, links binary"
)
_IS_USABLE = """
    forall(embedding, x -> coalesce(abs(x) < double('inf'), false))
    AND exists(embedding, x -> x != 0)"""


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    min_recall: float = 0.95,
    shard_rows: int = 25_000,
    shard_bytes: int = 64 << 20,
    min_shards: int = 4,
) -> DataFrame:
    """Return `n_links`, `component_id` (the component's smallest id) and `kept` per `vec_id`.

    Linked vectors have a cosine similarity of at least `min_cosine` in double precision. Each
    search is audited against `min_recall`, and each pair is searched in both directions. An
    `embedding` that is null, empty or all zeros, or has a null or non-finite element, is never
    linked, and neither are vectors of different dimensions. A shard holds about `shard_rows`
    vectors or `shard_bytes` bytes, whichever is smaller. Each task needs memory for two shards
    plus up to `shard_rows` squared bits.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    prepare_workers(embeddings.sparkSession)
    vectors = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    vectors = deduplicate_by_id(vectors, "vec_id", "embedding")
    valid_vectors = with_group_totals(
        vectors.filter(_IS_USABLE),
        ["embedding"],
        ["vec_id"],
        original=F.min("vec_id"),
        copies=F.count("*"),
    )
    valid_vectors = spill(valid_vectors, "vectors")
    distinct_vectors = valid_vectors.filter("vec_id = original")
    n_rows, n_bytes = distinct_vectors.agg(
        F.count("*"), 8 * total(F.size("embedding"))
    ).first()
    n_shards = max(
        min_shards, math.ceil(n_rows / shard_rows), math.ceil(n_bytes / shard_bytes)
    )

    shards = (
        distinct_vectors.withColumn("dimension", F.size("embedding"))
        .withColumn("shard", hash_bucket(n_shards, "vec_id"))
        .repartitionById(n_shards, "shard")
        .groupBy("dimension", "shard")
    )
    graphs = spill(shards.applyInArrow(_build_shard, _SHARD_SCHEMA), "graphs")
    shard_pairs = graphs.selectExpr(
        "*", f"explode(sequence(0, {n_shards - 1})) AS other"
    ).groupBy("dimension", F.least("shard", "other"), F.greatest("shard", "other"))
    links = shard_pairs.applyInArrow(
        lambda pair: _search_shard_pair(pair, min_cosine, min_recall),
        "source long, target long, n_links long",
    )
    links = spill(links, "vector-links")

    link_counts = links.groupBy(F.col("source").alias("vec_id")).agg(
        F.sum("n_links").alias("found")
    )
    linked_vectors = with_components(link_counts, "vec_id", connected_components(links))
    labelled_vectors = with_group_totals(
        valid_vectors.drop("embedding").join(linked_vectors, "vec_id", "left"),
        ["original"],
        ["vec_id"],
        n_found=F.max("found"),
        component=F.max("component_id"),
    )
    return (
        vectors.join(labelled_vectors, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_found, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(component, original, vec_id) AS component_id",
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _build_shard(rows: pa.Table) -> pa.Table:
    """Build a shard's HNSW graph and serialize the shard as one row of packed arrays."""
    rows = rows.sort_by("vec_id").take(np.random.default_rng(0).permutation(len(rows)))
    vectors = (
        Ragged.of_lists(rows["embedding"]).values.astype("<f8").reshape(len(rows), -1)
    )
    # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring.
    vectors = np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])
    arrays = {
        "ids": rows["vec_id"].to_numpy(),
        "copies": rows["copies"].to_numpy(),
        "vectors": vectors,
        "links": Graph.build(normalize_vectors(vectors)).links,
    }
    shard_key = {name: rows[name][:1] for name in ("dimension", "shard")}
    return pa.table(
        {**shard_key, **{name: [array.tobytes()] for name, array in arrays.items()}}
    )


def _search_shard_pair(
    pair: pa.Table, min_cosine: float, min_recall: float
) -> pa.Table:
    """Search two shards with each other's vectors, or a single shard with its own.

    Returns one row per linked vector (`source`), with `n_links` (including exact duplicates of
    its neighbours) and `target`, the root of its component within this shard pair.
    """
    records = pair.sort_by("shard").to_pylist()
    if records[0]["other"] != records[-1]["shard"]:
        # The other shard is empty.
        return pa.table(
            dict.fromkeys(["source", "target", "n_links"], np.empty(0, np.int64))
        )
    shards = [_load_shard(row) for row in records]
    ids, copy_counts = (
        np.frombuffer(b"".join(row[name] for row in records), "<i8")
        for name in ("ids", "copies")
    )
    offsets = [0, len(shards[0].vectors)][: len(shards)]
    acc = _LinkAccumulator(
        copy_counts, n_low=len(shards[0].vectors), first_high=offsets[-1]
    )
    for query_shard, query_offset, index_shard, node_offset in zip(
        shards, offsets, shards[::-1], offsets[::-1]
    ):
        beam_width = index_shard.audit(query_shard.vectors, min_cosine, min_recall).beam
        for queries, nodes in index_shard.links(
            query_shard.vectors, min_cosine, beam_width
        ):
            acc.add(query_offset + queries, node_offset + nodes)
    linked = np.flatnonzero(acc.counts)
    return pa.table(
        {
            "source": ids[linked],
            "target": ids[acc.roots[linked]],
            "n_links": acc.counts[linked],
        }
    )


def _load_shard(row: dict) -> VectorShard:
    vectors = np.frombuffer(row["vectors"], "<f8").reshape(-1, row["dimension"])
    links = np.frombuffer(row["links"], "<i4")
    return VectorShard(vectors, Graph.of_links(normalize_vectors(vectors), links))


class _LinkAccumulator:
    """Tracks link counts and components, deduplicating pairs reported in both directions.

    In each pair, the lower node must be below `n_low` and the higher at least `first_high`.
    """

    def __init__(self, weights: np.ndarray, n_low: int, first_high: int):
        self.counts = np.zeros(len(weights), np.int64)
        self.roots = np.arange(len(weights))
        self._weights = weights
        self._first_high = first_high
        self._seen = np.zeros((n_low, (len(weights) - first_high + 7) // 8), np.uint8)

    def add(self, sources: np.ndarray, targets: np.ndarray) -> None:
        for low, high in (sources, targets), (targets, sources):
            self._add_ordered(low[low < high], high[low < high])

    def _add_ordered(self, low: np.ndarray, high: np.ndarray) -> None:
        byte, bit = np.divmod(high - self._first_high, 8)
        mask = (1 << bit).astype(np.uint8)
        is_new = self._seen[low, byte] & mask == 0
        np.bitwise_or.at(self._seen, (low, byte), mask)
        low, high = low[is_new], high[is_new]
        np.add.at(self.counts, low, self._weights[high])
        np.add.at(self.counts, high, self._weights[low])
        while (roots_differ := self.roots[low] != self.roots[high]).any():
            low = self.roots[low[roots_differ]]
            high = self.roots[high[roots_differ]]
            np.minimum.at(self.roots, np.maximum(low, high), np.minimum(low, high))
            while (self.roots[self.roots] != self.roots).any():
                self.roots = self.roots[self.roots]
