"""An exact Jaccard self-join on word shingles, with adaptive multi-match prefix filtering.

1. Identical texts are deduplicated before comparison.
2. Shingles are ordered by corpus frequency, and a cost estimate sets how many prefix matches each
   document requires of a candidate (`shingle_sets`, `prefix_filter`).
3. Each prefix shingle maps to a *cell*, keyed by its *pivot*: the most typical document containing
   it. A document is replicated once to each of its cells, so documents of similar size that share
   a prefix shingle are co-located.
4. Within a cell, candidates are filtered by prefix match count and then verified on the full sets.

Large cells are split into *tiles*. Each tile is first self-joined with the cell's pivot included,
which connects a large cluster of near duplicates in linear time. Only documents still outside the
cell's largest component are then compared with its other tiles. Candidates are never capped, and
candidate pairs are never materialized as rows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import total
from ebbwatch.llm.arrays import Ragged
from ebbwatch.llm.components import connected_components, with_components
from ebbwatch.llm.groups import (
    hash_bucket,
    drop_documents,
    select_texts_by_unique_id,
    with_group_totals,
)
from ebbwatch.llm.prefix_filter import Threshold, find_spanning_links
from ebbwatch.llm.shingle_sets import BLOCK_BYTES, build_ordered_shingle_sets
from ebbwatch.sources.workspace import spill

TILE_DOCUMENTS = 256

# When sizing tiles, a long document counts as one document per this many shingles.
_SHINGLES_PER_DOCUMENT = 4096
# Size bands are slightly wider than the threshold requires, to tolerate rounding errors.
_BAND_MARGIN = 1.01
# Estimated per-row overhead in bytes, so that blocks of empty texts are also bounded.
_ROW_OVERHEAD = 32


def cluster_similar_documents(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles` and `component_id` per document.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each document is represented by its
    set of hashed shingles of `shingle_words` words; a shorter document forms a single shingle.
    Two documents share an edge if their Jaccard similarity is at least `similarity`, and
    `component_id` is the smallest id in the connected component. Null or blank texts have no edges.
    `block_bytes` and `tile_documents` bound per-task memory and do not affect the result.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    texts = select_texts_by_unique_id(docs).fillna({"text": ""})
    threshold = Threshold.of(similarity)
    canonical_ids = _find_canonical_ids(texts)
    n_bytes = canonical_ids.agg(total(F.col("n_bytes") + _ROW_OVERHEAD)).first()[0]
    duplicates = canonical_ids.filter("doc_id != original")
    sets = build_ordered_shingle_sets(
        texts, duplicates, n_bytes, shingle_words, threshold, block_bytes
    )
    sets = spill(sets, "shingle-sets")

    components = _cluster_similar_sets(
        sets.filter("matches IS NOT NULL"), threshold, tile_documents
    )
    canonical_docs = with_components(
        sets.select("doc_id", "size"), "doc_id", components
    )
    clustered = with_group_totals(
        canonical_ids.join(canonical_docs, "doc_id", "left"),
        ["original"],
        ["doc_id"],
        n_shingles=F.max("size"),
        component=F.max("component_id"),
    )
    return clustered.selectExpr(
        "doc_id", "n_shingles", "if(n_shingles = 0, doc_id, component) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each `cluster_similar_documents` component."""

    def find_duplicates(unique_docs: DataFrame) -> DataFrame:
        return cluster_similar_documents(unique_docs, similarity, shingle_words).filter(
            "doc_id != component_id"
        )

    return drop_documents(docs, find_duplicates)


def _find_canonical_ids(texts: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `original`, the smallest id with identical text."""
    digests = texts.selectExpr(
        "doc_id", "octet_length(text) AS n_bytes", "unhex(sha2(text, 256)) AS digest"
    )
    canonical_ids = with_group_totals(
        spill(digests, "digests"), ["digest"], ["doc_id"], original=F.min("doc_id")
    )
    return spill(canonical_ids.drop("digest"), "originals")


def _cluster_similar_sets(
    sets: DataFrame, threshold: Threshold, tile_documents: int
) -> DataFrame:
    """Return the `connected_components` of the shingle sets' similarity graph."""

    def n_tiles(weight_col: str) -> Column:
        return F.ceil(F.col(weight_col) / tile_documents).cast("int")

    tile = hash_bucket(n_tiles("cell_weight"), "doc_id")
    members = spill(_assign_cells(sets, threshold).withColumn("tile", tile), "cells")
    with_pivot = members.selectExpr(
        "cell", "tile", "explode(array(doc_id, cell)) AS doc_id"
    )
    singletons = with_pivot.distinct().withColumn("component_id", F.col("doc_id"))
    components = connected_components(
        _join_tiles(singletons, ["cell", "tile"], sets, threshold)
    )

    split_cells = members.filter(F.col("cell_weight") > tile_documents)
    if split_cells.isEmpty():
        return components
    unresolved = spill(
        _filter_multi_component_cells(
            with_components(split_cells, "doc_id", components)
        ),
        "open-cells",
    )
    if unresolved.isEmpty():
        return components
    n_probe_buckets = n_tiles("outside_weight")
    build_side = unresolved.withColumn("party", _explode_range(n_probe_buckets))
    probe_side = (
        unresolved.filter("is_outside")
        .withColumn("party", hash_bucket(n_probe_buckets, "doc_id"))
        .withColumn("tile", _explode_range(n_tiles("cell_weight")))
    )
    edges = _join_tiles(
        build_side.unionByName(probe_side), ["cell", "tile", "party"], sets, threshold
    )
    return connected_components(components.unionByName(edges))


def _assign_cells(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Assign sets to cells, returning `cell`, `doc_id`, `weight` (in documents) and `cell_weight`.

    For any two similar sets, the smaller set's index prefix shares a token with the larger set's
    probe prefix, and its size band is the same or one lower. A token therefore needs a cell only
    in bands where one set indexes it and another probes for it.
    """
    band_width = math.log(_BAND_MARGIN * threshold.denominator / threshold.numerator)
    postings = (
        sets.selectExpr(
            "doc_id",
            "index_length",
            f"floor(ln(size) / {band_width}) AS own_band",
            f"ceil(size(shared) / {_SHINGLES_PER_DOCUMENT}) AS weight",
            "size / size(shared) AS oddness",
            "posexplode(slice(shared, 1, probe_length)) AS (position, token)",
        )
        .selectExpr("*", "explode(array(own_band, own_band - 1)) AS band")
        .selectExpr("*", "band = own_band AND position < index_length AS indexes")
    )
    pivot_id = F.expr("min(struct(oddness, doc_id)) FILTER (WHERE indexes)")["doc_id"]
    members = (
        with_group_totals(
            postings, ["token", "band"], ["doc_id"], cell=pivot_id, n=F.count("*")
        )
        .filter("cell IS NOT NULL AND n > 1")
        .select("cell", "doc_id", "weight")
        .distinct()
    )
    return with_group_totals(members, ["cell"], ["doc_id"], cell_weight=F.sum("weight"))


def _filter_multi_component_cells(members: DataFrame) -> DataFrame:
    """Keep cells with multiple components; `is_outside` flags rows not in the largest by weight."""
    components = members.groupBy("cell", "component_id").agg(
        F.sum("weight").alias("inside")
    )
    largest = components.groupBy("cell").agg(
        F.expr("max(struct(inside, component_id)) AS main")
    )
    # Materialize both sides so that adaptive query execution can split skewed cells.
    return (
        spill(members, "divided-cells")
        .join(spill(largest, "main-components"), "cell")
        .withColumn("outside_weight", F.expr("cell_weight - main.inside"))
        .withColumn("is_outside", F.expr("component_id != main.component_id"))
        .filter("outside_weight > 0")
    )


def _join_tiles(
    members: DataFrame, tile_key: list[str], sets: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return edges connecting similar documents in each tile, given their known `component_id`."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("size", "ascending"), ("doc_id", "ascending")])
        ids, sizes, matches, component_ids = (
            tile[name].to_numpy()
            for name in ("doc_id", "size", "matches", "component_id")
        )
        edges = find_spanning_links(
            sizes, Ragged.of_lists(tile["shared"]), matches, component_ids, threshold
        )
        sources, targets = ids[np.array(edges, np.int64).reshape(-1, 2).T]
        return pa.table({"source": sources, "target": targets})

    return (
        members.select(*tile_key, "doc_id", "component_id")
        .join(sets.select("doc_id", "size", "shared", "matches"), "doc_id")
        .groupBy(*tile_key)
        .applyInArrow(join_tile, "source long, target long")
    )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))
