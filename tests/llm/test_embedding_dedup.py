"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from ebbwatch.llm.embedding_dedup import find_embedding_duplicates
from ebbwatch.llm.hnsw import Graph
from ebbwatch.llm.queries import embedding_classes
from ebbwatch.llm.vector_shard import INITIAL_BEAM_WIDTH, VectorShard, normalize_vectors
from ebbwatch.sources.tables import create_small_df, table_path
from tests.comparing import assert_same_rows, assert_same_table, to_sorted_rows
from tests.llm.corpus import reference_connected_components, make_dirty_df


def make_embeddings_df(spark, vectors):
    return create_small_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )


def brute_force(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_sample_embeddings_match_brute_force(spark, small_dir):
    table = pq.read_table(table_path(small_dir, "embeddings")).sort_by("vec_id")
    expected = brute_force(np.array(table["embedding"].to_pylist()))
    assert_same_rows(embedding_classes(spark, small_dir), expected)


def test_finds_pairs_clusters_and_exact_duplicates_without_false_positives(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((2000, 32))
    near_threshold = base_vectors[:600] + 0.45 * rng.standard_normal((600, 32))
    dense_cluster = base_vectors[700] + 0.05 * rng.standard_normal((900, 32))
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, 7 * near_threshold, dense_cluster, *[base_vectors[:2]] * 150]
        )
    )

    result_df = find_embedding_duplicates(make_embeddings_df(spark, vectors.tolist()))
    actual = np.array(sorted(to_sorted_rows(result_df)))
    expected = np.array(brute_force(vectors))
    is_pair = expected[:, 1] == 1
    assert (actual[:, 1] <= expected[:, 1]).all() and actual[:, 1].sum() % 2 == 0
    assert (expected[actual[:, 2], 2] == expected[:, 2]).all()
    assert is_pair.sum() > 500 and actual[is_pair, 1].mean() >= 0.99
    assert actual[:, 1].sum() >= 0.999 * expected[:, 1].sum()


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    similar = [[1.0, 0.0], [1.0, -0.0], [1e300, 1e299], [1e-320, 0.0]]
    others = [[-1.0, 0.0], [1.0, 0.0, 0.0], [2.0], [3.0]]
    result_df = find_embedding_duplicates(
        make_dirty_df(make_embeddings_df(spark, invalid + similar + others), "vec_id")
    )
    assert_same_rows(
        result_df,
        [
            *((vec_id, 0, vec_id, True) for vec_id in [*range(12), 16, 17]),
            *((vec_id, 3, 12, vec_id == 12) for vec_id in range(12, 16)),
            *((vec_id, 1, 18, vec_id == 18) for vec_id in (18, 19)),
        ],
    )


def test_threshold_uses_double_precision_and_clustering_is_transitive(spark):
    angles = np.cumsum([0, *np.arccos([0.9 + 1e-12, 0.9 + 1e-12, 0.9 - 1e-12])])
    embeddings_df = make_embeddings_df(
        spark, np.column_stack([np.cos(angles), np.sin(angles)]).tolist()
    )
    result_df = find_embedding_duplicates(embeddings_df, min_shards=2)
    assert_same_rows(
        result_df,
        [(0, 1, 0, True), (1, 2, 0, False), (2, 1, 0, False), (3, 0, 3, True)],
    )
    assert_same_table(
        find_embedding_duplicates(embeddings_df.limit(0)), result_df.limit(0)
    )


@pytest.fixture(scope="module")
def shard():
    vectors = np.random.default_rng(2).standard_normal((6000, 64))
    return VectorShard(vectors, Graph.build(normalize_vectors(vectors)))


def test_audit_widens_beam_for_high_recall_on_unseen_queries(shard):
    noise = np.random.default_rng(3).standard_normal((1000, 64))
    assert shard.audit(noise, 0.7, min_recall=0.1).beam == INITIAL_BEAM_WIDTH
    audit = shard.audit(noise, 0.7, min_recall=0.98)
    assert INITIAL_BEAM_WIDTH < audit.beam < 200 and audit.recall >= 0.98

    matches = shard.links(shard.vectors[1000:2000] + 0.6 * noise, 0.7, audit.beam)
    assert (
        sum((nodes == query_indices + 1000).sum() for query_indices, nodes in matches)
        >= 950
    )


def test_graph_restores_layers_from_stored_links(shard):
    restored = Graph.of_links(shard.graph.vectors, shard.graph.links)
    assert [len(layer) for layer in restored.layers] == [6000, 375, 23, 1]
    assert all(layer.max() < len(layer) for layer in restored.layers)
    assert all(map(np.array_equal, restored.layers, shard.graph.layers))
