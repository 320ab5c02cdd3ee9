"""Tests for the Jaccard similarity join against a brute-force comparison of all shingle sets."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbwatch.llm.arrays import Ragged
from ebbwatch.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from ebbwatch.llm.prefix_filter import (
    Threshold,
    choose_match_counts,
    find_spanning_links,
)
from ebbwatch.llm.queries import near_duplicate_classes
from tests.comparing import assert_same_rows, assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
    reference_connected_components,
    make_dirty_df,
    with_clashing_columns,
)
from tests.llm.properties import deterministic_settings


def similar_pairs(sets: dict[int, set], similarity: str) -> list[tuple[int, int]]:
    threshold = Fraction(similarity)
    return [
        (a, b)
        for a, b in combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= threshold * len(sets[a] | sets[b])
    ]


def brute_force(
    texts: dict, similarity: str = "0.8", shingle_size: int = 5
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    components = reference_connected_components(
        shingle_sets, similar_pairs(shingle_sets, similarity)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    ]


def test_sample_corpus_matches_brute_force(spark, small_dir, sample_texts):
    assert_same_rows(
        near_duplicate_classes(spark, small_dir), brute_force(sample_texts)
    )


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS * 2, [None, " "], []], ids=["odd", "blank", "empty"]
)
def test_dirty_input_matches_brute_force(spark, texts):
    result = cluster_similar_documents(
        make_dirty_df(make_documents_df(spark, texts)), block_bytes=20_000
    )
    assert_same_rows(result, brute_force(dict(enumerate(texts))))


def test_threshold_is_inclusive_and_first_document_per_cluster_is_kept(spark):
    texts = {
        5: "a b c d e f g h",
        3: "A b c d e f g h i",
        7: "a b c d e f g",
        9: "a b c d e f",
    }
    docs = with_clashing_columns(make_documents_df(spark, texts))
    assert_same_table(
        drop_near_duplicates(docs.union(docs)), docs.filter("doc_id != 5")
    )


def test_clusters_spanning_many_tiles_match_brute_force(spark, as_if_large):
    rng = random.Random(4)
    dense_base = random_text(rng, 150)
    sparse_base = random_text(rng, 150)
    chain = [random_text(rng, 60)]
    for _ in range(15):
        chain.append(replace_random_words(rng, chain[-1], 1))
    # These share most shingles, but few pairs meet the threshold, so no leader can connect them all.
    sparse_variants = [replace_random_words(rng, sparse_base, 2) for _ in range(60)]
    texts = [
        *(replace_random_words(rng, dense_base, 1) for _ in range(80)),
        *[dense_base] * 40,
        *sparse_variants,
        *chain,
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = cluster_similar_documents(
        make_documents_df(spark, texts), block_bytes=20_000, tile_documents=12
    )
    assert_same_rows(result, brute_force(texts))


def test_custom_threshold_and_shingle_size_on_small_vocabulary(spark):
    rng = random.Random(5)
    texts = {n: " ".join(rng.choices("abcde", k=rng.randrange(14))) for n in range(150)}
    result = cluster_similar_documents(
        make_documents_df(spark, texts), 0.6, 2, block_bytes=2000
    )
    assert_same_rows(result, brute_force(texts, "0.6", 2))


def test_prefixes_extend_only_while_posting_lists_are_short():
    all_rare = np.full(100, 2)
    rare_then_common = np.append(np.full(23, 2), np.full(77, 10**6))
    frequencies = Ragged.of_lengths(
        np.concatenate([all_rare, rare_then_common]), [100, 100]
    )
    rare_matches, mixed_matches = choose_match_counts(
        np.array([100, 100]), frequencies, Threshold.of(0.8)
    )
    assert rare_matches > mixed_matches == 3


@deterministic_settings
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=14),
    st.sampled_from(["0.5", "0.8", "1"]),
    st.integers(1, 6),
)
def test_spanning_links_preserve_components_for_any_match_count(
    sets, similarity, matches
):
    sets, threshold = dict(enumerate(sorted(sets, key=len))), Threshold.of(
        float(similarity)
    )
    sizes = np.array([len(tokens) for tokens in sets.values()])
    shared_tokens = Ragged.of_lengths(
        np.concatenate([sorted(tokens) for tokens in sets.values()]), sizes
    )
    match_counts = np.minimum(matches, threshold.least_overlap(sizes))
    links = find_spanning_links(
        sizes, shared_tokens, match_counts, np.arange(len(sets)), threshold
    )
    expected = similar_pairs(sets, similarity)
    assert {(b, a) for a, b in links} <= set(expected)
    assert reference_connected_components(
        sets, links
    ) == reference_connected_components(sets, expected)
