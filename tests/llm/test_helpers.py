"""Test shared helpers: group totals, unique ids, connected components, word hashes and the CLI."""

import random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbwatch.llm.__main__ import main
from ebbwatch.llm.components import connected_components
from ebbwatch.llm.groups import select_texts_by_unique_id, with_group_totals
from ebbwatch.llm.words import shingle_hashes, word_hashes
from ebbwatch.sources.tables import create_small_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import reference_connected_components
from tests.llm.properties import deterministic_settings


def test_group_totals_are_added_to_every_row_without_partition_skew(spark, as_if_large):
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    totals_df = with_group_totals(
        skewed_df, ["key"], ["id"], size=F.count("*"), last=F.max("id")
    )
    expected = [(i, i, 1, i) if i % 2 else (0, i, 3000, 5998) for i in range(6000)]
    assert_same_rows(totals_df, expected)
    partition_counts_df = totals_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 1200


def test_duplicate_ids_keep_max_text(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c"), (3, "d")]
    docs_df = create_small_df(spark, rows, "doc_id int, text string")
    assert_same_rows(
        select_texts_by_unique_id(docs_df), [(1, "b"), (2, None), (3, "d")]
    )


def test_connected_components_on_chains_stars_and_random_edges(spark):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(100, 160), 60)
    edges = [
        *((node, node + 1) for node in range(-30, 30)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        *((rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)),
        *[(600, 600), (601, 602), (602, 601), (2**63 - 1, -(2**63))],
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_small_df(spark, edges, "source long, target long")
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


@deterministic_settings
@given(
    st.lists(st.none() | st.text("aAbé\x00 \n", max_size=40), max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashes_match_iff_shingles_are_equal(texts, shingle_size):
    hashes = shingle_hashes(word_hashes(pa.array(texts, pa.string())), shingle_size)
    pairs = set()
    for row_index, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles = [tuple(words[start : start + shingle_size]) for start in starts]
        pairs.update(zip(shingles, hashes[row_index].tolist(), strict=True))
    assert (
        len(pairs) == len(dict(pairs)) == len({hash_value for _, hash_value in pairs})
    )


def test_cli_writes_query_result(spark, small_dir, sample_texts, tmp_path):
    main(["exact_duplicate_groups", small_dir, f"{tmp_path}/groups"])
    assert spark.read.parquet(f"{tmp_path}/groups").count() == len(sample_texts)
