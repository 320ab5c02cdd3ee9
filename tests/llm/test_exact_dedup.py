"""Test exact deduplication against reference SQL, and the quotient filter against a `Counter`."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbwatch.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from ebbwatch.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from ebbwatch.llm.quotient_filter import QuotientFilter
from tests.comparing import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_dirty_df,
    with_clashing_columns,
)
from tests.llm.properties import deterministic_settings


def run_reference_sql(texts: dict) -> pa.Table:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    with duckdb.connect() as connection:
        connection.register(
            "documents", pa.table([list(texts), list(texts.values())], schema)
        )
        return connection.sql(EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()


def test_sample_corpus_matches_reference_sql(spark, small_dir, sample_texts):
    assert_same_table(
        exact_duplicate_groups(spark, small_dir), run_reference_sql(sample_texts)
    )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS * 2, []], ids=["odd", "empty"])
def test_dirty_input_matches_reference_sql(spark, texts):
    result_df = find_exact_duplicates(make_dirty_df(make_documents_df(spark, texts)))
    assert_same_table(result_df, run_reference_sql(dict(enumerate(texts))))


@pytest.mark.parametrize("bits", [1, 9, 60])
def test_fingerprint_collisions_are_resolved_by_byte_comparison(
    spark, as_if_large, bits
):
    texts = dict(
        enumerate(["a crowd"] * 300 + [f"text {i // 2}" for i in range(200)] + [*"abc"])
    )
    assert_same_table(
        find_exact_duplicates(make_documents_df(spark, texts), bits),
        run_reference_sql(texts),
    )


def test_keeps_longest_duplicate_and_preserves_columns(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, ["ab", "a b", "a\tb", "AB", "a b"])
    )
    assert_same_table(
        drop_exact_duplicates(docs_df.union(docs_df)),
        docs_df.filter("doc_id IN (1, 3, 4)"),
    )


@deterministic_settings
@given(st.sampled_from([0, 3, 8, 20, 63]), st.data())
def test_merging_serialized_filters_preserves_exact_counts(bits, data):
    fingerprints = st.integers(0, 2**bits - 1) | st.integers(
        max(0, 2**bits - 9), 2**bits - 1
    )
    partitions = data.draw(
        st.lists(st.lists(fingerprints, max_size=40), min_size=1, max_size=4)
    )
    arrays = [np.array(partition, np.int64) for partition in partitions]
    serialized = [
        QuotientFilter.of(array, np.ones_like(array), bits).to_bytes()
        for array in arrays
    ]
    merged = QuotientFilter.merge(map(QuotientFilter.from_bytes, serialized), bits)
    assert list(zip(*merged.items())) == sorted(Counter(sum(partitions, [])).items())


def test_serialized_filter_is_smaller_than_raw_fingerprints():
    fingerprints = np.random.default_rng(1).integers(0, 2**40, 60_000)
    serialized = QuotientFilter.of(
        fingerprints, np.ones_like(fingerprints), 40
    ).to_bytes()
    assert len(serialized) < 0.8 * 5 * len(fingerprints)
