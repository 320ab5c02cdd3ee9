"""Tests for operators that adapt their plan to large inputs and hot keys."""

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbwatch.operators.journeys import add_lookback_counts
from ebbwatch.operators.ordering import add_row_numbers, add_running_totals
from ebbwatch.operators.skew import Lookup, build_hot_key_predicate, join_lookup
from ebbwatch.sources.tables import create_small_df
from tests.comparing import assert_same_rows, assert_same_table

few_examples = hypothesis_settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, half with key 0 and the rest with unique keys."""
    return spark.range(6000).selectExpr(
        "id AS event_id", "int(if(id % 2 = 0, 0, id)) AS key"
    )


def test_hot_key_predicate_matches_only_frequent_keys(skewed, as_if_large):
    hot_key_df = skewed.filter(build_hot_key_predicate(skewed, ["key"]))
    assert_same_rows(hot_key_df.select("key").distinct(), [(0,)])
    assert build_hot_key_predicate(skewed, ["event_id"]) is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(
    spark, skewed, as_if_large, how
):
    lookup_df = spark.range(0, 6000, 3).selectExpr("id AS key", "string(id) AS name")
    joined_df = join_lookup(skewed, Lookup.compute(lookup_df), ["key"], how)
    assert_same_table(joined_df, skewed.join(lookup_df, "key", how))
    assert largest_partition_share(joined_df) < 0.3


def test_lookup_size_includes_string_bytes(spark):
    lookup_df = create_small_df(spark, [("x" * 5000,), (None,)], "name string")
    assert Lookup.measure(lookup_df).n_bytes > 5000


def test_row_numbering_distributes_hot_key_across_partitions(skewed, as_if_large):
    numbered_df = add_row_numbers(skewed, ["key"], [F.desc("event_id")]).filter(
        "key = 0"
    )
    expected = [(5998 - 2 * i, 0, i + 1) for i in range(3000)]
    assert_same_rows(numbered_df, expected)
    assert largest_partition_share(numbered_df.filter("position > 0")) < 0.6


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.integers(-5, 5)), min_size=12
    )
)
def test_running_totals_match_python_reference(spark, as_if_large, entries):
    rows = [(key, i, amount) for i, (key, amount) in enumerate(entries)]
    totals_by_key = defaultdict(int)
    running_totals = []
    for key, _, amount in rows:
        totals_by_key[key] += amount
        running_totals.append(totals_by_key[key])
    df = create_small_df(spark, rows, "key string, place int, amount int")
    assert_same_rows(
        add_running_totals(df, ["key"], ["place"], ["amount"]),
        [
            (*row, total, totals_by_key[row[0]])
            for row, total in zip(rows, running_totals)
        ],
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(1, 2), st.sampled_from("ab"), st.integers(0, 30)),
        min_size=20,
    )
)
def test_lookback_counts_match_brute_force(spark, page_views):
    anchors = [(user, ts) for user in (1, 2, 3) for ts in range(40)]

    def count(user: int, ts: int, page: str) -> int:
        return sum(
            view[:2] == (user, page) and 0 < ts - view[2] <= 7 for view in page_views
        )

    actual = add_lookback_counts(
        create_small_df(spark, anchors, "user_id int, ts bigint"),
        create_small_df(spark, page_views, "user_id int, page string, ts bigint"),
        {"n_a": "a", "n_b": "b"},
        window_ms=7,
    )
    assert_same_rows(
        actual, [(*row, count(*row, "a"), count(*row, "b")) for row in anchors]
    )
