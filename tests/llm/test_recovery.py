"""Tests that every operator returns the same rows when executors are lost during execution."""

import pytest

from ebbwatch.llm import queries
from tests.comparing import assert_same_table
from tests.faults import losing_executors


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.packed_pieces,
        queries.near_duplicate_classes,
        queries.embedding_classes,
        queries.shard_manifest,
        queries.exact_duplicate_groups,
        queries.quality_scores,
        queries.formatted_chats,
        queries.predicted_languages,
        queries.token_round_trip,
    ],
)
def test_results_are_unchanged_after_losing_shuffle_output_and_caches(
    spark, tiny_dir, query
):
    expected = query(spark, tiny_dir).toArrow()
    with losing_executors(spark) as affected_jobs:
        assert_same_table(query(spark, tiny_dir), expected)
    assert affected_jobs and len(expected)
