"""Tests for sharding: Fisher-Yates correctness, shard balance and lossless writes."""

import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ebbwatch.llm.queries import shard_manifest
from ebbwatch.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from ebbwatch.sources.tables import create_small_df
from tests.comparing import assert_same_rows, assert_same_table, to_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_dirty_df


def assert_balanced_and_contiguous(sharded, n_shards: int) -> None:
    assignments = to_sorted_rows(sharded.select("shard", "slot"))
    counts = Counter(shard for shard, _ in assignments)
    sizes = [counts[shard] for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, n in enumerate(sizes) for slot in range(n)
    ]


def test_sample_corpus_manifest_is_balanced_and_complete(
    spark, small_dir, sample_texts
):
    manifest = shard_manifest(spark, small_dir)
    assert_balanced_and_contiguous(manifest, 24)
    encoded_texts = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    assert_same_rows(
        manifest.drop("shard", "slot"),
        [
            (n, len(text) + 8, zlib.crc32(text), "rows", None)
            for n, text in encoded_texts.items()
        ],
    )


def test_fisher_yates_expression_matches_reference_loop(spark):
    rng = random.Random(1)
    exhaustive_draws = [list(draws) for draws in product(*map(range, range(1, 6)))]
    long_draws = [
        [rng.randint(0, i) for i in range(20_000)],
        [0, *range(999)],
        [0] * 999,
    ]
    expected = []
    for draws in [[0], *exhaustive_draws, *long_draws]:
        values = list(range(len(draws)))
        for i, j in enumerate(draws):
            values[i], values[j] = values[j], values[i]
        expected.append((draws, values))
    df = create_small_df(spark, [row[:1] for row in expected], "draws array<int>")
    assert_same_rows(df.withColumn("values", fisher_yates(F.col("draws"))), expected)


def test_shuffle_is_well_mixed_and_deterministic_per_seed(spark):
    docs = make_documents_df(spark, ["copy"] * 1000 + [str(n) for n in range(2000)])
    sharded = shuffle_into_shards(docs, 6, seed=1, bucket_bytes=50_000)
    assert_balanced_and_contiguous(sharded, 6)
    assert_same_table(shuffle_into_shards(docs.repartition(7), 6, 1, 50_000), sharded)

    def collect_positions(df) -> np.ndarray:
        return np.array(
            sorted(to_sorted_rows(df.selectExpr("doc_id", "shard * 500 + slot")))
        )[:, 1]

    first = collect_positions(sharded)
    second = collect_positions(shuffle_into_shards(docs, 6, 2, 50_000))
    correlations = np.corrcoef([np.arange(3000), first, second, np.roll(first, 1)])
    assert abs(correlations - np.eye(4)).max() < 0.07
    assert np.bincount(first[:1000] // 500) == pytest.approx([1000 / 6] * 6, rel=0.25)


def test_heavily_duplicated_row_is_distributed_evenly(spark):
    docs = spark.range(3000).selectExpr(
        "if(id < 2000, NULL, id) AS doc_id", "'text' AS text"
    )
    sharded = shuffle_into_shards(docs, 6, bucket_bytes=50_000)
    assert_balanced_and_contiguous(sharded, 6)
    duplicates_per_shard = (
        sharded.where("doc_id IS NULL").groupBy("shard").count().toArrow()["count"]
    )
    assert duplicates_per_shard.to_pylist() == pytest.approx([2000 / 6] * 6, rel=0.15)


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS, ["one"], []], ids=["odd", "few", "empty"]
)
def test_writes_all_rows_in_slot_order(spark, tmp_path, texts):
    docs = make_dirty_df(make_documents_df(spark, texts))
    written = write_shards(docs, f"{tmp_path}/shards", 4, bucket_bytes=100_000)
    assert_same_table(written.drop("shard", "slot"), docs.drop("shard", "slot"))
    assert_balanced_and_contiguous(written, 4)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        assert (np.diff(pq.ParquetFile(file).read(["slot"])["slot"]) == 1).all()


def test_physical_plan_has_no_python_operators(spark, capsys):
    shuffle_into_shards(make_documents_df(spark, ["a", "b"]), 2).explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
