"""Tests that each pipeline stage removes its injected document and retains clean documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ebbwatch.llm import tables
from ebbwatch.llm.packing import assemble_sequences
from ebbwatch.sources.tables import table_path
from ebbwatch.sources.workspace import spill
from tests.llm.corpus import make_documents_df, replace_random_words

# IDs of the synthetic documents that the first four stages must remove, in stage order.
JUNK, FOREIGN, COPY, NEAR_COPY = range(10**6, 10**6 + 4)


def collect_doc_ids(df) -> set[int]:
    return set(df.select("doc_id").toArrow()["doc_id"].to_pylist())


def test_each_stage_removes_its_injected_document(spark, small_dir, sample_texts):
    clean_ids = collect_doc_ids(
        tables.read_labels(spark, small_dir).filter("quality = 1 AND toxic = 0")
    )
    text = next(
        sample_texts[n] for n in sorted(clean_ids) if len(sample_texts[n]) > 2000
    )
    injected_texts = {
        JUNK: "BUY!! NOW!! " * 200,
        FOREIGN: text.translate({letter: 0x3D0 + letter for letter in range(97, 123)}),
        COPY: text.replace(" ", "", 1),
        NEAR_COPY: replace_random_words(random.Random(1), text, 1),
    }
    docs = tables.read_documents(spark, small_dir)
    docs = docs.unionByName(
        make_documents_df(spark, injected_texts), allowMissingColumns=True
    )
    expected_dtypes = docs.dtypes

    for (name, stage), target_id in zip(
        corpus_pipeline.PIPELINE_STAGES, injected_texts
    ):
        filtered = spill(stage(spark, docs, small_dir), name)
        assert filtered.dtypes == expected_dtypes and filtered.exceptAll(docs).isEmpty()
        assert collect_doc_ids(filtered) & set(injected_texts) == set(
            range(target_id + 1, NEAR_COPY + 1)
        ), name
        if target_id <= FOREIGN:
            assert len(clean_ids & collect_doc_ids(filtered)) >= 0.98 * len(
                clean_ids
            ), name
        docs = filtered
    assert collect_doc_ids(
        corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, small_dir)
    ) == collect_doc_ids(docs)


@pytest.mark.parametrize("n_rows", [0, 120])
def test_end_to_end_with_nulls_and_duplicates(spark, tiny_dir, tmp_path, n_rows):
    docs = tables.read_documents(spark, tiny_dir).filter(F.col("doc_id") < n_rows)
    columns_with_nulls = {
        c: F.when(F.hash("doc_id", F.lit(c)) % 9 != 0, F.col(c)) for c in docs.columns
    }
    docs = docs.withColumns(columns_with_nulls)
    docs.union(docs).write.parquet(table_path(str(tmp_path), "documents"))
    tables.read_labels(spark, tiny_dir).write.parquet(
        table_path(str(tmp_path), "labels")
    )

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_doc_ids(packed) <= collect_doc_ids(
        docs.dropna(subset=["doc_id", "text"])
    )
    assert (
        packed.filter("piece = 0").count() == len(collect_doc_ids(packed)) >= n_rows / 2
    )
    sequences = assemble_sequences(packed).collect()
    assert sum(len(row.ids) for row in sequences) == 4 * sum(
        row.length for row in packed.collect()
    )
