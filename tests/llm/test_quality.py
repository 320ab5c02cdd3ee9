"""Tests for the quality classifier on held-out data and its ordinal regression on a known model."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbwatch.llm import tables
from ebbwatch.llm.arrays import Ragged
from ebbwatch.llm.ordinal import OrdinalModel
from ebbwatch.llm.quality import (
    CLEAN,
    JUNK,
    TOXIC,
    fit_quality_model,
    labels_to_grades,
    filter_high_quality,
    score_quality,
)
from ebbwatch.llm.queries import quality_scores
from ebbwatch.sources.tables import create_small_df
from tests.comparing import assert_same_rows, assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    make_dirty_df,
)

RATING_SCHEMA = "doc_id long, grade int"


def test_grades_and_filters_held_out_documents(spark, large_dir):
    docs = tables.read_documents(spark, large_dir)
    ratings = labels_to_grades(tables.read_labels(spark, large_dir))
    model = fit_quality_model(docs, ratings.where("doc_id % 4 != 0"))
    held_out = docs.join(ratings.where("doc_id % 4 = 0"), "doc_id")
    scored = score_quality(held_out, model).select("grade", "expected_grade", "kept")
    means = scored.toArrow().to_pandas().groupby("grade").mean()
    assert (
        means.kept[CLEAN] > 0.99 and means.kept[TOXIC] < 0.2 and means.kept[JUNK] < 0.02
    )
    assert means.expected_grade.tolist() == pytest.approx(
        [JUNK, TOXIC, CLEAN], abs=0.35
    )


def test_generalizes_to_unseen_forms_of_toxic_stem(spark):
    # "grobl" is a synthetic toxic stem. Each document that contains it uses a unique suffix.
    rng = random.Random(2)
    texts = [
        random_text(rng, 40) + ("" if n % 5 else f" grobl{chr(0x100 + n)}")
        for n in range(400)
    ]
    grades = [(n, CLEAN if n % 5 else TOXIC) for n in range(200)]
    docs = make_documents_df(spark, texts)
    model = fit_quality_model(docs, create_small_df(spark, grades, RATING_SCHEMA))
    filtered = filter_high_quality(docs.where("doc_id >= 200"), model).select("doc_id")
    assert_same_rows(filtered, [(n,) for n in range(200, 400) if n % 5])


def test_fit_is_independent_of_partitioning(spark, small_dir):
    docs = tables.read_documents(spark, small_dir)
    ratings = labels_to_grades(tables.read_labels(spark, small_dir))
    first, second = (
        fit_quality_model(df, ratings) for df in (docs, docs.repartition(5))
    )
    assert np.array_equal(first.weights, second.weights) and first.weights.any()


def test_every_sample_document_gets_consistent_scores(spark, small_dir, sample_texts):
    scores = quality_scores(spark, small_dir).toArrow().to_pandas()
    assert sorted(scores.doc_id) == sorted(sample_texts)
    assert scores.tail_probability.between(0, 1).all()
    assert (scores.expected_grade >= 2 * scores.tail_probability - 1e-9).all()
    assert (scores.kept == (scores.tail_probability >= 0.5)).all()
    assert 0.65 < scores.kept.mean() < 0.9


def test_fit_recovers_parameters_of_known_four_grade_model():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.5, 0.5, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    feature_matrix = rng.random((40_000, 4)) < [0.5, 0.2, 0.7, 0.4]
    grades = 10.0 * np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=40_000)
    )
    features = Ragged.of_lengths(
        np.nonzero(feature_matrix)[1], feature_matrix.sum(axis=1)
    )
    model = OrdinalModel.fit(features, grades, n_features=5, penalty=0.1)
    assert model.grades.tolist() == [0, 10, 20, 30]
    assert model.weights == pytest.approx([*weights, 0], abs=0.07)
    assert model.thresholds == pytest.approx(thresholds, abs=0.07)
    assert model.probabilities(features).sum(axis=1) == pytest.approx(1)


def test_label_flags_map_to_grades(spark):
    flags = [(0, 0), (0, 1), (0, None), (1, 1), (1, 0), (1, None), (None, 0)]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(flags)]
    labels = create_small_df(spark, rows, "doc_id long, quality int, toxic int")
    grades = [JUNK, JUNK, JUNK, TOXIC, CLEAN, None, None]
    assert_same_rows(labels_to_grades(labels), list(enumerate(grades)))


def test_dirty_input_gets_one_score_per_row(spark):
    training_docs = make_documents_df(
        spark, ["two fine words"] * 20 + ["1234 !!! ###"] * 20 + [None, "unrated"]
    )
    grades = [
        *((n, 5) for n in range(41)),
        *((n, 1) for n in range(20, 41)),
        (3, None),
        (99, 0),
    ]
    model = fit_quality_model(
        make_dirty_df(training_docs),
        create_small_df(spark, [*grades, (None, 7)], RATING_SCHEMA),
    )
    assert model.grades.tolist() == [1, 5]

    docs = make_dirty_df(make_documents_df(spark, EDGE_CASE_TEXTS))
    scored = score_quality(docs, model)
    assert_same_table(
        scored.drop("expected_grade", "tail_probability", "kept"), docs.drop("kept")
    )
    predictions = {row.text: (row.expected_grade, row.kept) for row in scored.collect()}
    assert (
        predictions[None] == predictions[""] == predictions[" \t\r\n\v\f"] == (1, False)
    )
    assert predictions["two  words"][1] and not predictions["1234 !!! ..."][1]
    kept_texts = [text for text, (_, is_kept) in predictions.items() if is_kept]
    assert_same_table(
        filter_high_quality(docs, model), docs.where(F.col("text").isin(kept_texts))
    )
    assert score_quality(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "grades, verdict", [([], (None, None)), ([(0, 3)], (3.0, 1.0))]
)
def test_model_with_fewer_than_two_grades_keeps_documents(spark, grades, verdict):
    docs = make_documents_df(spark, ["some text"])
    model = fit_quality_model(docs, create_small_df(spark, grades, RATING_SCHEMA))
    assert_same_rows(score_quality(docs, model), [(0, "some text", *verdict, True)])


@pytest.mark.parametrize("bound", [{"max_examples": 4}, {"max_example_bytes": 45}])
def test_training_sample_respects_size_limits(spark, bound):
    ratings = create_small_df(spark, [(n, n) for n in range(30)], RATING_SCHEMA)
    model = fit_quality_model(
        make_documents_df(spark, ["ten bytes."] * 30), ratings, **bound
    )
    assert len(model.grades) == 4
