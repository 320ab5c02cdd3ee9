"""A quality classifier: ordinal regression from hashed text features to graded ratings."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import Ragged
from ebbwatch.llm.groups import select_texts_by_unique_id
from ebbwatch.llm.ordinal import OrdinalModel
from ebbwatch.llm.text_features import N_FEATURES, extract_text_features
from ebbwatch.llm.workers import make_arrow_udf
from ebbwatch.sources.tables import create_small_df

JUNK, TOXIC, CLEAN = 0, 1, 2

# Fixed so that the order of the training examples is the same on any cluster.
_EXAMPLE_PARTITIONS = 8
_PREDICTION_SCHEMA = "struct<expected_grade double, tail_probability double>"


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map the `quality` and `toxic` flags to a `grade`: junk, well formed but toxic, or clean.

    The grade is null if a flag needed to determine it is missing.
    """
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1,
        F.when(F.col("toxic") == 1, TOXIC).when(F.col("toxic") == 0, CLEAN),
    )
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_example_bytes: int = 48 << 20,
    penalty: float = 1.0,
) -> OrdinalModel:
    """Fit a model to `ratings`, which has a `doc_id` and a numeric `grade` (higher is better).

    Training uses the full text of a uniform sample of the rated documents, selected by id hash
    and capped at `max_examples` documents and `max_example_bytes` of text in total. Null grades
    and ratings of unknown documents are ignored. If a document has several ratings, the lowest
    is used.
    """
    spark = docs.sparkSession
    texts = select_texts_by_unique_id(docs).fillna({"text": ""})
    grades = (
        ratings.groupBy("doc_id")
        .agg(F.min("grade").cast("double").alias("grade"))
        .dropna()
    )
    candidates = (
        texts.select("doc_id", F.octet_length("text").alias("n_bytes"))
        .filter(F.col("n_bytes") <= max_example_bytes)
        .join(grades, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        .collect()
    )
    cumulative_bytes = accumulate(row.n_bytes for row in candidates)
    sample = [
        (row.doc_id, row.grade)
        for row, n in zip(candidates, cumulative_bytes)
        if n <= max_example_bytes
    ]

    features_udf = make_arrow_udf(spark, _extract_feature_lists, "array<int>")
    examples = (
        texts.join(
            F.broadcast(create_small_df(spark, sample, "doc_id long, grade double")),
            "doc_id",
        )
        .repartition(_EXAMPLE_PARTITIONS, "doc_id")
        .sortWithinPartitions("doc_id")
        .select("grade", features_udf("text").alias("features"))
        .toArrow()
    )
    return OrdinalModel.fit(
        Ragged.of_lists(examples["features"]),
        examples["grade"].to_numpy(),
        N_FEATURES,
        penalty,
    )


def score_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score the full `text` and add `expected_grade`, `tail_probability` and `kept` columns.

    `tail_probability` is the probability of a grade of at least `min_grade`, which defaults to the
    highest grade seen in training. `kept` is true if that is at least `min_probability`. Null or
    blank texts get the lowest grade and are not kept. A model fitted on no ratings returns null
    for both scores and keeps every non-blank text.
    """
    has_text = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    prediction = F.lit(None).cast(_PREDICTION_SCHEMA)
    if len(model.grades):
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
        grade_cutoff = float(model.grades[-1] if min_grade is None else min_grade)
        predict_udf = make_arrow_udf(
            docs.sparkSession,
            lambda texts: _predict_quality(broadcast_model.value, texts, grade_cutoff),
            _PREDICTION_SCHEMA,
        )
        blank_prediction = F.struct(F.lit(float(model.grades[0])), F.lit(0.0)).cast(
            _PREDICTION_SCHEMA
        )
        prediction = F.when(
            has_text, predict_udf(F.col("text").cast("string"))
        ).otherwise(blank_prediction)
    meets_threshold = prediction["tail_probability"] >= min_probability
    return docs.withColumns(
        {
            "expected_grade": prediction["expected_grade"],
            "tail_probability": prediction["tail_probability"],
            "kept": has_text & F.coalesce(meets_threshold, F.lit(True)),
        }
    )


def filter_high_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the documents that `score_quality` marks as `kept`, with their original columns."""
    wrapped = docs.select("text", F.struct("*").alias("document"))
    scored = score_quality(wrapped, model, min_grade, min_probability)
    return scored.filter("kept").select("document.*")


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return extract_text_features(texts).to_arrow().cast(pa.list_(pa.int32()))


def _predict_quality(
    model: OrdinalModel, texts: pa.Array, min_grade: float
) -> pa.StructArray:
    probabilities = model.probabilities(extract_text_features(texts))
    tail_probability = (
        probabilities[:, model.grades >= min_grade].sum(axis=1).clip(0, 1)
    )
    expected_grade = (probabilities * model.grades).sum(axis=1)
    return pa.StructArray.from_arrays(
        [expected_grade, tail_probability], ["expected_grade", "tail_probability"]
    )
