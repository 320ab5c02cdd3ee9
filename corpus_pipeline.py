"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the input table directory. Every stage except the last filters documents without modifying them.
"""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.llm import tables
from ebbwatch.llm.exact_dedup import drop_exact_duplicates
from ebbwatch.llm.jaccard_join import drop_near_duplicates
from ebbwatch.llm.language import LanguageModel, filter_identified_documents
from ebbwatch.llm.packing import pack_pieces
from ebbwatch.llm.quality import (
    CLEAN,
    fit_quality_model,
    labels_to_grades,
    filter_high_quality,
)
from ebbwatch.llm.queries import tokenize_with_checksums
from ebbwatch.sources.workspace import spill


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the labels and drop documents more likely to be junk or toxic than clean."""
    model = fit_quality_model(docs, labels_to_grades(tables.read_labels(spark, sf_dir)))
    return filter_high_quality(docs, model, min_grade=CLEAN)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently identified as one of the corpus languages."""
    return filter_identified_documents(docs, LanguageModel.fit(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical after whitespace normalization."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, at a Jaccard similarity threshold of 0.8."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack each piece, with its `ids`, into a 2048-token sequence."""
    return pack_pieces(tokenize_with_checksums(docs))


PIPELINE_STAGES = [
    ("quality", filter_by_quality),
    ("language", filter_by_language),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing each result as Parquet to the shared directory."""
    df = tables.read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        df = spill(stage(spark, df, sf_dir), name)
    return df
