"""Queries that run each operator with production parameters. Each takes `(spark, data_dir)`.

A query that can be expressed in SQL is followed by a `<NAME>_SQL` constant: an unoptimized DuckDB
reference implementation that the tests compare it against.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm import tables
from ebbwatch.llm.byte_bpe import decode_ids, encode_documents
from ebbwatch.llm.chat import format_chats
from ebbwatch.llm.embedding_dedup import find_embedding_duplicates
from ebbwatch.llm.exact_dedup import find_exact_duplicates
from ebbwatch.llm.jaccard_join import cluster_similar_documents
from ebbwatch.llm.language import LanguageModel, identify_language
from ebbwatch.llm.line_dedup import remove_repeated_lines
from ebbwatch.llm.packing import tokenize_into_pieces, pack_pieces
from ebbwatch.llm.quality import (
    CLEAN,
    fit_quality_model,
    labels_to_grades,
    score_quality,
)
from ebbwatch.llm.rank_file import RankFile
from ebbwatch.llm.sharding import write_shards
from ebbwatch.llm.token_ids import get_vocabulary_path
from ebbwatch.sources.workspace import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
N_SHARDS = 24

_RECORD_HEADER_BYTES = 8


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that appear earlier in the corpus."""
    return remove_repeated_lines(tables.read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's position."""
    return pack_pieces(
        tokenize_with_checksums(
            tables.read_repartitioned_documents(spark, data_dir)
        ).drop("ids")
    )


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Split documents into pieces with the word tokenizer and checksum each piece's token ids."""
    pieces = tokenize_into_pieces(docs, get_vocabulary_path(WORD_TOKENIZER))
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return cluster_similar_documents(tables.read_documents(spark, data_dir))


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster at a cosine similarity threshold of 0.9."""
    return find_embedding_duplicates(tables.read_embeddings(spark, data_dir))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shuffled corpus as 24 shards balanced by row count and return their manifest.

    The `law` column names the balancing strategy. With row-count balancing, adding a shard
    reassigns rows across all shards, so `grown_shard` (a row's shard after adding one) is null.
    """
    path = f"{create_scratch_folder(spark, 'shards')}/corpus"
    return (
        write_shards(tables.read_documents(spark, data_dir), path, N_SHARDS)
        .withColumn("content", F.coalesce("text", F.lit("")).cast("binary"))
        .select(
            "doc_id",
            (F.octet_length("content").cast("long") + _RECORD_HEADER_BYTES).alias(
                "size"
            ),
            F.crc32("content").alias("text_crc32"),
            F.lit("rows").alias("law"),
            "shard",
            "slot",
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and pick one to keep per group."""
    return find_exact_duplicates(tables.read_documents(spark, data_dir))


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH compact AS (
    SELECT doc_id, coalesce(length(text), 0) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM compact
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels, then score each document's expected grade and `CLEAN` probability."""
    docs = tables.read_repartitioned_documents(spark, data_dir)
    model = fit_quality_model(
        docs, labels_to_grades(tables.read_labels(spark, data_dir))
    )
    scored = score_quality(docs, model, min_grade=CLEAN)
    return scored.select("doc_id", "expected_grade", "tail_probability", "kept")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as valid ChatML, with the spans to train on."""
    return format_chats(tables.read_conversations(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% `held_out` split from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = tables.read_repartitioned_documents(spark, data_dir).withColumn(
        "held_out", held_out
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level token ids and their decoded bytes."""
    ranks = RankFile(get_vocabulary_path(BYTE_RANKS))
    encoded = encode_documents(
        tables.read_repartitioned_documents(spark, data_dir), ranks
    )
    return decode_ids(encoded, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
