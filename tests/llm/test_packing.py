"""Tests for sequence packing: tokenizer parity, sequence validity and packing efficiency."""

import math
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ebbwatch.llm.bin_search import assign_bins
from ebbwatch.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from ebbwatch.llm.queries import WORD_TOKENIZER, packed_pieces
from ebbwatch.llm.text_encoder import text_encoder
from ebbwatch.llm.token_ids import PieceCache, pack_ids, get_vocabulary_path
from ebbwatch.sources.tables import create_small_df
from tests.comparing import assert_same_rows, assert_same_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_dirty_df
from tests.llm.properties import deterministic_settings

PIECE_COLUMNS = ("doc_id", "piece", "start", "length")


def reference_pieces(texts: dict, tokenizer_name: str, max_tokens: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    rows = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), max_tokens):
            piece = ids[start : start + max_tokens]
            rows.append(
                (doc_id, start // max_tokens, start, len(piece), piece.tobytes())
            )
    return rows


def count_excess_sequences(packed, capacity: int) -> int:
    """Assert sequences are contiguous and within capacity; return the count above the lower bound."""
    rows = packed.select("sequence_id", "offset", "length").toArrow().to_pandas()
    rows = rows.sort_values("offset")
    end_offsets = rows.groupby("sequence_id").length.cumsum()
    assert (end_offsets - rows.length == rows.offset).all() and (
        end_offsets <= capacity
    ).all()
    return rows.sequence_id.nunique() - math.ceil(rows.length.sum() / capacity)


def test_sample_corpus_matches_tokenizer_and_packs_near_optimally(
    spark, small_dir, sample_texts
):
    packed = packed_pieces(spark, small_dir)
    expected = reference_pieces(sample_texts, WORD_TOKENIZER, 2048)
    assert_same_rows(
        packed.select(*PIECE_COLUMNS, "ids_crc32"),
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    assert count_excess_sequences(packed, 2048) <= 1


@pytest.mark.parametrize("tokenizer", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_texts_are_split_and_assembled_without_token_loss(spark, tokenizer):
    pieces = tokenize_into_pieces(
        make_dirty_df(make_documents_df(spark, EDGE_CASE_TEXTS)),
        get_vocabulary_path(tokenizer),
        100,
    )
    packed = pack_pieces(pieces, capacity=100)
    expected = reference_pieces(dict(enumerate(EDGE_CASE_TEXTS)), tokenizer, 100)
    assert_same_rows(packed.select(*PIECE_COLUMNS, "ids"), expected)
    assert count_excess_sequences(packed, 100) == 0

    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_encoder_fast_paths_match_reference_token_ids():
    rng = random.Random(1)
    tokenizer_json = Path(get_vocabulary_path(WORD_TOKENIZER)).read_text("utf-8")
    alphabet = [*map(chr, range(0x180)), *"the a's RE. " * 40, *"\u0301\u2003ΣΟ漢"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(5000)]
    expected = [
        row[4][:-4]
        for row in reference_pieces(dict(enumerate(texts)), WORD_TOKENIZER, 999)
    ]
    assert text_encoder(tokenizer_json)(pa.array(texts)) == expected


def test_pooled_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [(n, 0, rng.randint(1, 300)) for n in range(4000)]
    pieces = create_small_df(spark, rows, "doc_id long, piece int, length long")
    packed = pack_pieces(pieces, 512, pool_pieces=1000)
    assert count_excess_sequences(packed, 512) <= 4
    assert_same_table(pack_pieces(packed.repartition(5), 512, pool_pieces=1000), packed)


def test_underfilled_sequences_are_merged_across_pools(spark):
    rng = random.Random(4)
    rows = [(n, 0, rng.randint(1, 100)) for n in range(4000)]
    pieces = create_small_df(spark, rows, "doc_id long, piece int, length long")
    packed = pack_pieces(pieces, 512, pool_pieces=200)
    assert_same_rows(packed.select(pieces.columns), rows)
    assert count_excess_sequences(packed, 512) == 0


def test_empty_corpus_produces_no_sequences(spark):
    packed = pack_pieces(
        tokenize_into_pieces(
            make_documents_df(spark, []), get_vocabulary_path(WORD_TOKENIZER)
        )
    )
    assert assemble_sequences(packed).count() == 0


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces = create_small_df(
        spark, [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces, capacity=8)


def test_swap_eliminates_extra_best_fit_bin():
    sizes = np.array([4, 4, 3, 3, 3, 3])
    assert assign_bins(sizes, 10, max_sweeps=0).max() + 1 == 3
    assert np.bincount(assign_bins(sizes, 10), sizes).tolist() == [10, 10]


def test_local_search_reduces_excess_bins_from_best_fit():
    sizes = np.random.default_rng(3).integers(400, 900, 3000)
    lower_bound = math.ceil(sizes.sum() / 2048)
    excess_before, excess_after = (
        assign_bins(sizes, 2048, sweeps).max() + 1 - lower_bound for sweeps in (0, 30)
    )
    assert excess_before > 30 and excess_after < excess_before * 2 / 3


@deterministic_settings
@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_never_exceeds_capacity_or_adds_bins(sizes):
    sizes = np.array(sizes, np.int64)
    bin_loads = np.bincount(assign_bins(sizes, 30), sizes)
    assert ((0 < bin_loads) & (bin_loads <= 30)).all()
    assert len(bin_loads) <= len(set(assign_bins(sizes, 30, max_sweeps=0)))


def test_cache_size_limit_does_not_change_token_ids():
    cache = PieceCache(lambda piece: pack_ids([int(piece)]), max_bytes=2000)
    for ids in ([0], range(500), range(500, 0, -1)):
        assert cache.encode(pa.array([[*map(str, ids)], []])).to_pylist() == [
            pack_ids(ids),
            b"",
        ]
    assert "0" in cache and len(cache) < 20
