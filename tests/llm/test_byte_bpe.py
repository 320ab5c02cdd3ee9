"""Test chunked byte-level BPE against tiktoken on unchunked text, and decoding back to bytes."""

import base64
import random
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from ebbwatch.llm.byte_bpe import (
    decode_ids,
    encode_documents,
    scan_chunk,
    merge_chunk_scans,
)
from ebbwatch.llm.queries import BYTE_RANKS, token_round_trip
from ebbwatch.llm.rank_file import SPLIT_PATTERN, RankFile
from ebbwatch.llm.token_ids import pack_ids, get_vocabulary_path
from ebbwatch.sources.tables import create_small_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_dirty_df
from tests.llm.properties import deterministic_settings

# Characters that exercise the split pattern's branches. The last is a recent Unicode letter.
EDGE_CASE_CHARS = "   \n\n''llrevsa1!é漢 \x1c\U0001f3b5࢏"


@pytest.fixture(scope="module")
def ranks():
    return RankFile(get_vocabulary_path(BYTE_RANKS))


@pytest.fixture(scope="module")
def whole():
    lines = map(
        bytes.split, Path(get_vocabulary_path(BYTE_RANKS)).read_bytes().splitlines()
    )
    token_ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks, special_tokens={}
    )
    return lambda text: pack_ids(encoding.encode_ordinary(text or ""))


def test_sample_corpus_matches_tiktoken(spark, small_dir, sample_texts, whole):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(sample_texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, ids in zip(sample_texts, map(whole, sample_texts.values()))
    ]
    assert_same_rows(token_round_trip(spark, small_dir), expected)


@pytest.mark.parametrize(
    "sizes", [(), (64, 16), (50, 0)], ids=["usual", "small", "no overlap"]
)
def test_edge_case_texts_round_trip(spark, ranks, whole, sizes):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(EDGE_CASE_CHARS, k=size)) for size in range(40, 400, 7)),
    ]
    encoded_df = encode_documents(
        make_dirty_df(make_documents_df(spark, texts)), ranks, *sizes
    )
    assert_same_rows(
        decode_ids(encoded_df, ranks),
        [
            (i, len(whole(text)) // 4, whole(text), (text or "").encode())
            for i, text in enumerate(texts)
        ],
    )


@deterministic_settings
@given(
    st.text(EDGE_CASE_CHARS, max_size=80) | st.text(),
    st.integers(1, 12),
    st.integers(0, 8),
)
def test_merged_scans_match_tiktoken_for_any_chunk_boundaries(
    ranks, whole, text, stride, overlap
):
    starts = range(0, len(text), stride)
    scans = [
        scan_chunk(text[start : start + stride + overlap], start, ranks)
        for start in starts
    ]
    assert ranks.encode([merge_chunk_scans(text, scans, ranks)]).to_pylist() == [
        whole(text)
    ]


def test_decode_returns_raw_bytes_or_null(spark, ranks, whole):
    packed_ids = whole("\U00010348")
    rows = [
        (0, packed_ids[:4]),
        (1, packed_ids[4:]),
        (2, None),
        (3, pack_ids([5, 60_000])),
        (4, b""),
    ]
    decoded_df = decode_ids(create_small_df(spark, rows, "n int, ids binary"), ranks)
    head, tail, *others = (row.decoded for row in sorted(decoded_df.collect()))
    assert head + tail == "\U00010348".encode() and 0 < len(head) < 4
    assert others == [None, None, b""]


def test_empty_corpus_returns_no_rows(spark, ranks):
    assert (
        decode_ids(
            encode_documents(make_documents_df(spark, []), ranks), ranks
        ).collect()
        == []
    )
