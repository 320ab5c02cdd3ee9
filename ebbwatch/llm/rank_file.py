"""A byte-level BPE vocabulary loaded from a rank file: one base64 token and its id per line."""

import base64
import re
import sys
from functools import cache, cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from ebbwatch.llm.token_ids import PieceCache, pack_ids

# Pre-tokenization pattern for these vocabularies. Its matches cover every input character.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum number of following characters that can affect a match, e.g. `ll` after `'`.
LOOKAHEAD_CHARS = 2

_SPLITTER = regex.compile(SPLIT_PATTERN)
_CACHE_BYTES = 32 << 20


class RankFile:
    """A BPE vocabulary that workers use to pre-tokenize, encode and decode text."""

    def __init__(self, path: str):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self._ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        self._too_new = _unsupported_unicode_pattern()

    def __getstate__(self) -> dict:
        return {"_ranks": self._ranks, "_too_new": self._too_new}

    def split(self, text: str) -> list[str]:
        """Split a text into pre-tokens."""
        masked = self._too_new.sub("\N{REPLACEMENT CHARACTER}", text)
        pieces = _SPLITTER.findall(masked, concurrent=False)
        if masked == text:
            return pieces
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, pieces), initial=0))
        ]

    def encode(self, texts: list[list[str]]) -> pa.Array:
        """Encode pre-tokenized texts as packed ids, applying BPE to each pre-token separately."""
        return self._pieces.encode(pa.array(texts, pa.list_(pa.string())))

    def token_bytes(self, ids: np.ndarray) -> pa.Array:
        """Return the bytes of each token, or null for an out-of-vocabulary id."""
        return self._tokens.take(np.minimum(ids, len(self._tokens) - 1))

    @cached_property
    def _pieces(self) -> PieceCache:
        encode_piece = _build_encoding(r"(?s).+", self._ranks).encode_ordinary
        return PieceCache(lambda piece: pack_ids(encode_piece(piece)), _CACHE_BYTES)

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
        )


def _build_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _unsupported_unicode_pattern() -> re.Pattern:
    """Build a pattern for letters and digits in `regex`'s Unicode version but not `tiktoken`'s.

    These characters must be split as symbols for the token ids to match `tiktoken`'s.
    """
    alphanumerics = "".join(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    matcher = _build_encoding(
        r"[\p{L}\p{N}]", {bytes([byte]): byte for byte in range(256)}
    )
    unsupported = sorted(
        set(alphanumerics) - set(bytes(matcher.encode_ordinary(alphanumerics)).decode())
    )
    if not unsupported:
        return re.compile(r"\A(?!)")
    # The leading range check rejects ordinary text without scanning the long character class.
    return re.compile(
        f"[{unsupported[0]}-{unsupported[-1]}](?<=[{''.join(unsupported)}])"
    )
