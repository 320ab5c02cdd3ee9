"""Encode texts as packed token ids from a `tokenizers` definition, minimizing tokenizer calls.

If the tokenizer discards whitespace, each distinct word can be encoded once and cached. If it also
splits letters from punctuation, plain words can bypass the normalizer and pre-tokenizer, which cost
several times as much as the model. Each fast path is used only if its output on a probe text
exactly matches the tokenizer's.
"""

import re
import string
from collections.abc import Callable
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ebbwatch.llm.token_ids import PieceCache, pack_ids

# A plain word is Latin-1 letters, optionally followed by punctuation other than apostrophes.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")
_PROBE_TEXT = f" Two  words,\tthen\n\na line's END. {_LETTERS}{_PUNCTUATION} "

Encoder = Callable[[pa.Array], list[bytes]]


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Encoder:
    """Build an encoder from tokenizer JSON. Special tokens in the input are treated as text."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> bytes:
        return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    # Non-special added tokens could span words or occur inside one, which the probe cannot detect.
    if all(token.special for token in tokenizer.get_added_tokens_decoder().values()):
        for encode_word in _with_plain_word_fast_path(tokenizer, encode), encode:
            cached_encoder = partial(_encode_by_word, PieceCache(encode_word))
            if cached_encoder(pa.array([_PROBE_TEXT])) == [encode(_PROBE_TEXT)]:
                return cached_encoder
    return lambda texts: [encode(text) for text in texts.to_pylist()]


def _encode_by_word(cache: PieceCache, texts: pa.Array) -> list[bytes]:
    return cache.encode(pc.ascii_split_whitespace(texts.cast(pa.string()))).to_pylist()


def _with_plain_word_fast_path(
    tokenizer: Tokenizer, fallback_encode: Callable[[str], bytes]
) -> Callable[[str], bytes]:
    char_map = {
        ord(char): _preprocess_text(tokenizer, char) for char in _LETTERS + _PUNCTUATION
    }
    tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> bytes:
        match = _PLAIN_WORD.fullmatch(word)
        if not match:
            return fallback_encode(word)
        tokens = tokenize(match[1].translate(char_map))
        if match[2]:
            tokens += tokenize(match[2].translate(char_map))
        return pack_ids([token.id for token in tokens])

    return encode_word


def _preprocess_text(tokenizer: Tokenizer, text: str) -> str:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is not None:
        text = "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )
    return text
