"""Hashed binary text features: words, word stems and bucketed text statistics."""

import string

import numpy as np
import pyarrow as pa

from ebbwatch.llm.arrays import Ragged, distinct_per_row
from ebbwatch.llm.words import (
    WHITE_SPACE,
    is_one_of,
    shingle_hashes,
    stem_hashes,
    word_hashes,
)

_WORD_BITS = 20
_SEPARATORS = WHITE_SPACE + string.punctuation
# Word prefixes let the model generalize to unseen inflections and compounds.
_STEM_BYTES = (4, 5, 6, 7)
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "".join(char for char in string.punctuation if char not in ".,'"),
    ".,",
    "\n",
    " ",
)
# Thermometer encoding: a statistic in [0, 1] activates one feature per threshold it exceeds.
_LEVELS = np.array([0.005, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.45, 0.6, 0.8])
_N_TEXT_STATS = len(_CHARACTER_CLASSES) + 3

N_FEATURES = (1 << _WORD_BITS) + _N_TEXT_STATS * len(_LEVELS)


def extract_text_features(texts: pa.Array) -> Ragged:
    """Return each text's active feature indices in ascending order, treating nulls as empty."""
    words = word_hashes(texts, _SEPARATORS)
    vocabulary = _distinct_hash_buckets(words, _WORD_BITS)
    stems = (
        _distinct_hash_buckets(hashes, _WORD_BITS)
        for hashes in stem_hashes(texts, _STEM_BYTES, _SEPARATORS)
    )
    terms = [vocabulary, *stems]
    exceeded = _compute_text_stats(texts, words, vocabulary)[:, :, None] > _LEVELS
    rows, stat_indices = np.nonzero(
        exceeded.reshape(len(texts), _N_TEXT_STATS * len(_LEVELS))
    )
    return distinct_per_row(
        np.concatenate([*(term.row_numbers for term in terms), rows]),
        np.concatenate(
            [*(term.values for term in terms), (1 << _WORD_BITS) + stat_indices]
        ),
        len(texts),
    )


def _compute_text_stats(
    texts: pa.Array, words: Ragged, vocabulary: Ragged
) -> np.ndarray:
    """Compute character class ratios, duplicate word and trigram ratios, and inverse word count."""
    raw = Ragged.of_texts(texts)
    trigrams = shingle_hashes(words, 3)
    fractions = [
        *(
            (_count_bytes(raw, characters), raw.lengths)
            for characters in _CHARACTER_CLASSES
        ),
        (words.lengths - vocabulary.lengths, words.lengths),
        (
            trigrams.lengths - _distinct_hash_buckets(trigrams, 32).lengths,
            trigrams.lengths,
        ),
        (1, words.lengths),
    ]
    return np.column_stack([count / np.maximum(total, 1) for count, total in fractions])


def _count_bytes(raw: Ragged, characters: str) -> np.ndarray:
    return np.diff(
        np.searchsorted(np.flatnonzero(is_one_of(raw.values, characters)), raw.offsets)
    )


def _distinct_hash_buckets(hashes: Ragged, bits: int) -> Ragged:
    leading_bits = (hashes.values >> 64 - bits).view(np.int64)
    return distinct_per_row(hashes.row_numbers, leading_bits, len(hashes))
