"""Vectorized hashing of words, word stems and word shingles."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm.arrays import Ragged, byte_windows, concat_ranges

WHITE_SPACE = " \t\n\v\f\r"

# SplitMix64 finalizer multipliers and increment.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: pa.Array, separators: str = WHITE_SPACE) -> Ragged:
    """Return a 64-bit hash of each word in each text, after ASCII lowercasing.

    Words are delimited by `separators`, which must be ASCII and include the space character.
    """
    data, starts, ends = _find_word_spans(texts, separators)
    return Ragged(_hash_spans(data, starts.values, ends), starts.offsets)


def stem_hashes(
    texts: pa.Array, lengths: Iterable[int], separators: str
) -> Iterator[Ragged]:
    """Yield the `word_hashes` of word prefixes for each byte length, skipping shorter words."""
    data, starts, ends = _find_word_spans(texts, separators)
    for length in lengths:
        long_enough = ends - starts.values >= length
        stem_starts = starts.values[long_enough]
        hashes = _hash_spans(data, stem_starts, stem_starts + length)
        yield Ragged.of_lengths(hashes, starts.sums(long_enough))


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Hash each window of `width` words. A shorter, non-empty text produces a single shingle."""
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = words.offsets[:-1] + np.arange(len(words)) * width
    padded = np.zeros(len(words.values) + (len(words) + 1) * width, np.uint64)
    padded[concat_ranges(starts, words.lengths)] = words.values
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes *= _GOLDEN_GAMMA
        hashes += padded[offset : offset - width]
    return Ragged.of_lengths(_mix_bits(hashes[concat_ranges(starts, counts)]), counts)


def is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a boolean mask of the bytes that match any of the given ASCII characters."""
    table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def _find_word_spans(
    texts: pa.Array, separators: str
) -> tuple[np.ndarray, Ragged, np.ndarray]:
    """Return the lowercased byte buffer, word start offsets per text, and word end offsets."""
    raw = Ragged.of_texts(pc.ascii_lower(texts), lead=b" ")
    in_word = np.append(~is_one_of(raw.values, separators), False)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    return raw.values, Ragged(starts, np.searchsorted(starts, raw.offsets)), ends


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing its 8-byte chunks, each mixed with its distance from the end."""
    n_chunks = (ends - starts + 7) >> 3
    offsets = np.repeat(starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
    remaining = (np.repeat(ends, n_chunks) - offsets).view(np.uint64)
    chunks = byte_windows(data)[offsets] >> (64 - 8 * np.minimum(remaining, 8))
    prefix_sums = np.cumsum(_mix_bits(_mix_bits(chunks) + remaining * _GOLDEN_GAMMA))
    return np.diff(prefix_sums[np.cumsum(n_chunks) - 1], prepend=np.uint64(0))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each value in place."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values
