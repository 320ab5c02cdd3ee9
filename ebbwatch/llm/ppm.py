"""Byte-level prediction by partial matching (method C, with exclusions), using static counts.

A *gram* is a byte together with its context, the preceding bytes. It is packed into one integer: a
leading 1 bit followed by the bytes in big-endian order. Shifting a gram right by one byte
therefore gives its context.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ebbwatch.llm.arrays import Ragged, byte_windows, search_sorted, run_starts

MAX_ORDER = 6

# Start-of-text padding byte. It never occurs in UTF-8.
_START = 0xFF


def extract_byte_grams(texts: pa.Array, order: int) -> Ragged:
    """Return one gram per byte of each text, with `order` bytes of context."""
    padded = Ragged.of_texts(texts, lead=bytes([_START] * order))
    windows = byte_windows(padded.values)[: len(padded.values) - order]
    grams = (windows >> 8 * (7 - order)).view(np.int64)[padded.values[order:] != _START]
    grams |= 1 << 8 * (order + 1)
    return Ragged.of_lengths(grams, padded.lengths - order)


def gram_suffixes(grams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Truncate each gram to its last `length` bytes."""
    marker = 1 << 8 * length
    return grams & (marker - 1) | marker


@dataclass(frozen=True)
class ContextTree:
    """PPM counts for one language. Each node is a context whose parent is its next shorter suffix.

    For each context, `mass` is the total count of following bytes plus the number of distinct ones.
    `escapes` is the mass not assigned to any gram in the tree. `excluded` is the total count, in
    the parent context, of the bytes this context predicts, which are excluded after an escape.
    """

    order: int
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    mass: np.ndarray
    escapes: np.ndarray
    excluded: np.ndarray

    @classmethod
    def of(
        cls,
        grams: np.ndarray,
        counts: np.ndarray,
        order: int,
        masses: np.ndarray | None = None,
    ) -> "ContextTree":
        """Build a tree from grams of all lengths. `grams` must include every suffix of each gram.

        For pruned counts, `masses` gives the mass of each gram's context before pruning.
        """
        sort_order = np.argsort(grams)
        grams = grams[sort_order]
        counts = counts[sort_order]
        starts = run_starts(grams >> 8)
        lengths = np.searchsorted(1 << 8 * np.arange(1, order + 2), grams, side="right")
        suffix_idx, has_suffix = search_sorted(grams, gram_suffixes(grams, lengths - 1))
        totals = np.add.reduceat(counts, starts)
        n_distinct = np.diff(starts, append=len(grams))
        mass = totals + n_distinct if masses is None else masses[sort_order[starts]]
        return cls(
            order,
            grams,
            counts,
            contexts=grams[starts] >> 8,
            mass=mass,
            escapes=mass - totals,
            excluded=np.add.reduceat(counts[suffix_idx] * has_suffix, starts),
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the ideal code length, in bits, of each `extract_byte_grams` gram's last byte."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded = np.zeros(len(grams), np.int64)
        for length in range(self.order + 1, 0, -1):
            suffixes = gram_suffixes(grams[pending], length)
            node, has_context = search_sorted(self.contexts, suffixes >> 8)
            gram_idx, has_gram = search_sorted(self.grams, suffixes)
            mass = self.mass[node] - excluded
            symbol_counts = np.where(
                has_gram, self.counts[gram_idx], self.escapes[node]
            )
            bits[pending] += np.log2(np.where(has_context, mass / symbol_counts, 1))
            pending = pending[~has_gram]
            excluded = (self.excluded[node] * has_context)[~has_gram]
        n_known_bytes = np.searchsorted(self.grams, 2 << 8)
        bits[pending] += np.log2(256 - n_known_bytes)
        return bits
