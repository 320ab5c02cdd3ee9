"""Adaptive multi-match prefix filtering for Jaccard similarity (Wang, Li and Feng, 2012).

All sets are sorted by a global token order, rarest first. If two sets share `a` tokens, their
prefixes of length `size - a + m` share at least `m`. The classic prefix filter uses `m = 1`. A
larger `m` scans more postings but produces fewer candidates, so `m` is chosen per set.

Tokens unique to one set sort first and can never match. Each set is therefore represented by its
`size` and its remaining `shared` tokens.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from ebbwatch.llm.arrays import Ragged, concat_ranges

MAX_MATCHES = 16


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity and its derived bounds, computed in exact arithmetic."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Create a threshold from a similarity in the range (0, 1]."""
        fraction = Fraction(similarity).limit_denominator(1_000_000)
        if not 0 < fraction <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(fraction.numerator, fraction.denominator)

    def overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the overlap required for sets of these sizes to meet the threshold."""
        return -(
            -self.numerator * (size + other_size) // (self.numerator + self.denominator)
        )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between a set of this size and any similar set."""
        return -(-self.numerator * size // self.denominator)

    def probe_length(self, size: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        """Count the shared tokens in the `m = 1` prefix. If below 1, no similar set can exist."""
        return n_shared - self.least_overlap(size) + 1

    def index_length(self, size: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        """Count the shared tokens in the shorter prefix needed to match equal or larger sets."""
        return n_shared - self.overlap(size, size) + 1


def choose_match_counts(
    sizes: np.ndarray, frequencies: Ragged, threshold: Threshold
) -> np.ndarray:
    """Return the prefix match count `m` that minimizes the estimated cost for each set.

    `frequencies` holds the number of sets containing each shared token. Every set must have a
    non-empty probe prefix. The filtering cost is the number of postings for the prefix. Each
    candidate needs `m` postings, which bounds the candidate count, and takes one pass over the set
    to verify.
    """
    match_counts = np.arange(1, MAX_MATCHES + 1)
    n_shared = frequencies.lengths[:, None]
    lengths = threshold.probe_length(sizes[:, None], n_shared) + match_counts - 1
    cumulative = np.append(0, np.cumsum(frequencies.values - 1))
    starts = frequencies.offsets[:-1, None]
    n_postings = cumulative[starts + np.minimum(lengths, n_shared)] - cumulative[starts]
    n_candidates = np.minimum.accumulate(n_postings // match_counts, axis=1)
    costs = np.where(lengths <= n_shared, n_postings + n_candidates * n_shared, np.inf)
    return match_counts[costs.argmin(axis=1)]


def find_spanning_links(
    sizes: np.ndarray,
    shared: Ragged,
    min_matches: np.ndarray,
    groups: np.ndarray,
    threshold: Threshold,
) -> list[tuple[int, int]]:
    """Return a spanning forest of the similarity graph as pairs of row indices.

    Rows must be sorted by ascending size. Rows with the same value in `groups` are already
    connected and are not compared, so a cluster of near-duplicates costs one verification per row.
    """
    vocabulary, token_ids = np.unique(shared.values, return_inverse=True)
    sets = Ragged(token_ids, shared.offsets)
    n_shared = shared.lengths
    groups = groups.copy()
    index = _PrefixIndex(sets, threshold.index_length(sizes, n_shared), len(vocabulary))
    probe_lengths = threshold.probe_length(sizes, n_shared) + min_matches - 1
    links = []
    last_seen_row = np.full(len(vocabulary), -1)
    for row in range(1, len(sets)):
        hits = index.count_matches(sets[row][: probe_lengths[row]], min_matches[row])[
            :row
        ]
        min_overlap = threshold.overlap(sizes[row], sizes[:row])
        has_enough_shared = np.minimum(n_shared[row], n_shared[:row]) >= min_overlap
        candidates = np.flatnonzero((hits >= min_matches[row]) & has_enough_shared)
        last_seen_row[sets[row]] = row
        # Verify the top candidate first: linking to it often makes the other checks unnecessary.
        for batch in np.split(
            candidates[np.argsort(-hits[candidates], kind="stable")], [1]
        ):
            batch = batch[groups[batch] != groups[row]]
            if len(batch) == 0:
                continue
            batch_sets = sets.take(batch)
            for neighbor in batch[
                batch_sets.sums(last_seen_row[batch_sets.values] == row)
                >= min_overlap[batch]
            ]:
                if groups[neighbor] != groups[row]:
                    groups[groups == groups[row]] = groups[neighbor]
                    links.append((row, int(neighbor)))
    return links


class _PrefixIndex:
    """An inverted index of set prefixes. Each posting stores the smallest `m` that includes it."""

    def __init__(self, sets: Ragged, index_lengths: np.ndarray, n_tokens: int):
        lengths = np.clip(index_lengths + MAX_MATCHES - 1, 0, sets.lengths)
        tokens = sets.values[concat_ranges(sets.offsets[:-1], lengths)]
        self._n_sets = len(sets)
        self._owners = np.repeat(np.arange(len(sets)), lengths)
        self._least_matches = concat_ranges(2 - index_lengths, lengths)
        self._entries = Ragged.of_lengths(
            np.argsort(tokens), np.bincount(tokens, None, n_tokens)
        )

    def count_matches(self, tokens: np.ndarray, min_matches: int) -> np.ndarray:
        """Count how many of `tokens` appear in each set's prefix for `m = min_matches`."""
        postings = self._entries.take(tokens).values
        prefix_postings = postings[self._least_matches[postings] <= min_matches]
        return np.bincount(self._owners[prefix_postings], minlength=self._n_sets)
