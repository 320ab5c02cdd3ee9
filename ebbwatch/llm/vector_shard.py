"""HNSW range search over one vector shard, with recall audits and double-precision verification."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ebbwatch.llm.hnsw import BATCH_SIZE, Graph

INITIAL_BEAM_WIDTH = 16

_AUDIT_QUERIES = 256
# Candidates with a single-precision cosine up to this far below the threshold are still verified.
_SLACK = 1e-3
_SCAN_QUERIES = 32


@dataclass(frozen=True)
class RecallAudit:
    """The beam width selected by an audit and the recall it achieved."""

    beam: int
    recall: float


@dataclass(frozen=True)
class VectorShard:
    """Double-precision `vectors` and an HNSW graph over their normalized form."""

    vectors: np.ndarray
    graph: Graph

    def audit(
        self, queries: np.ndarray, min_cosine: float, min_recall: float
    ) -> RecallAudit:
        """Increase the beam width until recall against brute-force search reaches `min_recall`.

        Two query samples must meet the target. The first is taken from the real queries. Since
        most of those have no match, the second consists of worst-case synthetic queries that do:
        shard vectors rotated until their cosine similarity is just above the threshold.
        """
        step = max(1, len(self.vectors) // _AUDIT_QUERIES)
        samples = [
            queries[:_AUDIT_QUERIES],
            _rotate_randomly(
                self.vectors[::step][:_AUDIT_QUERIES], min(1.0, min_cosine + _SLACK)
            ),
        ]
        expected = [
            _count_links(self._scan(sample, min_cosine), len(sample))
            for sample in samples
        ]
        beam_width = INITIAL_BEAM_WIDTH
        while True:
            searches = (
                self.links(sample, min_cosine, beam_width) for sample in samples
            )
            found = map(_count_links, searches, map(len, samples))
            recall = min(map(_mean_recall, found, expected))
            if recall >= min_recall or beam_width >= len(self.vectors):
                return RecallAudit(beam_width, recall)
            beam_width += beam_width // 2

    def links(
        self, queries: np.ndarray, min_cosine: float, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, node) pairs with similarity of at least `min_cosine`.

        The beam width does not limit the number of matches. A query falls back to a brute-force
        scan if its candidates fill at least half the beam, or if the beam covers the whole shard.
        """
        for start in range(0, len(queries), BATCH_SIZE):
            batch = queries[start : start + BATCH_SIZE]
            nodes, cosines = self.graph.search(normalize_vectors(batch), beam_width)
            is_close = cosines >= min_cosine - _SLACK
            needs_scan = (2 * is_close.sum(axis=1) >= beam_width) | (
                beam_width >= len(self.vectors)
            )

            rows, cols = np.nonzero(is_close & ~needs_scan[:, None])
            left = batch[rows]
            right = self.vectors[nodes[rows, cols]]
            verified = (left * right).sum(axis=1) / (
                _norms(left) * _norms(right)
            ) >= min_cosine
            yield start + rows[verified], nodes[rows, cols][verified]
            for rows, neighbors in self._scan(batch[needs_scan], min_cosine):
                yield start + np.flatnonzero(needs_scan)[rows], neighbors

    def _scan(
        self, queries: np.ndarray, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        norms = _norms(self.vectors) if len(queries) else None
        for start in range(0, len(queries), _SCAN_QUERIES):
            batch = queries[start : start + _SCAN_QUERIES]
            cosines = batch @ self.vectors.T / np.outer(_norms(batch), norms)
            rows, nodes = np.nonzero(cosines >= min_cosine)
            yield start + rows, nodes


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the vectors and cast them to float32, the precision used by the graph."""
    return (vectors / _norms(vectors)[:, None]).astype(np.float32)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _rotate_randomly(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each vector in a seeded random direction to the given cosine with the original."""
    if vectors.shape[1] == 1:
        return vectors
    unit_vectors = vectors / _norms(vectors)[:, None]
    orthogonal = np.random.default_rng(0).standard_normal(vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return (
        cosine * unit_vectors
        + np.sqrt(1 - cosine**2) * orthogonal / _norms(orthogonal)[:, None]
    )


def _count_links(
    links: Iterator[tuple[np.ndarray, np.ndarray]], n_queries: int
) -> np.ndarray:
    return sum(np.bincount(rows, minlength=n_queries) for rows, _ in links)


def _mean_recall(found: np.ndarray, expected: np.ndarray) -> float:
    """Macro-average recall over queries so that one large cluster cannot mask missed pairs."""
    return (
        float(np.mean(found[expected > 0] / expected[expected > 0]))
        if expected.any()
        else 1.0
    )
