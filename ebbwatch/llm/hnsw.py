"""Hierarchical navigable small-world (HNSW) graph over unit vectors (Malkov and Yashunin, 2018).

Searches and insertions are batched so they can be vectorized with NumPy. Nodes are in random order
and each layer holds a prefix of the layer below, which is equivalent to the usual sampling of
levels from a geometric distribution. Node 0 is the entry point.
"""

from dataclasses import dataclass

import numpy as np

from ebbwatch.llm.arrays import concat_ranges, run_starts

DEGREE = 16
BUILD_BEAM_WIDTH = 48
BATCH_SIZE = 512
NO_NODE = -1


@dataclass(frozen=True)
class Graph:
    """HNSW index of float32 unit `vectors`, with adjacency lists per layer, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Build a graph from randomly ordered vectors, inserting them in batches of growing size."""
        graph = cls(
            vectors,
            [
                np.full(shape, NO_NODE, np.int32)
                for shape in _layer_shapes(len(vectors))
            ],
        )
        start = 1
        for level in reversed(range(len(graph.layers))):
            while start < len(graph.layers[level]):
                end = min(
                    start + 1 + start // 4, start + BATCH_SIZE, len(graph.layers[level])
                )
                graph._insert(np.arange(start, end, dtype=np.int32), level)
                start = end
        return graph

    @classmethod
    def of_links(cls, vectors: np.ndarray, links: np.ndarray) -> "Graph":
        """Reconstruct a graph from its vectors and flattened `links`."""
        shapes = _layer_shapes(len(vectors))
        parts = np.split(links, np.cumsum([n_rows * width for n_rows, width in shapes]))
        return cls(vectors, [part.reshape(shape) for part, shape in zip(parts, shapes)])

    @property
    def links(self) -> np.ndarray:
        """The adjacency lists of all layers, flattened into one array."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's `beam_width` approximate nearest neighbours and cosine similarities.

        Unfilled slots are padded with `NO_NODE` and negative infinity.
        """
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = self._search_layer(layer, queries, entry_points, 1)[0][:, 0]
        return self._search_layer(self.layers[0], queries, entry_points, beam_width)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search one layer, expanding each query's best unexpanded node until none remain."""
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        nodes[:, 0] = entry_points
        cosines = self._cosines(queries, nodes)
        is_open = nodes != NO_NODE
        # The extra last column is a sentinel slot, indexed by `NO_NODE`.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[np.arange(len(queries)), entry_points] = True
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            best = np.where(is_open[active], cosines[active], -np.inf).argmax(axis=1)
            is_open[active, best] = False
            neighbours = layer[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = NO_NODE
            visited[active[:, None], neighbours] = True

            merged = np.hstack(
                [cosines[active], self._cosines(queries[active], neighbours)]
            )
            top_k = np.argpartition(merged, -beam_width, axis=1)[:, -beam_width:]
            top_k += np.arange(len(active))[:, None] * merged.shape[1]
            cosines[active] = merged.take(top_k)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_k)
            is_open[active] = np.hstack([is_open[active], neighbours != NO_NODE]).take(
                top_k
            )
        return nodes, cosines

    def _insert(self, new_nodes: np.ndarray, level: int) -> None:
        queries = self.vectors[new_nodes]
        entry_points = np.zeros(len(new_nodes), np.int32)
        # Nodes in the same batch are not yet reachable in the graph, so compare them directly.
        batch_neighbours = new_nodes[
            np.argsort(-queries @ queries.T, axis=1)[:, : DEGREE // 2]
        ]
        for layer_index, layer in reversed(list(enumerate(self.layers))):
            beam_width = BUILD_BEAM_WIDTH if layer_index <= level else 1
            candidates, cosines = self._search_layer(
                layer, queries, entry_points, beam_width
            )
            entry_points = candidates[np.arange(len(new_nodes)), cosines.argmax(axis=1)]
            if layer_index <= level:
                layer[new_nodes, :DEGREE] = self._select(
                    new_nodes, np.hstack([candidates, batch_neighbours]), DEGREE
                )
                self._link_back(layer, new_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges to the new nodes and prune any adjacency lists that overflow."""
        rows, cols = np.nonzero(layer[new_nodes] != NO_NODE)
        sources = new_nodes[rows]
        targets = layer[new_nodes[rows], cols]
        order = np.lexsort((cols, targets))
        order = order[(layer[targets[order]] != sources[order, None]).all(axis=1)]
        starts = run_starts(targets[order])
        nodes = targets[order[starts]]
        counts = np.diff(starts, append=len(order)).clip(max=DEGREE)
        incoming = np.full((len(nodes), DEGREE), NO_NODE, np.int32)
        incoming[np.arange(DEGREE) < counts[:, None]] = sources[
            order[concat_ranges(starts, counts)]
        ]

        max_degree = layer.shape[1]
        merged = -np.sort(-np.hstack([layer[nodes], incoming]), axis=1)
        layer[nodes] = merged[:, :max_degree]
        overflowing = np.flatnonzero(merged[:, max_degree] != NO_NODE)
        for start in range(0, len(overflowing), BATCH_SIZE):
            batch = overflowing[start : start + BATCH_SIZE]
            layer[nodes[batch]] = self._select(nodes[batch], merged[batch], max_degree)

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select neighbours closest first, skipping any closer to a selected one than to the node.

        This keeps edge directions diverse, so dense clusters stay linked to the rest of the graph.
        """
        candidates = np.where(candidates == nodes[:, None], NO_NODE, candidates)
        cosines = self._cosines(self.vectors[nodes], candidates)
        order = np.argsort(-cosines, axis=1, kind="stable")
        candidates, cosines = (
            np.take_along_axis(array, order, 1) for array in (candidates, cosines)
        )
        vectors = self.vectors[candidates]
        occludes = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        is_selected = candidates != NO_NODE
        for k in range(candidates.shape[1]):
            is_selected[:, k + 1 :] &= ~(
                occludes[:, k, k + 1 :] & is_selected[:, k, None]
            )
        selected_indices = np.argsort(~is_selected, axis=1, kind="stable")[
            :, :max_degree
        ]
        return np.take_along_axis(
            np.where(is_selected, candidates, NO_NODE), selected_indices, 1
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        cosines[nodes == NO_NODE] = -np.inf
        return cosines


def _layer_shapes(n_nodes: int) -> list[tuple[int, int]]:
    """Return (node count, max degree) per layer. The bottom layer allows twice the degree."""
    shapes = [(n_nodes, 2 * DEGREE)]
    while shapes[-1][0] > DEGREE:
        shapes.append((shapes[-1][0] // DEGREE, DEGREE))
    return shapes
