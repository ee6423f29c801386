"""A hierarchical navigable small-world (HNSW) index over one shard of unit vectors.

Follows Malkov and Yashunin (2018). Inserts and searches are batched, and all beam searches in a
batch advance in lockstep, so each step takes only a few vectorized operations.
"""

import io
from dataclasses import dataclass

import numpy as np

_NO_NODE = -1
_INSERT_BATCH_SIZE = 256
_MAX_VISITED_FLAGS = 1 << 23
_MAX_GATHER_ELEMENTS = 1 << 22


@dataclass(frozen=True)
class Graph:
    """An HNSW graph. ``layers[k][v]`` lists the neighbors of vector v on layer k, padded with -1.

    The vectors are in random order, so each layer can use a prefix of the nodes in the layer below.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int = 16, beam_width: int = 48
    ) -> "Graph":
        """Build the index. Each node has up to ``degree`` neighbors, or twice that on layer 0."""
        layers = [np.full((len(vectors), 2 * degree), _NO_NODE, np.int32)]
        size = len(vectors)
        while (size := size // degree) > 1:
            layers.append(np.full((size, degree), _NO_NODE, np.int32))
        graph = cls(vectors.astype(np.float32), layers)
        batch_size = min(
            _INSERT_BATCH_SIZE,
            1 + _MAX_GATHER_ELEMENTS // (beam_width * vectors.shape[1]),
        )
        for start in range(0, len(vectors), batch_size):
            graph._insert(
                np.arange(start, min(start + batch_size, len(vectors))),
                degree,
                beam_width,
            )
        return graph

    @classmethod
    def load(cls, vectors: np.ndarray, data: bytes) -> "Graph":
        """Restore a graph from ``vectors`` and the layers serialized by `dump`."""
        return cls(vectors.astype(np.float32), list(np.load(io.BytesIO(data)).values()))

    def dump(self) -> bytes:
        """Serialize the layers to bytes."""
        buffer = io.BytesIO()
        np.savez(buffer, *self.layers)
        return buffer.getvalue()

    def search(
        self, queries: np.ndarray, beam_width: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, node) pairs in the final beams with cosine similarity >= ``threshold``."""
        batch_size = 1 + min(
            _MAX_VISITED_FLAGS // max(len(self.vectors), 16 * beam_width),
            _MAX_GATHER_ELEMENTS // (self.layers[0].shape[1] * self.vectors.shape[1]),
        )
        pairs = [np.empty((2, 0), np.int32)]
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float32)
            nodes = np.zeros((len(batch), 1), np.int32)
            for level, layer in reversed(list(enumerate(self.layers))):
                nodes, cosines = self._beam_search(
                    layer, batch, nodes, 1 if level else beam_width
                )
            query_idx, slot = np.nonzero((cosines >= threshold) & (nodes != _NO_NODE))
            pairs.append(
                np.stack([start + query_idx, nodes[query_idx, slot]]).astype(np.int32)
            )
        return tuple(np.concatenate(pairs, axis=1))

    def close_edges(self, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the edges of layer 0 with cosine similarity >= ``threshold``."""
        edges = self.layers[0]
        cosines = [
            np.einsum("nd,nd->n", self.vectors, self.vectors[targets])
            for targets in edges.T
        ]
        node, slot = np.nonzero(
            (np.stack(cosines, axis=1) >= threshold) & (edges != _NO_NODE)
        )
        return node, edges[node, slot]

    def _beam_search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each query's nearest unexpanded node until every node in its beam is expanded."""
        nodes = np.full((len(queries), beam_width), _NO_NODE, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        is_open = np.zeros(nodes.shape, bool)
        # Padding (-1) indexes the extra last column, which is marked as visited up front.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, _NO_NODE] = True
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            scores = (self.vectors.take(candidates, axis=0) @ queries[active, :, None])[
                :, :, 0
            ]
            merged = np.hstack([cosines[active], np.where(is_new, scores, -np.inf)])
            top_k = np.argsort(-merged, axis=1, kind="stable")[:, :beam_width]
            top_k += merged.shape[1] * np.arange(len(active))[:, None]
            cosines[active] = merged.take(top_k)
            nodes[active] = np.hstack([nodes[active], candidates]).take(top_k)
            is_open[active] = np.hstack([is_open[active], is_new]).take(top_k)

            active = active[is_open[active].any(axis=1)]
            expanded = is_open[active].argmax(axis=1)
            is_open[active, expanded] = False
            candidates = layer[nodes[active, expanded]]
        return nodes, cosines

    def _insert(self, new_nodes: np.ndarray, degree: int, beam_width: int) -> None:
        """Insert a batch of nodes, selecting neighbors from the graph and from the batch itself."""
        vectors = self.vectors[new_nodes]
        nodes = np.full((len(new_nodes), 1), 0 if new_nodes[0] else _NO_NODE, np.int32)
        for layer in reversed(self.layers):
            num_new = np.count_nonzero(new_nodes < len(layer))
            nodes, cosines = self._beam_search(
                layer, vectors, nodes, beam_width if num_new else 1
            )
            if not num_new:
                continue
            batch_cosines = vectors[:num_new] @ vectors[:num_new].T
            np.fill_diagonal(batch_cosines, -np.inf)
            candidates = np.hstack(
                [nodes[:num_new], np.tile(new_nodes[:num_new], (num_new, 1))]
            )
            candidate_cosines = np.hstack([cosines[:num_new], batch_cosines])
            neighbors = self._diverse(candidates, candidate_cosines, degree, beam_width)
            layer[new_nodes[:num_new], : neighbors.shape[1]] = neighbors
            self._link_back(
                layer,
                np.repeat(new_nodes[:num_new], neighbors.shape[1]),
                neighbors.ravel(),
            )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges, pruning any neighbor list that overflows to a diverse subset."""
        is_missing = (targets != _NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.flatnonzero(is_missing)[
            np.argsort(targets[is_missing], kind="stable")
        ]
        nodes, offsets, row = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        max_degree = layer.shape[1]
        slot = np.arange(len(order)) - offsets[row]
        new_neighbors = np.full((len(nodes), max_degree), _NO_NODE, np.int32)
        new_neighbors[row, slot % max_degree] = sources[order]
        neighbors = -np.sort(-np.hstack([layer[nodes], new_neighbors]), axis=1)
        layer[nodes] = neighbors[:, :max_degree]

        overflow_rows = np.flatnonzero(neighbors[:, max_degree] != _NO_NODE)
        batch_size = 1 + _MAX_GATHER_ELEMENTS // (
            2 * max_degree * self.vectors.shape[1]
        )
        for start in range(0, len(overflow_rows), batch_size):
            rows = overflow_rows[start : start + batch_size]
            candidates = neighbors[rows][:, (neighbors[rows] != _NO_NODE).any(axis=0)]
            cosines = (self.vectors[candidates] @ self.vectors[nodes[rows], :, None])[
                :, :, 0
            ]
            cosines[candidates == _NO_NODE] = -np.inf
            layer[nodes[rows]] = self._diverse(
                candidates, cosines, max_degree, 2 * max_degree
            )

    def _diverse(
        self,
        candidates: np.ndarray,
        cosines: np.ndarray,
        num_neighbors: int,
        max_candidates: int,
    ) -> np.ndarray:
        """Select ``num_neighbors`` neighbors per row using the HNSW diversity heuristic.

        Candidates not already covered by a closer selected neighbor come first. This preserves
        edges that leave a dense cluster, without which a search would get stuck inside it.
        """
        order = np.argsort(-cosines, axis=1, kind="stable")[:, :max_candidates]
        cosines = np.take_along_axis(cosines, order, axis=1)
        candidates = np.where(
            cosines > -np.inf, np.take_along_axis(candidates, order, 1), _NO_NODE
        )
        vectors = self.vectors[candidates]
        covers = vectors @ vectors.transpose(0, 2, 1) >= cosines[:, None, :]
        is_covered = candidates == _NO_NODE
        for slot in range(candidates.shape[1] - 1):
            remaining = slice(slot + 1, None)
            is_covered[:, remaining] |= (
                covers[:, slot, remaining] & ~is_covered[:, slot, None]
            )
        selected = np.argsort(is_covered, axis=1, kind="stable")[:, :num_neighbors]
        return np.take_along_axis(candidates, selected, axis=1)
