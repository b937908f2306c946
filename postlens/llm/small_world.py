"""Hierarchical navigable small world (HNSW) index for a single shard.

Follows Y. Malkov and D. Yashunin (2018). Searches run in lockstep, one node expansion at a time,
so that each step takes only a few vectorized operations. Inserts are batched in the same way.
"""

from dataclasses import dataclass

import numpy as np

_NO_NODE = -1
_BATCH_SIZE = 256


@dataclass(frozen=True)
class SmallWorld:
    """HNSW graph with nodes numbered by descending level, so layer i holds the first ``layer_sizes[i]``.

    ``neighbours`` stores the adjacency lists in a flat array ordered by layer, then node, with ``degree``
    slots per node (twice as many in layer 0), padded with -1. Node 0 is the entry point for every search.
    """

    vectors: np.ndarray
    layer_sizes: list[int]
    degree: int
    neighbours: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam: int, seed: int
    ) -> "SmallWorld":
        """Build the graph from ``vectors``, which must be distinct and in random order."""
        levels = np.random.default_rng(seed).geometric(1 - 1 / degree, len(vectors))
        sizes = [int((levels > level).sum()) for level in range(levels.max())]
        graph = cls(
            vectors,
            sizes,
            degree,
            np.full((sizes[0] + sum(sizes)) * degree, _NO_NODE, np.int32),
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            stop = min(len(vectors), num_inserted + min(num_inserted, _BATCH_SIZE))
            graph._insert(np.arange(num_inserted, stop), max(beam, degree))
            num_inserted = stop
        return graph

    def layer(self, level: int) -> np.ndarray:
        """Return a view of a layer's adjacency lists, one row per node."""
        offset = (
            (self.layer_sizes[0] + sum(self.layer_sizes[:level])) * self.degree
            if level
            else 0
        )
        width = self.degree if level else 2 * self.degree
        return self.neighbours[
            offset : offset + self.layer_sizes[level] * width
        ].reshape(-1, width)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``beam`` approximate nearest neighbours per query, padded with -1, and their squared distances."""
        entry_points = np.zeros(len(queries), np.int32)
        for level in range(len(self.layer_sizes) - 1, 0, -1):
            entry_points = self._explore(queries, entry_points, level, 1)[0][:, 0]
        return self._explore(queries, entry_points, 0, beam)

    def scan(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Brute-force version of ``search`` that returns every node, not sorted by distance."""
        nodes = np.arange(len(self.vectors))[None]
        distances = np.vstack([self._gaps(query[None], nodes) for query in queries])
        return np.broadcast_to(nodes, distances.shape), distances

    def _explore(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search one layer best-first, expanding each query's nearest open node until none remain in its beam."""
        adjacency = self.layer(level)
        active = np.arange(len(queries))
        candidates = np.full((len(queries), beam), _NO_NODE, np.int32)
        candidates[:, 0] = entry_points
        distances = self._gaps(queries, candidates)
        is_open = candidates != _NO_NODE
        # The extra last column is a sentinel for the -1 padding index.
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, _NO_NODE] = visited[active, entry_points] = True
        while len(active):
            nearest_open = is_open[active].argmax(axis=1)
            rows = active[:, None]
            is_open[active, nearest_open] = False
            neighbours = adjacency[candidates[active, nearest_open]]
            neighbours[visited[rows, neighbours]] = _NO_NODE
            visited[rows, neighbours] = True
            all_distances = np.hstack(
                [distances[active], self._gaps(queries[active], neighbours)]
            )
            top_k = (
                np.arange(len(active))[:, None],
                all_distances.argsort(axis=1, kind="stable")[:, :beam],
            )
            distances[active] = all_distances[top_k]
            candidates[active] = np.hstack([candidates[active], neighbours])[top_k]
            is_open[active] = np.hstack([is_open[active], neighbours != _NO_NODE])[
                top_k
            ]
            active = active[is_open[active].any(axis=1)]
        return candidates, distances

    def _gaps(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return squared distances from each point to its row of nodes, with infinity for padding."""
        rows, cols = np.nonzero(nodes != _NO_NODE)
        diffs = self.vectors[nodes[rows, cols]]
        diffs -= points[rows]
        distances = np.full(nodes.shape, np.inf)
        distances[rows, cols] = np.einsum("ij,ij->i", diffs, diffs)
        return distances

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        entry_points = np.zeros(len(nodes), np.int32)
        for level in reversed(range(len(self.layer_sizes))):
            layer_nodes = nodes[nodes < self.layer_sizes[level]]
            nearest = self._explore(
                self.vectors[nodes],
                entry_points,
                level,
                beam if len(layer_nodes) else 1,
            )[0]
            entry_points = nearest[:, 0]
            if len(layer_nodes):
                candidates = np.hstack(
                    [nearest[: len(layer_nodes)], self._batch_mates(layer_nodes)]
                )
                neighbours = self._choose(layer_nodes, candidates, self.degree)
                self.layer(level)[layer_nodes, : self.degree] = neighbours
                self._link_back(layer_nodes, neighbours, self.layer(level))

    def _batch_mates(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's nearest predecessors in its batch, which graph search cannot reach yet."""
        points = self.vectors[nodes] - self.vectors[nodes[0]]
        gram = points @ points.T
        relative_distances = np.where(
            nodes < nodes[:, None], gram.diagonal() - 2 * gram, np.inf
        )
        neighbours = nodes[relative_distances.argsort(axis=1)[:, : self.degree]]
        return np.where(neighbours < nodes[:, None], neighbours, _NO_NODE)

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select candidates closer to the node than to any already selected, then backfill with pruned ones."""
        rows = np.arange(len(nodes))[:, None]
        points = self.vectors[nodes]
        candidates = candidates[
            rows, self._gaps(points, candidates).argsort(axis=1, kind="stable")
        ]
        candidates = candidates[
            :, : max(max_degree, (candidates != _NO_NODE).sum(axis=1).max())
        ]
        diffs = self.vectors[candidates] - points[:, None]
        gram = diffs @ diffs.transpose(0, 2, 1)
        occludes = 2 * gram > gram.diagonal(axis1=1, axis2=2)[:, :, None]
        is_pruned = candidates == _NO_NODE
        for i in range(candidates.shape[1] - 1):
            is_pruned[:, i + 1 :] |= occludes[:, i, i + 1 :] & ~is_pruned[:, i, None]
        sort_key = is_pruned.astype(np.int8) + (candidates == _NO_NODE)
        return candidates[rows, sort_key.argsort(axis=1, kind="stable")[:, :max_degree]]

    def _link_back(
        self, nodes: np.ndarray, neighbours: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes, and prune adjacency lists that exceed the maximum degree."""
        rows, cols = np.nonzero(neighbours != _NO_NODE)
        order = neighbours[rows, cols].argsort(kind="stable")
        targets, starts, inverse = np.unique(
            neighbours[rows, cols][order], return_index=True, return_inverse=True
        )
        slots = (
            (adjacency[targets] != _NO_NODE).sum(axis=1)[inverse]
            + np.arange(len(inverse))
            - starts[inverse]
        )
        max_degree = adjacency.shape[1]
        candidates = np.full(
            (len(targets), max(max_degree, slots.max()) + 1), _NO_NODE, np.int32
        )
        candidates[:, :max_degree] = adjacency[targets]
        candidates[inverse, slots] = nodes[rows[order]]
        adjacency[targets] = candidates[:, :max_degree]
        overflow_rows = np.flatnonzero(candidates[:, max_degree] != _NO_NODE)
        for start in range(0, len(overflow_rows), _BATCH_SIZE):
            batch = overflow_rows[start : start + _BATCH_SIZE]
            adjacency[targets[batch]] = self._choose(
                targets[batch], candidates[batch], max_degree
            )
