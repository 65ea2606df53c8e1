"""Hierarchical navigable small world (HNSW) index (Malkov and Yashunin, 2018) over one shard of unit vectors.

Searches and inserts are batched so that all operations are vectorized. Missing neighbours are stored as -1, and
every array ends with a padding row so that -1 is a safe index.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelmatch.llm.kernels.batches import build_list_array

# Each node selects up to DEGREE neighbours. Reverse edges can raise its degree to 2 * DEGREE.
DEGREE = 12
BUILD_BEAM = 32
QUERY_BATCH_SIZE = 512


class Graph:
    """HNSW graph with nodes numbered by descending level.

    Node 0 is the entry point, and `layers[k]` holds an adjacency row for each node on level k.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = np.pad(vectors.astype(np.float32), ((0, 1), (0, 0)))
        self.layers = layers
        self._two_way: pa.Array | None = None

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Build an index from randomly ordered vectors. Each level holds the first 1/DEGREE of the level below."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > DEGREE:
            layer_sizes.append(math.ceil(layer_sizes[-1] / DEGREE))
        graph = cls(
            vectors,
            [np.full((size + 1, 2 * DEGREE), -1, np.int32) for size in layer_sizes],
        )
        n_inserted = 1
        for level, size in reversed(list(enumerate(layer_sizes))):
            while n_inserted < size:
                # Nodes in the same batch cannot select each other, so keep batches small relative to the graph.
                batch = np.arange(
                    n_inserted,
                    min(size, n_inserted + min(QUERY_BATCH_SIZE, 1 + n_inserted // 3)),
                )
                graph._insert(batch, level)
                n_inserted += len(batch)
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `beam_width` approximate nearest neighbours of each query and their cosine similarities."""
        return self._search_layer(
            queries, self._descend(queries, 0), self.layers[0], beam_width
        )

    def within(
        self, queries: np.ndarray, beam_width: int, min_cosine: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Run a range search, yielding (query index, nodes) for each query with matches at or above `min_cosine`.

        Beam search matches are expanded breadth-first through matching neighbours, so the beam only needs to reach
        a cluster of similar nodes, not contain all of it.
        """
        queries = queries.astype(np.float32)
        nodes, cosines = self.search(queries, beam_width)
        for query_idx in np.flatnonzero(cosines[:, 0] >= min_cosine):
            matches = [nodes[query_idx, cosines[query_idx] >= min_cosine]]
            unvisited = np.ones(len(self.vectors), bool)
            unvisited[nodes[query_idx]] = False
            while len(matches[-1]):
                reached = np.zeros_like(unvisited)
                reached[self._linked_with(matches[-1])] = True
                neighbours = np.flatnonzero(reached & unvisited)
                unvisited[neighbours] = False
                matches.append(
                    neighbours[
                        self.vectors[neighbours] @ queries[query_idx] >= min_cosine
                    ]
                )
            yield query_idx, np.concatenate(matches)

    def _linked_with(self, nodes: np.ndarray) -> np.ndarray:
        """Return base-layer neighbours in both directions, as many nodes in dense clusters have no incoming edge."""
        if self._two_way is None:
            sources, slots = np.nonzero(self.layers[0] >= 0)
            edges = np.stack([sources, self.layers[0][sources, slots]])
            sources, targets = np.divmod(
                np.unique(edges * len(self.vectors) + edges[::-1]), len(self.vectors)
            )
            self._two_way = build_list_array(
                targets, np.searchsorted(sources, np.arange(len(self.vectors)))
            )
        return self._two_way.take(nodes).flatten().to_numpy()

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes >= 0, cosines, -np.inf)

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Greedily search the upper layers to find each query's entry point at `level`."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:level:-1]:
            entry_points, _ = self._search_layer(queries, entry_points, layer, 1)
        return entry_points

    def _search_layer(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        layer: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer, expanding each query's best unexpanded node until none remain."""
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam_width - entry_points.shape[1])),
            constant_values=-1,
        )
        cosines = self._cosines(queries, nodes)
        unexpanded = nodes >= 0
        visited = np.zeros((len(queries), len(layer)), bool)
        np.put_along_axis(visited, nodes, True, axis=1)
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            best = unexpanded[active].argmax(axis=1)
            unexpanded[active, best] = False
            neighbours = layer[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = -1
            visited[active[:, None], neighbours] = True
            scores = np.hstack(
                [cosines[active], self._cosines(queries[active], neighbours)]
            )
            top_k = (
                np.argsort(-scores, axis=1)[:, :beam_width]
                + np.arange(len(active))[:, None] * scores.shape[1]
            )
            cosines[active] = scores.take(top_k)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_k)
            unexpanded[active] = np.hstack([unexpanded[active], neighbours >= 0]).take(
                top_k
            )
        return nodes, cosines

    def _insert(self, batch: np.ndarray, level: int) -> None:
        queries = self.vectors[batch]
        candidates = self._descend(queries, level)
        for layer in self.layers[level::-1]:
            candidates, _ = self._search_layer(queries, candidates, layer, BUILD_BEAM)
            layer[batch] = self._select(batch, candidates)
            self._link_back(layer, batch)

    def _select(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Select each node's nearest candidates, ranking last any that are closer to an already selected neighbour.

        This preserves edges leaving a dense cluster, whose members would otherwise fill every slot.
        """
        cosines = self._cosines(self.vectors[nodes], candidates)
        vectors = self.vectors[candidates]
        selected = np.full((len(nodes), 2 * DEGREE), -1, np.int32)
        rows = np.arange(len(nodes))
        scores = cosines.copy()
        for slot in range(DEGREE):
            best = scores.argmax(axis=1)
            selected[:, slot] = np.where(
                scores[rows, best] > -np.inf, candidates[rows, best], -1
            )
            scores -= 2 * (
                (vectors @ vectors[rows, best][:, :, None])[:, :, 0] > cosines
            )
            scores[rows, best] = -np.inf
        return selected

    def _link_back(self, layer: np.ndarray, batch: np.ndarray) -> None:
        """Add reverse edges for new nodes, rerunning neighbour selection where the maximum degree is exceeded."""
        rows, slots = np.nonzero(layer[batch] >= 0)
        order = np.argsort(layer[batch[rows], slots], kind="stable")
        sources = batch[rows][order]
        targets = layer[batch[rows], slots][order]
        round_ids, round_slots = np.divmod(
            np.arange(len(targets)) - np.searchsorted(targets, targets), DEGREE
        )
        for in_round in round_ids == np.unique(round_ids)[:, None]:
            nodes, target_rows = np.unique(targets[in_round], return_inverse=True)
            new_neighbours = np.full((len(nodes), DEGREE), -1, np.int32)
            new_neighbours[target_rows, round_slots[in_round]] = sources[in_round]
            candidates = -np.sort(-np.hstack([layer[nodes], new_neighbours]), axis=1)
            overflows = candidates[:, 2 * DEGREE] >= 0
            layer[nodes] = candidates[:, : 2 * DEGREE]
            if overflows.any():
                layer[nodes[overflows]] = self._select(
                    nodes[overflows], candidates[overflows]
                )
