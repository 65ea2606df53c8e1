"""Find each user's top-k unrated items among the nearest neighbours of the items they liked."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Initial search depth per neighbour list, and the factor it grows by for users whose top k is still unresolved.
INITIAL_DEPTH = 12
DEPTH_GROWTH_FACTOR = 3


class TopNeighbors:
    """Index of each item's top `depth` neighbours, built from (item_id, neighbor_id, cosine_score) rows.

    Edges are numbered by descending similarity, with ties broken by ascending neighbour id and then item id.
    """

    def __init__(self, edges: pa.Table, depth: int):
        edges = edges.sort_by(
            [
                ("cosine_score", "descending"),
                ("neighbor_id", "ascending"),
                ("item_id", "ascending"),
            ]
        )
        endpoints = [
            edges[name].to_numpy().astype(np.int64)
            for name in ("item_id", "neighbor_id")
        ]
        self._depth = depth
        self._ids = np.union1d(*endpoints)
        self._sources, self._targets = (
            np.searchsorted(self._ids, ids).astype(np.int32) for ids in endpoints
        )
        self._cosines = edges["cosine_score"].to_numpy().astype(np.float64)
        self._lists = np.argsort(self._sources, kind="stable").astype(np.int32)
        self._lengths = np.bincount(self._sources, minlength=len(self._ids))
        self._starts = np.cumsum(self._lengths) - self._lengths

    def best_unrated(self, ratings: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """Yield each user's exact top `k` from complete (user_id, item_id, liked) histories of indexed items only.

        Users whose result could depend on edges beyond the indexed depth get a single sentinel row with rank 0 instead.
        """
        encoded_users = ratings["user_id"].dictionary_encode()
        user_ids = encoded_users.dictionary.to_numpy()
        users = encoded_users.indices.to_numpy().astype(np.int64)
        items = pc.index_in(ratings["item_id"], pa.array(self._ids)).to_numpy()
        rated_keys = np.sort(users * len(self._ids) + items)
        liked_rows = np.flatnonzero(ratings["liked"])
        depth = 0
        while len(liked_rows) and depth < self._depth:
            depth = min(max(depth * DEPTH_GROWTH_FACTOR, INITIAL_DEPTH), self._depth)
            edge_users, edges, is_truncated = self._offers(
                users[liked_rows], items[liked_rows], rated_keys, depth
            )
            is_unresolved = is_truncated & (
                np.bincount(edge_users, minlength=len(is_truncated)) < k
            )
            ranks = np.arange(1, len(edge_users) + 1) - np.searchsorted(
                edge_users, edge_users
            )
            is_top_k = (ranks <= k) & ~is_unresolved[edge_users]
            yield self._batch(
                user_ids[edge_users[is_top_k]], ranks[is_top_k], edges[is_top_k]
            )
            liked_rows = liked_rows[is_unresolved[users[liked_rows]]]
        unresolved_users = np.unique(users[liked_rows])
        yield self._batch(
            user_ids[unresolved_users],
            np.zeros_like(unresolved_users),
            np.zeros_like(unresolved_users),
        )

    def _offers(
        self, users: np.ndarray, liked: np.ndarray, rated_keys: np.ndarray, depth: int
    ) -> tuple[np.ndarray, ...]:
        """Return each user's ranked candidates: the best edge per unrated item, if no unscanned edge can outrank it.

        Also returns a per-user flag for whether any of their neighbour lists may extend beyond `depth`.
        """
        n_edges = len(self._lists)
        starts = self._starts[liked]
        counts = np.minimum(self._lengths[liked], depth)
        cutoffs = np.full(users.max() + 1, n_edges, self._lists.dtype)
        is_full = counts == depth
        np.minimum.at(cutoffs, users[is_full], self._lists[starts[is_full] + depth - 1])
        edges = self._lists[
            np.arange(counts.sum())
            + np.repeat(starts - (np.cumsum(counts) - counts), counts)
        ]
        users = np.repeat(users, counts)
        within_cutoff = edges <= cutoffs[users]
        users, edges = np.divmod(
            np.sort(users[within_cutoff] * n_edges + edges[within_cutoff]), n_edges
        )
        keys, best_idx = np.unique(
            users * len(self._ids) + self._targets[edges], return_index=True
        )
        best_idx = np.sort(
            best_idx[
                rated_keys.take(np.searchsorted(rated_keys, keys), mode="clip") != keys
            ]
        )
        return users[best_idx], edges[best_idx], cutoffs < n_edges

    def _batch(
        self, user_ids: np.ndarray, ranks: np.ndarray, edges: np.ndarray
    ) -> pa.RecordBatch:
        endpoints = self._ids[self._targets[edges]], self._ids[self._sources[edges]]
        columns = [user_ids, ranks.astype(np.int32), *endpoints, self._cosines[edges]]
        return pa.record_batch(
            columns,
            names=["user_id", "rank", "item_id", "liked_item_id", "cosine_score"],
        )
