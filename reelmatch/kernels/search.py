"""Exact top-k item search by dot product for a batch of users."""

import numpy as np
import pyarrow as pa

from reelmatch.kernels.arrays import ItemVectors, lists_to_matrix

# Each matrix multiplication scores one item group against one user batch, so the scores fit in the CPU cache.
MAX_GROUP_SIZE = 64
STEP_USERS = 1024
# Groups are sized to give at least this many per top-k position; with fewer, pruning is ineffective.
GROUPS_PER_PLACE = 5
# Upper bound on the relative rounding error of a dot product, regardless of summation order.
ROUNDING_SLACK = 1e-12


def top_k_items(
    users: pa.RecordBatch, items: ItemVectors, k: int
) -> list[pa.RecordBatch]:
    """Return the exact top `k` items by dot product per (user_id, features, seen) row, breaking ties by lower item id.

    `items` must include all `seen` ids, which are excluded from the results. Scores are computed in double precision.
    """
    item_ids, item_matrix = items
    group_size = np.clip(len(item_ids) // (GROUPS_PER_PLACE * k), 1, MAX_GROUP_SIZE)
    padded_items = np.pad(
        item_matrix.astype(np.float64), [(0, -len(item_ids) % group_size), (0, 0)]
    )
    item_groups = padded_items.reshape(-1, group_size, item_matrix.shape[1])
    user_batches = (
        users[start : start + STEP_USERS] for start in range(0, len(users), STEP_USERS)
    )
    return [_search(batch, item_ids, item_groups, k) for batch in user_batches]


def _search(
    users: pa.RecordBatch, item_ids: np.ndarray, item_groups: np.ndarray, k: int
) -> pa.RecordBatch:
    padded_items = item_groups.reshape(-1, item_groups.shape[2])
    user_vectors = lists_to_matrix(users["features"], padded_items.shape[1]).astype(
        np.float64
    )
    seen_user_idx = np.repeat(
        np.arange(len(users)), users["seen"].value_lengths().to_numpy()
    )
    seen = np.searchsorted(item_ids, users["seen"].flatten().to_numpy())

    user_idx, item_idx = _top_k_candidates(
        user_vectors,
        item_groups,
        _group_max_scores(
            user_vectors, item_groups, len(item_ids), seen_user_idx, seen
        ),
        k,
    )
    is_eligible = (item_idx < len(item_ids)) & ~np.isin(
        user_idx * len(padded_items) + item_idx,
        seen_user_idx * len(padded_items) + seen,
    )
    user_idx = user_idx[is_eligible]
    item_idx = item_idx[is_eligible]
    # Sum the terms in a fixed order so identical vectors get identical scores.
    scores = sum((user_vectors[user_idx] * padded_items[item_idx]).T)

    order = np.lexsort((item_idx, -scores, user_idx))
    rank = (
        np.arange(1, len(order) + 1) - np.searchsorted(user_idx[order], user_idx[order])
    ).astype(np.int32)
    top_k_idx = order[rank <= k]
    columns = [
        users["user_id"].take(user_idx[top_k_idx]),
        rank[rank <= k],
        item_ids[item_idx[top_k_idx]],
        scores[top_k_idx],
    ]
    return pa.record_batch(columns, names=["user_id", "rank", "item_id", "score"])


def _group_max_scores(
    user_vectors: np.ndarray,
    item_groups: np.ndarray,
    n_items: int,
    seen_user_idx: np.ndarray,
    seen: np.ndarray,
):
    """Return each user's maximum score over the unseen items in each group."""
    group_size = item_groups.shape[1]
    seen_order = np.argsort(seen)
    group_offsets = np.searchsorted(
        seen[seen_order], np.arange(len(item_groups) + 1) * group_size
    )
    user_vectors_t = user_vectors.T.copy()
    scores = np.empty((group_size, len(user_vectors)))
    max_scores = np.empty((len(item_groups), len(user_vectors)))
    for group_idx, group in enumerate(item_groups):
        np.matmul(group, user_vectors_t, out=scores)
        seen_in_group = seen_order[
            group_offsets[group_idx] : group_offsets[group_idx + 1]
        ]
        scores[seen[seen_in_group] % group_size, seen_user_idx[seen_in_group]] = -np.inf
        scores[: n_items - group_idx * group_size].max(
            axis=0, out=max_scores[group_idx]
        )
    return max_scores.T.copy()


def _top_k_candidates(
    user_vectors: np.ndarray, item_groups: np.ndarray, max_scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a small set of candidate (user, item) index pairs that includes each user's top `k`.

    The k-th highest group maximum is a lower bound on the top-k scores, so only groups that reach it are rescored.
    """
    threshold = (
        np.sort(max_scores)[:, [-k]]
        if len(item_groups) >= k
        else np.full((len(max_scores), 1), -np.inf)
    )
    # Scores of identical vectors can differ by rounding error, depending on their position in the matrix multiplication.
    is_tied = np.isclose(max_scores, threshold, rtol=ROUNDING_SLACK, atol=0)
    is_candidate = (max_scores > threshold) | (
        is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= k)
    )
    threshold = (
        threshold
        - ROUNDING_SLACK
        * np.abs(user_vectors).sum(axis=1, keepdims=True)
        * np.abs(item_groups).max()
    )
    candidates = []
    for group_idx in np.flatnonzero(is_candidate.any(axis=0)):
        users_to_rescore = np.flatnonzero(is_candidate[:, group_idx])
        row_idx, item_offsets = np.nonzero(
            user_vectors[users_to_rescore] @ item_groups[group_idx].T
            >= threshold[users_to_rescore]
        )
        candidates.append(
            (users_to_rescore[row_idx], group_idx * item_groups.shape[1] + item_offsets)
        )
    user_idx, item_idx = map(np.concatenate, zip(*candidates))
    return user_idx, item_idx
