"""Vectorized union-find, used within a task to reduce any number of edges to at most one per node."""

import numpy as np


def union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the sets joined by each edge, in place. On entry and exit, `roots[n]` is the smallest node in n's set."""
    while True:
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        if not is_unmerged.any():
            return
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def star_links(node_ids: np.ndarray, roots: np.ndarray) -> dict[str, np.ndarray]:
    """Return an edge from every non-root node to its root, as columns of node ids."""
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return {"node": node_ids[non_roots], "other": node_ids[roots[non_roots]]}
