"""Per-task partial sums of the sparse item-item Gram matrix of the ratings. Spark performs the final aggregation."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Number of matrix entries to aggregate per chunk, sized to fit in the CPU cache.
SLAB_CELLS = 1 << 16

SUMS = ["sum_aa", "sum_bb", "sum_ab", "num_pairs"]


def partial_moments(
    batches: Iterable[pa.RecordBatch], min_product: float = 0.0
) -> Iterator[pa.RecordBatch]:
    """Aggregate complete tiles of (user_id, tile, side, partner_side, chosen, item_id, rating) into item pair sums.

    A rating is paired with ratings of later items on its tile's `partner_side` if at least one of the two is `chosen`.
    Items are ordered by id. If they have a positive `weight`, they are ordered by descending weight first, and two
    items are paired only if the product of their weights is at least `min_product`.
    The matrix product is computed item by item, across all of the task's users at once.
    """
    batches = list(batches)
    if not batches:
        return
    rows = pa.concat_batches(batches)
    item_ids, item_idx, upper_bounds = _item_order(rows, min_product)
    order, left_rows, match_starts, match_counts = _partner_ranges(
        rows, item_idx, upper_bounds
    )
    item_idx = item_idx[order]
    ratings = rows["rating"].to_numpy()[order]

    for chunk in chunk_slices(match_counts, SLAB_CELLS):
        counts = match_counts[chunk]
        left_items = item_idx[left_rows[chunk]]
        right_rows = np.arange(counts.sum()) + np.repeat(
            match_starts[chunk] - (np.cumsum(counts) - counts), counts
        )
        pair_keys = (
            np.repeat((left_items - left_items[0]) * len(item_ids), counts)
            + item_idx[right_rows]
        )
        pair_keys, sums = _sum_products(
            pair_keys, np.repeat(ratings[left_rows[chunk]], counts), ratings[right_rows]
        )
        a, b = np.divmod(pair_keys, len(item_ids))
        yield pa.record_batch(
            [item_ids[left_items[0] + a], item_ids[b], *sums],
            names=["item_a", "item_b", *SUMS],
        )


def chunk_slices(lengths: np.ndarray, size: int) -> Iterator[slice]:
    """Split `lengths` into contiguous slices that each sum to approximately `size`."""
    starts = np.flatnonzero(np.diff(np.cumsum(lengths) // size, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], None])


def _sum_products(
    keys: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys and their `SUMS`. Dense key ranges, such as a popular item's, skip the sort."""
    span = keys.max() + 1
    unique_keys, inverse = (
        (np.arange(span), keys)
        if span <= len(keys)
        else np.unique(keys, return_inverse=True)
    )
    sums = [np.bincount(inverse, weights) for weights in (x * x, y * y, x * y, None)]
    nonempty = np.flatnonzero(sums[-1])
    return unique_keys[nonempty], [column[nonempty] for column in sums]


def _factorize(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and each input value's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def _item_order(
    rows: pa.RecordBatch, min_product: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return item ids in pairing order, each row's item index, and each item's exclusive bound on matching indices."""
    ids, codes = _factorize(rows["item_id"])
    weights = np.ones(len(ids))
    if "weight" in rows.column_names:
        weights[codes] = rows["weight"].to_numpy()
    order = np.lexsort((ids, -weights))
    upper_bounds = np.searchsorted(
        -weights[order], -min_product / weights[order], side="right"
    )
    return ids[order], np.argsort(order)[codes], upper_bounds


def _partner_ranges(
    rows: pa.RecordBatch, items: np.ndarray, upper_bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort rows by tile, side, `chosen` and item, so that each row's matches form contiguous ranges.

    Returns the sort order, then the left row, start and length of each non-empty range of later items, sorted by item.
    """
    n_items = len(upper_bounds)
    (_, user_idx), (tile_ids, tile_idx) = _factorize(rows["user_id"]), _factorize(
        rows["tile"]
    )
    _, tile_idx = _factorize(pa.array(user_idx * len(tile_ids) + tile_idx))
    sides, partner_sides, chosen = (
        np.asarray(rows[name]) for name in ("side", "partner_side", "chosen")
    )
    # Each tile has four groups: two sides, each with non-chosen ratings followed by chosen ratings.
    keys = (tile_idx * 4 + sides * 2 + chosen) * n_items + items
    order = np.argsort(keys)
    keys = keys[order]
    items = items[order]
    partner_groups = (tile_idx * 4 + partner_sides * 2)[order]

    # Every rating pairs with the chosen group on its partner side. Chosen ratings also pair with the non-chosen group.
    chosen_rows = np.flatnonzero(chosen[order])
    left_rows = np.concatenate([np.arange(len(keys)), chosen_rows])
    groups = np.concatenate([partner_groups + 1, partner_groups[chosen_rows]])
    starts = np.searchsorted(keys, groups * n_items + items[left_rows], side="right")
    lengths = (
        np.searchsorted(keys, groups * n_items + upper_bounds[items[left_rows]])
        - starts
    )
    nonempty = np.flatnonzero(lengths > 0)
    nonempty = nonempty[np.argsort(items[left_rows[nonempty]])]
    return order, left_rows[nonempty], starts[nonempty], lengths[nonempty]
