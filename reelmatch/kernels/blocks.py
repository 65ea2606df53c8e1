"""Pair ratings across two item blocks, so that each item pair is fully aggregated in a single task."""

import itertools
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmatch.kernels.arrays import (
    coded,
    from_bytes,
    downcast_unsigned,
    to_bytes,
    unbundle_rows,
)
from reelmatch.kernels.moments import SLAB_CELLS, SUMS, chunk_slices

Batches = Iterable[pa.RecordBatch]

# Products are scattered over a large accumulator, so use smaller chunks to stay within the CPU cache.
PRODUCTS_PER_CHUNK = 1 << 14

SIGNS = {"rating": 1, "old_rating": -1}


class Block(NamedTuple):
    """A block of item ids and their rating counts, sorted by descending count."""

    ids: np.ndarray
    weights: np.ndarray


class Segment:
    """Ratings from a subset of users within one block, sorted by user and by item index within the block."""

    def __init__(self, packed: pa.Scalar):
        self.rows = from_bytes(packed)
        self.users = np.cumsum(self.rows["step"].to_numpy(), dtype=np.int64)
        self.places = self.rows["place"].to_numpy()
        self.ratings = self.rows["rating"].dictionary_decode().to_numpy()
        self.chosen = np.asarray(self.rows["chosen"])


def pack_tiles(bundles: Batches, blocks: list[Block], only_chosen: bool) -> Batches:
    """Pack bundles of complete user histories (user_id, item_id, rating, chosen, ...) into one row per block pair.

    Each row stores the two blocks' segments as `left` and `right`, at about two bytes per rating. `old_rating` values
    are emitted as separate rows with a `sign` of -1, and an infinite rating marks a missing value. If `only_chosen`
    is set, each row omits ratings that are neither chosen nor paired with a chosen rating.
    """
    histories = list(unbundle_rows(bundles))
    if not histories:
        return
    histories = pa.concat_batches(histories)
    rating_cols = [name for name in SIGNS if name in histories.column_names]
    for rating_col in rating_cols:
        rows = histories.drop_columns(rating_cols).append_column(
            "rating", histories[rating_col]
        )
        for a, b, left, right in _build_tiles(
            rows.filter(pc.invert(pc.is_inf(rows["rating"]))), blocks, only_chosen
        ):
            tile = {
                "block_a": a,
                "block_b": b,
                "sign": SIGNS[rating_col],
                "left": left,
                "right": right,
            }
            yield pa.RecordBatch.from_pylist([tile])


def _build_tiles(
    rows: pa.RecordBatch, blocks: list[Block], only_chosen: bool
) -> Iterator[tuple[int, int, bytes, bytes]]:
    sizes = [len(block.ids) for block in blocks]
    item_idx = pc.index_in(
        rows["item_id"], pa.array(np.concatenate([block.ids for block in blocks]))
    ).to_numpy()
    block_ids = np.repeat(np.arange(len(blocks)), sizes)[item_idx]
    local_idx = downcast_unsigned(np.concatenate([np.arange(size) for size in sizes]))[
        item_idx
    ]
    user_idx = rows["user_id"].dictionary_encode().indices.to_numpy()
    order = np.argsort((block_ids * len(rows) + user_idx) * max(sizes) + local_idx)
    columns = {
        name: rows[name]
        for name in rows.column_names
        if name not in ("user_id", "item_id")
    }
    encoded = pa.record_batch(
        columns | {"place": local_idx, "rating": coded(rows["rating"])}
    )
    by_block = enumerate(np.split(order, np.cumsum(np.bincount(block_ids))))
    by_block = {
        block_id: (user_idx[row_idx], encoded.take(row_idx))
        for block_id, row_idx in by_block
        if len(row_idx)
    }

    @cache
    def pack_segment(block_id: int, other_block_id: int | None = None) -> bytes:
        users, block_rows = by_block[block_id]
        if other_block_id is not None:
            other_users, other_rows = by_block[other_block_id]
            chosen_users = other_users[np.asarray(other_rows["chosen"])]
            is_paired = np.asarray(block_rows["chosen"]) | np.isin(
                users, chosen_users, kind="table"
            )
            users = users[is_paired]
            block_rows = block_rows.filter(is_paired)
        return to_bytes(
            block_rows.append_column(
                "step", pa.array(downcast_unsigned(np.diff(users, prepend=0)))
            ),
            "zstd",
        )

    for a, b in itertools.combinations_with_replacement(by_block, 2):
        yield (
            (a, b, pack_segment(a, b), pack_segment(b, a))
            if only_chosen
            else (a, b, pack_segment(a), pack_segment(b))
        )


def block_moments(
    tiles: Batches, blocks: list[Block], only_chosen: bool, min_product: float = 0.0
) -> Batches:
    """Aggregate `pack_tiles` rows into signed sums per item pair. Memory usage depends only on the block sizes.

    Two items are paired only if the product of their weights is at least `min_product`.
    """
    tile_sums = {}
    for (a, b), sign, left, right in _unpack_tiles(tiles):
        width = len(blocks[b].ids)
        if (a, b) not in tile_sums:
            tile_sums[a, b] = np.zeros((len(blocks[a].ids) * width, len(SUMS)))
        upper_bounds = None
        if min_product:
            upper_bounds = np.searchsorted(
                -blocks[b].weights, -min_product / blocks[a].weights, side="right"
            )
        mask_pairs = [(np.ones_like(left.chosen), np.ones_like(right.chosen))]
        if only_chosen:
            mask_pairs = [
                (left.chosen, np.ones_like(right.chosen)),
                (~left.chosen, right.chosen),
            ]
        accumulate = np.add.at if sign > 0 else np.subtract.at
        for masks in mask_pairs:
            for left_rows, counts, right_items, y in _iter_pair_chunks(
                left, right, *masks, upper_bounds
            ):
                pair_keys = (
                    np.repeat(left.places[left_rows].astype(np.int64) * width, counts)
                    + right_items
                )
                x = np.repeat(left.ratings[left_rows], counts)
                for column, values in zip(
                    tile_sums[a, b].T, (x * x, y * y, x * y, 1.0)
                ):
                    accumulate(column, pair_keys, values)
    for (a, b), sums in tile_sums.items():
        yield from _moment_batches(
            blocks[a].ids, blocks[b].ids, sums, is_symmetric=a == b
        )


def block_predictions(batches: Batches, blocks: list[Block]) -> Batches:
    """For each chosen rating, sum the user's non-chosen ratings weighted by item-item cosine similarity.

    A tile's `edges`, bundles of (item_a, item_b, cosine_score), must precede its `pack_tiles` rows, which store each
    chosen rating's user id in `asker`. Yields partial sums: (user_id, item_id, rating, n_neighbors, weight, weighted).
    """
    cosines = {}
    for batch in batches:
        bundles = batch.filter(batch["edges"].is_valid())
        block_pairs = zip(
            bundles["block_a"].to_pylist(), bundles["block_b"].to_pylist()
        )
        for (a, b), edges in zip(
            block_pairs,
            unbundle_rows([pa.RecordBatch.from_struct_array(bundles["edges"])]),
        ):
            for tile in {(a, b), (b, a)} - cosines.keys():
                cosines[tile] = np.full(
                    [len(blocks[block_id].ids) for block_id in tile], np.nan
                )
            indices = [
                pc.index_in(ids, pa.array(blocks[block_id].ids))
                for ids, block_id in zip(edges.columns, (a, b))
            ]
            matched_edges = pa.record_batch(
                [*indices, edges["cosine_score"]], names=edges.column_names
            ).drop_null()
            i, j, scores = (column.to_numpy() for column in matched_edges.columns)
            cosines[a, b][i, j] = cosines[b, a][j, i] = scores
        for (a, b), _, left, right in _unpack_tiles(
            [batch.filter(batch["edges"].is_null())]
        ):
            for tile, segments in {
                (a, b): (left, right),
                (b, a): (right, left),
            }.items():
                if tile in cosines:
                    yield _sum_weighted_ratings(
                        *segments, cosines[tile], blocks[tile[0]].ids
                    )


def _sum_weighted_ratings(
    left: Segment, right: Segment, cosines: np.ndarray, left_ids: np.ndarray
) -> pa.RecordBatch:
    sums = np.zeros((3, len(left.users)))
    for left_rows, counts, right_items, ratings in _iter_pair_chunks(
        left, right, left.chosen, ~right.chosen
    ):
        weights = cosines.take(
            np.repeat(
                left.places[left_rows].astype(np.int64) * cosines.shape[1], counts
            )
            + right_items
        )
        is_edge = ~np.isnan(weights)
        weights = np.where(is_edge, weights, 0.0)
        sums[:, left_rows] = np.add.reduceat(
            [is_edge, weights, weights * ratings], np.cumsum(counts) - counts, axis=1
        )
    matched = np.flatnonzero(sums[0])
    keys = (
        left.rows["asker"].take(matched),
        left_ids[left.places[matched]],
        left.ratings[matched],
    )
    names = ["user_id", "item_id", "rating", "n_neighbors", "weight", "weighted"]
    return pa.record_batch(
        [*keys, sums[0, matched].astype(np.int64), sums[1, matched], sums[2, matched]],
        names=names,
    )


def _unpack_tiles(
    tiles: Batches,
) -> Iterator[tuple[tuple[int, int], int, Segment, Segment]]:
    for batch in tiles:
        for a, b, sign, left, right in zip(
            *batch.select(["block_a", "block_b", "sign", "left", "right"]).columns
        ):
            yield (a.as_py(), b.as_py()), sign.as_py(), Segment(left), Segment(right)


def _iter_pair_chunks(
    left: Segment,
    right: Segment,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
    upper_bounds: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Join the masked segments on user. Yield chunks of (left rows, match counts, right item indices, right ratings).

    `upper_bounds` maps each left item index to an exclusive upper bound on the right item indices it can pair with.
    """
    left_rows = np.flatnonzero(left_mask)
    right_rows = np.flatnonzero(right_mask)
    left_users = left.users[left_rows]
    right_users = right.users[right_rows]
    items = right.places[right_rows]
    ratings = right.ratings[right_rows]
    user_counts = np.bincount(right_users, minlength=left_users.max(initial=0) + 1)
    starts = (np.cumsum(user_counts) - user_counts)[left_users]
    counts = user_counts[left_users]
    if upper_bounds is not None:
        counts = (
            np.searchsorted(
                (right_users << 32) + items,
                (left_users << 32) + upper_bounds[left.places[left_rows]],
            )
            - starts
        )
    matched = np.flatnonzero(counts)
    matched = matched[np.argsort(left.places[left_rows[matched]], kind="stable")]
    left_rows = left_rows[matched]
    starts = starts[matched]
    counts = counts[matched]
    for chunk in chunk_slices(counts, PRODUCTS_PER_CHUNK):
        ends = np.cumsum(counts[chunk])
        match_idx = np.arange(ends[-1]) + np.repeat(
            starts[chunk] - (ends - counts[chunk]), counts[chunk]
        )
        yield left_rows[chunk], counts[chunk], items.take(match_idx), ratings.take(
            match_idx
        )


def _moment_batches(
    left_ids: np.ndarray, right_ids: np.ndarray, sums: np.ndarray, is_symmetric: bool
) -> Batches:
    for start in range(0, len(sums), SLAB_CELLS):
        pair_keys = start + np.flatnonzero(sums[start : start + SLAB_CELLS].any(axis=1))
        a = left_ids[pair_keys // len(right_ids)]
        b = right_ids[pair_keys % len(right_ids)]
        aa, bb, ab, n_pairs = sums[pair_keys].T
        columns = [
            np.minimum(a, b),
            np.maximum(a, b),
            np.where(a < b, aa, bb),
            np.where(a < b, bb, aa),
            ab,
        ]
        batch = pa.record_batch(
            [*columns, n_pairs.astype(np.int64)], names=["item_a", "item_b", *SUMS]
        )
        yield batch.filter(a < b) if is_symmetric else batch
