"""Padded rating matrices with one row per user or item, for batching many small regressions."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmatch.kernels.arrays import coded, from_bytes, downcast_unsigned, to_bytes

# Groups are bucketed by length. Lengths in a bucket differ by less than this factor and are padded to match.
LENGTH_RATIO = 1.2
# Maximum rows and groups per stack, chosen so that a stack fits in the CPU cache.
STACK_ROWS = 16384
STACK_GROUPS = 1024


class Stack(NamedTuple):
    """A batch of rating groups, each with a zero-based index (`owners`), a count, and rows of partners and ratings.

    `partners` holds one-based indices of the opposite side (a user's items or an item's users). Rows are zero-padded.
    """

    owners: np.ndarray
    counts: np.ndarray
    partners: np.ndarray
    ratings: np.ndarray


class Layout(NamedTuple):
    """Complete user histories, stacked by user and by item, with the arrays that map stack indices to ids."""

    user_ids: pa.Array
    item_ids: np.ndarray
    by_user: Iterator[Stack]
    by_item: Iterator[Stack]


def padded_groups(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket contiguous row groups by length and yield batches of (group indices, row indices padded with -1)."""
    starts = np.cumsum(counts) - counts
    buckets = np.ceil(np.log(counts) / np.log(LENGTH_RATIO))
    for bucket in np.unique(buckets):
        bucket_groups = np.flatnonzero(buckets == bucket)
        offsets = np.arange(counts[bucket_groups].max())
        batch_size = np.clip(STACK_ROWS // len(offsets), 1, STACK_GROUPS)
        for groups in np.split(
            bucket_groups, range(batch_size, len(bucket_groups), batch_size)
        ):
            yield groups, np.where(
                offsets < counts[groups, None], starts[groups, None] + offsets, -1
            )


def build_stacks(
    group_idx: np.ndarray, partner_idx: np.ndarray, ratings: np.ndarray
) -> Iterator[Stack]:
    """Build stacks from unsorted ratings with zero-based group and partner indices."""
    # Narrow integer types use radix sort, which is several times faster than a comparison sort.
    order = np.argsort(downcast_unsigned(group_idx), kind="stable")
    yield from _stack_runs(np.bincount(group_idx), partner_idx[order], ratings[order])


def _stack_runs(
    counts: np.ndarray, partner_idx: np.ndarray, ratings: np.ndarray
) -> Iterator[Stack]:
    group_idx = np.flatnonzero(counts)
    counts = counts[counts > 0]
    partner_idx = np.pad(downcast_unsigned(partner_idx + 1), (0, 1))
    ratings = np.pad(ratings, (0, 1))
    for groups, rows in padded_groups(counts):
        yield Stack(
            group_idx[groups],
            counts[groups],
            partner_idx.take(rows),
            ratings.take(rows),
        )


def lay_out(histories: pa.RecordBatch) -> Layout:
    """Build a layout from (user_id, item_ids, ratings) rows. The user and item stacks are built lazily."""
    counts = histories["item_ids"].value_lengths().to_numpy().astype(np.int64)
    items = histories["item_ids"].flatten().dictionary_encode()
    item_idx = items.indices.to_numpy()
    ratings = histories["ratings"].flatten().to_numpy()
    by_item = build_stacks(
        item_idx, np.repeat(np.arange(len(counts), dtype=np.int32), counts), ratings
    )
    return Layout(
        histories["user_id"],
        items.dictionary.to_numpy(),
        _stack_runs(counts, item_idx, ratings),
        by_item,
    )


def pack_layout(layout: Layout) -> pa.RecordBatch:
    """Serialize a layout to one row of binary columns, using about seven bytes per rating."""
    packed_ids = [
        to_bytes(pa.record_batch({"id": ids}))
        for ids in (layout.user_ids, layout.item_ids)
    ]
    values = [*packed_ids, _pack_stacks(layout.by_user), _pack_stacks(layout.by_item)]
    return pa.record_batch([[value] for value in values], names=Layout._fields)


def unpack_layouts(packs: Iterable[pa.RecordBatch]) -> Iterator[Layout]:
    for batch in packs:
        for packed_user_ids, packed_item_ids, *packed_stacks in zip(*batch.columns):
            user_ids, item_ids = (
                from_bytes(packed)["id"]
                for packed in (packed_user_ids, packed_item_ids)
            )
            yield Layout(
                user_ids, item_ids.to_numpy(), *map(_unpack_stacks, packed_stacks)
            )


def _pack_stacks(stacks: Iterable[Stack]) -> bytes:
    columns = {}
    for name, arrays in zip(Stack._fields, zip(*stacks)):
        offsets = np.cumsum([0, *(array.size for array in arrays)], dtype=np.int32)
        values = np.concatenate([array.ravel() for array in arrays])
        values = (
            coded(pa.array(values)) if name == "ratings" else downcast_unsigned(values)
        )
        columns[name] = pa.ListArray.from_arrays(offsets, values)
    return to_bytes(pa.record_batch(columns))


def _unpack_stacks(packed: pa.Scalar) -> Iterator[Stack]:
    batch = from_bytes(packed)
    group_idx, counts = (
        batch[name].values.to_numpy().astype(np.int64) for name in ("owners", "counts")
    )
    partner_idx = batch["partners"].values.to_numpy()
    ratings = batch["ratings"].values
    codes = ratings.indices.to_numpy()
    dictionary = ratings.dictionary.to_numpy()
    offset_lists = (batch[name].offsets.to_pylist() for name in ("owners", "partners"))
    for groups, cells in zip(
        *(map(slice, offsets, offsets[1:]) for offsets in offset_lists)
    ):
        rows = (
            flat.reshape(groups.stop - groups.start, -1)
            for flat in (partner_idx[cells], dictionary.take(codes[cells]))
        )
        yield Stack(group_idx[groups], counts[groups], *rows)
