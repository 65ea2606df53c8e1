"""Compact serialization of user rating histories (a few bytes per rating) for repeated scans during training."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from reelmatch.kernels.arrays import coded, from_bytes, to_bytes, unbundle_rows


def pack_histories(bundles: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each bundle of complete user histories (user_id, item_id, rating, ...) to one `histories` value."""
    for rows in unbundle_rows(bundles):
        users = rows["user_id"].dictionary_encode("encode")
        items = rows["item_id"].dictionary_encode()
        user_idx = users.indices.to_numpy().astype(np.int64)
        item_ranks = np.argsort(np.argsort(items.dictionary.to_numpy()))[
            items.indices.to_numpy()
        ]
        order = np.argsort(user_idx * len(items.dictionary) + item_ranks)
        offsets = np.insert(np.cumsum(np.bincount(user_idx)), 0, 0).astype(np.int32)
        columns = {
            f"{name}s": coded(rows[name].take(order)) for name in rows.column_names[1:]
        }
        lists = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in columns.items()
        }
        yield pa.record_batch(
            {
                "histories": [
                    to_bytes(pa.record_batch({"user_id": users.dictionary, **lists}))
                ]
            }
        )


def unpack_histories(packs: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize packed histories to (user_id, item_ids, ratings, ...), with each list sorted by ascending item id."""
    for batch in packs:
        for histories in map(from_bytes, batch["histories"]):
            user_ids, *list_cols = histories.columns
            list_cols = [
                pa.ListArray.from_arrays(col.offsets, col.values.dictionary_decode())
                for col in list_cols
            ]
            yield pa.record_batch([user_ids, *list_cols], names=histories.column_names)
