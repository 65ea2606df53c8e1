"""Split large serialized batches into small rows to limit how many batches a task holds in memory.

Spark sends Python 10,000 rows per batch by default. With megabyte-sized rows, that would be a task's entire input.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmatch.kernels.arrays import from_bytes, pack_rows, to_bytes, unpack_rows

PIECE_BYTES = 256


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch to one row with a list of `pieces`. Only the last piece is empty, acting as a terminator."""
    for batch in batches:
        payload = np.frombuffer(to_bytes(batch), np.uint8)
        pieces = pack_rows(
            payload, np.append(np.arange(0, len(payload), PIECE_BYTES), len(payload))
        )
        yield pa.record_batch(
            {"pieces": pa.ListArray.from_arrays([0, len(pieces)], pieces)}
        )


def reassemble_batches(
    piece_batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reverse `split_batches`, given one row per `piece`. Rows must be in order but may span input batches."""
    buffers = []
    for batch in piece_batches:
        pieces, start = batch["piece"], 0
        for end in np.flatnonzero(pc.binary_length(pieces).to_numpy() == 0):
            buffers.append(_pieces_to_bytes(pieces[start:end]))
            payload = np.concatenate(buffers)
            buffers = []
            start = end + 1
            yield from_bytes(pack_rows(payload, np.array([0]))[0])
        buffers.append(_pieces_to_bytes(pieces[start:]))


def _pieces_to_bytes(pieces: pa.Array) -> np.ndarray:
    return (
        unpack_rows(pieces, np.dtype(np.uint8))
        if len(pieces)
        else np.empty(0, np.uint8)
    )
