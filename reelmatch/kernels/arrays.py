"""Conversions between Arrow columns and matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Item ids in ascending order, and their vectors as the rows of a matrix.
ItemVectors = tuple[np.ndarray, np.ndarray]


def lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def pack_rows(values: np.ndarray, starts: np.ndarray | None = None) -> pa.Array:
    """View an array's buffer as a binary column, with one value per row or per row range beginning at `starts`."""
    values = np.ascontiguousarray(values)
    starts = np.arange(len(values)) if starts is None else starts
    offsets = (np.append(starts, len(values)) * values.strides[0]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def unpack_rows(rows: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Return a zero-copy view of a binary column as a flat array of `dtype`."""
    _, offsets, data = rows.buffers()
    offset_type = np.int64 if rows.type == pa.large_binary() else np.int32
    start, end = np.frombuffer(offsets, offset_type, rows.offset + len(rows) + 1)[
        [rows.offset, -1]
    ]
    return np.frombuffer(data, dtype, (end - start) // dtype.itemsize, start)


def item_vectors(items: pa.Table, width: int) -> ItemVectors:
    sorted_items = items.sort_by("item_id")
    return sorted_items["item_id"].to_numpy(), lists_to_matrix(
        sorted_items["features"].combine_chunks(), width
    )


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def coded(values: pa.Array) -> pa.DictionaryArray:
    """Dictionary-encode an array using the smallest possible index type."""
    encoded = values.dictionary_encode()
    return pa.DictionaryArray.from_arrays(
        downcast_unsigned(encoded.indices.to_numpy()), encoded.dictionary
    )


def to_bytes(batch: pa.RecordBatch, compression: str | None = None) -> bytes:
    """Serialize a batch to Arrow IPC bytes, which Spark can transfer without per-row overhead."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_bytes(packed: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def unbundle_rows(bundles: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each bundle (a row of equal-length arrays) into its own record batch."""
    for batch in bundles:
        for arrays in zip(*batch.columns):
            yield pa.record_batch(
                [array.values for array in arrays], names=batch.column_names
            )
