"""Helpers to split Arrow batches into size-bounded slices and convert between Arrow columns and flat arrays."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive row slices whose total weight, excluding the last row, is at most `max_weight`."""
    if len(weights):
        slice_ids = (np.cumsum(weights, dtype=np.int64) - weights) // max_weight
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(),
            len(weights),
        ]
        yield from itertools.starmap(slice, itertools.pairwise(boundaries))


def text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split batches at row boundaries into slices of about `SLICE_BYTES`, replacing nulls with empty strings."""
    for texts in batches:
        for row_slice in slices_by_weight(
            pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES
        ):
            yield texts[row_slice].fill_null("")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of the lists in `lists.flatten()`."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def build_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and their offsets into it."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> pa.Array:
    """Split each text on ASCII whitespace. Empty or blank text yields the single word ''."""
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))


def to_list(strings: pa.Array) -> list:
    """Convert to a Python list, several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()
