"""Word-level tokenization cache. Words repeat often, so each is encoded once and then looked up."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmatch.llm.kernels.batches import (
    flatten_bytes,
    list_offsets,
    build_list_array,
    to_list,
)

# The cache is cleared once it exceeds this size (nearly two million words).
CAPACITY_BYTES = 64 << 20
SLOT_BITS = 22
# Multipliers of the SplitMix64 generator.
HEAD_MIXER = 0xBF58476D1CE4E5B9
TAIL_MIXER = 0x94D049BB133111EB


class _BinaryBuffer:
    """Append-only buffer backing an Arrow binary array."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = bytearray(4)

    def extend(self, strings: pa.Array) -> None:
        data, offsets = flatten_bytes(strings)
        self._offsets += (offsets[1:] + len(self._data)).astype(np.int32).tobytes()
        self._data += data.tobytes()

    def view(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self._offsets) // 4 - 1, buffers)


def _hash_slots(words: pa.Array) -> np.ndarray:
    """Map each word to a slot with a fast hash of its first and last eight bytes. Collisions only cause misses."""
    data, offsets = flatten_bytes(words)
    byte_windows = np.ndarray(len(data) + 9, "<u8", np.pad(data, 8), strides=(1,))
    excess_bits = (8 * np.maximum(8 - np.diff(offsets), 0)).view(np.uint64)
    head = byte_windows[offsets[:-1] + 8] << excess_bits
    tail = byte_windows[offsets[1:]] >> excess_bits
    return (
        (head * np.uint64(HEAD_MIXER) ^ tail * np.uint64(TAIL_MIXER)) >> 64 - SLOT_BITS
    ).view(np.int64)


class WordCache:
    """Cache for `encode_words`, which returns each UTF-8 word's token ids as the bytes of an int32 array."""

    def __init__(self, encode_words: Callable[[list[bytes]], Iterable[bytes]]):
        self._encode_words = encode_words
        self._start_afresh()

    def _start_afresh(self) -> None:
        """Reset the cache. Every free slot points to entry 0, the empty word, which has no token ids."""
        self._entry_in, self._words, self._ids = (
            np.zeros(1 << SLOT_BITS, np.int32),
            _BinaryBuffer(),
            _BinaryBuffer(),
        )
        for buffer in (self._words, self._ids):
            buffer.extend(pa.array([b""]))

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache distinct words, and return their entry indices.

        Occupied slots are not overwritten, since the earlier word is likely to be more frequent.
        """
        entries = len(self._words.view()) + np.arange(len(words))
        slots = _hash_slots(words)
        self._ids.extend(
            pa.array(self._encode_words(to_list(words)), pa.large_binary())
        )
        self._words.extend(words)
        is_free = self._entry_in[slots] == 0
        self._entry_in[slots[is_free]] = entries[is_free]
        return entries

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each text's list of words as a list of token ids."""
        if self._words.view().nbytes + self._ids.view().nbytes > CAPACITY_BYTES:
            self._start_afresh()
        flat_words = words.flatten().cast(pa.binary())
        entries = self._entry_in[_hash_slots(flat_words)]
        cache_misses = np.flatnonzero(
            pc.not_equal(self._words.view().take(entries), flat_words)
        )
        new_words = flat_words.take(cache_misses).dictionary_encode()
        entries[cache_misses] = self._learn(new_words.dictionary)[
            new_words.indices.to_numpy()
        ]
        data, offsets = flatten_bytes(self._ids.view().take(entries))
        token_ids = data.view(np.int32)
        return build_list_array(
            token_ids, offsets[list_offsets(words)] // token_ids.itemsize
        )
