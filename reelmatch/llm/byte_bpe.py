"""Byte-level BPE from a rank file, using a segment tree to find the next merge in logarithmic time."""

import base64
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelmatch.llm.kernels.batches import (
    SLICE_BYTES,
    unflatten_bytes,
    flatten_bytes,
    list_offsets,
    build_list_array,
    slices_by_weight,
    text_slices,
)
from reelmatch.llm.kernels.word_cache import WordCache
from reelmatch.llm.vocabularies import cache_per_worker

# Pre-tokenization pattern published with the rank files. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_WHITESPACE_CODE_POINT = 0x3000
NO_RANK = 1 << 30


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a piece as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    Leaf p of the segment tree holds rank * width + p for the pair starting at byte p. Each internal node holds the
    minimum of its children, so the root gives the next merge. A merge updates three leaves, so n bytes take O(n log n).
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    sentinel = NO_RANK * width
    tree = [sentinel] * (2 * width)
    for start in range(n - 1):
        tree[width + start] = (
            ranks.get(piece[start : start + 2], NO_RANK) * width + start
        )
    for node in range(width - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    # The current tokens form a doubly linked list, indexed by starting byte offset.
    next_start = list(range(1, n + 1))
    prev_start = list(range(-1, n))
    while tree[1] < sentinel:
        start = tree[1] % width
        right_start = next_start[start]
        left_start = prev_start[start]
        end = next_start[start] = next_start[right_start]
        prev_start[end] = start
        rank = (
            ranks.get(piece[start : next_start[end]], NO_RANK) if end < n else NO_RANK
        )
        _set_leaf(tree, width + right_start, sentinel)
        _set_leaf(tree, width + start, rank * width + start)
        if left_start >= 0:
            _set_leaf(
                tree,
                width + left_start,
                ranks.get(piece[left_start:end], NO_RANK) * width + left_start,
            )

    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


def _set_leaf(tree: list[int], node: int, value: int) -> None:
    while node and tree[node] != value:
        tree[node] = value
        if tree[node ^ 1] < value:
            value = tree[node ^ 1]
        node >>= 1


class _Codec:
    """Per-worker encoder and decoder that holds the vocabulary and word cache."""

    def __init__(self, rank_file: str):
        entries = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        by_rank = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary()
        )
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._cache = WordCache(lambda words: map(self._encode_word, words))
        # Lookup table of whether two consecutive bytes can end a whitespace character.
        self._ends_space = np.zeros((256, 256), bool)
        for space in regex.findall(
            r"\s", "".join(map(chr, range(MAX_WHITESPACE_CODE_POINT + 1)))
        ):
            *prefix, last_byte = space.encode()
            self._ends_space[prefix[-1] if prefix else slice(None), last_byte] = True

    def _encode_word(self, word: bytes) -> bytes:
        ids = array("i")
        for piece in self._pattern.findall(word.decode(errors="surrogateescape")):
            ids.extend(merge_piece(piece.encode(errors="surrogateescape"), self._ranks))
        return ids.tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Split texts at the start of whitespace runs and encode each word. No piece spans these boundaries."""
        data, offsets = flatten_bytes(texts)
        space_idx = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_idx] = ~self._ends_space[
            data[space_idx - 2], data[space_idx - 1]
        ]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return self._cache.encode(
            build_list_array(
                unflatten_bytes(data, bounds), np.searchsorted(bounds, offsets)
            )
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        bounds = list_offsets(ids)
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        data, offsets = flatten_bytes(tokens)
        invalid = ids.is_null().to_numpy(zero_copy_only=False)
        invalid[
            np.searchsorted(bounds, np.flatnonzero(tokens.is_null()), "right") - 1
        ] = True
        return (
            unflatten_bytes(data, offsets[bounds])
            .take(pa.array(np.arange(len(ids)), mask=invalid))
            .cast(pa.binary())
        )


class ByteBpe:
    """BPE column functions for a rank file, which has one base64 token and its rank per line.

    Special tokens are not recognized: their strings are encoded as ordinary text. Null text is encoded as an empty
    string. Rows are processed independently, so no shuffle is needed.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        self._codec = cache_per_worker(spark, rank_file, _Codec)

    def encode(self, text: Column) -> Column:
        """Encode text as an array of integer token ids."""
        get_codec = self._codec

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(get_codec().encode, text_slices(batches))

        return encode(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""
        get_codec = self._codec

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for row_slice in slices_by_weight(
                    np.diff(list_offsets(batch)), SLICE_BYTES
                ):
                    yield get_codec().decode(batch[row_slice])

        return decode(ids.cast("array<int>"))

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in a single Python UDF, returning a struct of token `ids` and `decoded` bytes."""
        get_codec = self._codec

        @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(get_codec().encode, text_slices(batches)):
                yield pa.StructArray.from_arrays(
                    [ids, get_codec().decode(ids)], ["ids", "decoded"]
                )

        return round_trip(text.cast("string"))
