"""Token file format: blocks of fixed-width, bit-packed token ids, followed by index tables.

    blocks      each up to BLOCK_IDS ids, least significant bit first, padded to a multiple of 64 ids
    tables      doc_ids[n_docs], doc_starts[n_docs + 1], block_starts[n_blocks + 1], block_offsets[n_blocks + 1]
    trailer     n_docs, n_unnamed, n_blocks, width, MAGIC

Tables and trailer are little-endian 64-bit integers. Starts are measured in tokens and offsets in bytes.
The first n_unnamed documents have a null doc_id.
"""

import struct

import numpy as np
import pyarrow as pa

from reelmatch.llm.kernels.batches import lengths_to_offsets

MAGIC = b"BITPACK1"
TRAILER = "<4q8s"
BLOCK_IDS = 1 << 13
# A group of 64 ids fills a whole number of 64-bit words at any bit width.
LANES = 64


def id_bit_width(vocab_size: int) -> int:
    """Return the minimum bit width that fits every id below `vocab_size`."""
    return max(1, (vocab_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    if len(ids) and not 0 <= ids.min() <= int(ids.max()) < 1 << width:
        raise ValueError(f"ids from {ids.min()} to {ids.max()} do not fit {width} bits")
    lanes = (
        np.pad(ids, (0, -len(ids) % LANES))
        .reshape(-1, LANES)
        .T.astype("<u8", order="C")
    )
    words = np.zeros((width, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 64)
        words[word] |= values << shift
        if shift + width > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.tobytes()


def unpack(packed: bytes, width: int) -> np.ndarray:
    """Decode the ids written by `pack`, including the padding."""
    words = np.frombuffer(packed, "<u8").reshape(-1, width).T.copy()
    lanes = np.empty((LANES, words.shape[1]), "<u4")
    for lane in range(LANES):
        word, shift = divmod(lane * width, 64)
        values = words[word] >> shift
        if shift + width > 64:
            values |= words[word + 1] << (64 - shift)
        lanes[lane] = values & ((1 << width) - 1)
    return lanes.T.ravel()


class TokenFileWriter:
    """Appends documents to a stream, keeping only the index tables in memory."""

    def __init__(self, stream: pa.NativeFile, width: int):
        self._stream, self._width = stream, width
        self._doc_ids: list[pa.Array] = []
        self._lengths: list[np.ndarray] = []
        self._blocks: list[tuple[int, int]] = []
        self.n_tokens = 0

    def append(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        self._doc_ids.append(doc_ids)
        self._lengths.append(lengths)
        offset = self._stream.tell()
        self._blocks += [
            (self.n_tokens + pos, offset + pos * self._width // 8)
            for pos in range(0, len(ids), BLOCK_IDS)
        ]
        self._stream.write(pack(ids, self._width))
        self.n_tokens += len(ids)

    def finish(self) -> pa.Array:
        """Write the index tables and trailer, and return the file's document ids."""
        doc_ids = pa.concat_arrays(self._doc_ids)
        blocks = np.array([*self._blocks, (self.n_tokens, self._stream.tell())])
        tables = [
            doc_ids.fill_null(0).to_numpy(),
            lengths_to_offsets(np.concatenate(self._lengths)),
            *blocks.T,
        ]
        self._stream.write(np.concatenate(tables).astype("<i8").tobytes())
        self._stream.write(
            struct.pack(
                TRAILER,
                len(doc_ids),
                doc_ids.null_count,
                len(blocks) - 1,
                self._width,
                MAGIC,
            )
        )
        return doc_ids


class TokenFile:
    """Random-access token file reader. Document n spans positions `doc_starts[n]` up to `doc_starts[n + 1]`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = max(0, file.size() - struct.calcsize(TRAILER))
        trailer = file.read_at(struct.calcsize(TRAILER), trailer_offset)
        if not trailer.endswith(MAGIC):
            raise ValueError("not a whole token file")
        n_docs, self.n_unnamed, n_blocks, self.width, _ = struct.unpack(
            TRAILER, trailer
        )
        sizes = [n_docs, n_docs + 1, n_blocks + 1, n_blocks + 1]
        tables = np.frombuffer(
            file.read_at(8 * sum(sizes), trailer_offset - 8 * sum(sizes)), "<i8"
        )
        self.doc_ids, self.doc_starts, self._block_starts, self._block_offsets = (
            np.split(tables, np.cumsum(sizes[:-1]))
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [start, stop), fetching only the required blocks in one range read."""
        if not 0 <= start <= stop <= self.doc_starts[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        first = np.searchsorted(self._block_starts, start, "right") - 1
        last = np.searchsorted(self._block_starts, stop)
        starts = self._block_starts[first : last + 1]
        offsets = self._block_offsets[first : last + 1]
        padded = unpack(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), self.width
        )
        positions = (offsets - offsets[0]) * 8 // self.width
        blocks = [
            padded[pos : pos + count] for pos, count in zip(positions, np.diff(starts))
        ]
        return np.concatenate([padded[:0], *blocks])[
            start - starts[0] : stop - starts[0]
        ]
