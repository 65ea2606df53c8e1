"""Encode HTML blocks as a stream of tag and word tokens, for counting substrings within or across streams."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelmatch.llm.kernels.batches import (
    list_offsets,
    lengths_to_offsets,
    split_words,
    to_list,
)
from reelmatch.llm.kernels.html_blocks import Block
from reelmatch.llm.kernels.suffix_array import (
    max_covering_counts,
    count_pages_per_substring,
)


class TokenStream:
    """Concatenated pages, each ending in a unique sentinel token. A substring is `length` tokens within one page."""

    def __init__(self, pages: Sequence[list[Block]], length: int):
        self.blocks = [block for page in pages for block in page]
        self.page = np.repeat(np.arange(len(pages)), list(map(len, pages)))
        self.n_words = np.array(
            [block.text.count(" ") + 1 for block in self.blocks], np.int64
        )
        words = split_words(
            pa.array(
                [f"{block.tags} {block.text}" for block in self.blocks], pa.string()
            )
        )
        encoded = words.flatten().dictionary_encode()
        offsets = list_offsets(words)
        page_ends = offsets[lengths_to_offsets(list(map(len, pages)))[1:]]
        self._length, self._words, self._block_ends = (
            length,
            encoded.dictionary,
            offsets[1:] + self.page,
        )
        self._tokens = np.insert(
            encoded.indices.to_numpy(),
            page_ends,
            len(self._words) + np.arange(len(pages)),
        )
        self._pages = np.repeat(
            np.arange(len(pages)), np.diff(page_ends, prepend=0) + 1
        )

    def substrings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and page count of each distinct substring."""
        counts, starts = count_pages_per_substring(
            self._tokens, self._pages, self._length
        )
        hashes, fits_in_page = self._hashes()
        starts = starts[fits_in_page[starts]]
        return hashes[starts], counts[starts]

    def counts(self) -> np.ndarray:
        """Return the number of pages in this stream that contain the substring starting at each position."""
        return count_pages_per_substring(self._tokens, self._pages, self._length)[0]

    def counts_from(
        self, substring_hashes: pa.ChunkedArray, n_pages: pa.ChunkedArray
    ) -> np.ndarray:
        """Like `counts`, but look up precomputed page counts by substring hash. Missing hashes default to 1."""
        hashes, fits_in_page = self._hashes()
        return np.where(
            fits_in_page,
            n_pages.take(pc.index_in(hashes, substring_hashes)).fill_null(1).to_numpy(),
            1,
        )

    def covered_words(self, is_repeat: np.ndarray) -> np.ndarray:
        """Count the words in each block covered by a substring that starts where `is_repeat` is true."""
        return self._words_among(max_covering_counts(is_repeat, self._length))

    def copied_words(self, is_repeat: np.ndarray) -> np.ndarray:
        """Like `covered_words`, but only count substrings that lie within the block's text or contain all of it.

        Substrings that are mostly template and only partly overlap a block repeat by chance on any large host.
        """
        starts = self._block_ends - self.n_words
        ends = self._block_ends
        deltas = np.zeros(len(is_repeat) + self._length - 1, np.int8)
        deltas[starts], deltas[ends] = 1, -1
        cum_words = lengths_to_offsets(np.cumsum(deltas))
        cum_repeats = lengths_to_offsets(is_repeat)
        inner = self.covered_words(
            is_repeat
            & (cum_words[self._length :] - cum_words[: -self._length] == self._length)
        )
        return np.where(
            cum_repeats[starts + 1] > cum_repeats[np.maximum(ends - self._length, 0)],
            self.n_words,
            inner,
        )

    def _words_among(self, token_mask: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(token_mask)
        return (
            prefix_sums[self._block_ends] - prefix_sums[self._block_ends - self.n_words]
        )

    def _hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's substring hash (stable across streams) and whether the substring fits in its page."""
        n_tokens = len(self._tokens)
        vocab_size = len(self._words)
        word_hashes = np.array(
            [*map(xxhash.xxh64_intdigest, to_list(self._words.cast(pa.binary()))), 0],
            np.uint64,
        )
        tokens = np.pad(
            np.minimum(self._tokens, vocab_size),
            (0, self._length),
            constant_values=vocab_size,
        )
        token_hashes = word_hashes[tokens]
        cum_sentinels = lengths_to_offsets(tokens == vocab_size)
        hashes = np.zeros(n_tokens, np.uint64)
        for offset in range(self._length):
            hashes = (hashes ^ token_hashes[offset : offset + n_tokens]) * np.uint64(
                0x9E3779B97F4A7C15
            )
            hashes ^= hashes >> 32
        return (
            hashes.view(np.int64),
            cum_sentinels[self._length : self._length + n_tokens]
            == cum_sentinels[:n_tokens],
        )
