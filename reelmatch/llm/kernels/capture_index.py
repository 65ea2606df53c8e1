"""Reader and writer for capture index files.

Lines of `<url key> <page id> <JSON location>` are sorted and gzipped in blocks into `.cdx.gz` shards. Each shard has
a sidecar `.idx` block index with one line per block: its first key, last key, offset and length.
"""

import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from functools import lru_cache
from typing import NamedTuple

from reelmatch.llm.kernels.files import RangeReader, create, read_file, unique_name
from reelmatch.llm.kernels.warc_records import Page, compress, decompress, target_uri

CACHED_DIRECTORIES = 16
CACHED_BLOCKS = 64
# Scheme, user info, host, port, and path with query, excluding the fragment. Matches any string.
URL_PATTERN = r"(?:[^/?#]*://)?(?:[^/?#]*@)?([^/?#]*?)\.?(:\d+)?(?=[/?#]|$)([^#]*)"


class Shard(NamedTuple):
    first_key: str
    last_key: str
    name: str


class Block(NamedTuple):
    first_key: str
    last_key: str
    shard: str
    offset: int
    length: int


def url_key(url: str | None) -> str:
    """Convert a URL to a SURT-style key, so that a site's captures sort together.

    For example, `https://News.Example.org/a?b#c` becomes `org,example,news)/a?b`.
    """
    host, port, path_and_query = re.match(URL_PATTERN, target_uri(url)).groups("")
    return (
        f"{','.join(reversed(host.lower().split('.')))}{port}){path_and_query or '/'}"
    )


def capture_key(page: Page) -> str:
    """Return the key of a capture's index line. The trailing space prevents it from being a prefix of another key."""
    return f"{url_key(page.url)} {'-' if page.page_id is None else page.page_id} "


def index_line(page: Page, filename: str, offset: int, length: int) -> str:
    return capture_key(page) + json.dumps(
        {"name": filename, "offset": offset, "length": length}, separators=(",", ":")
    )


def write_shard(folder: str, blocks: Iterable[Sequence[str]]) -> Shard:
    """Write blocks of sorted index lines to a shard, along with its block index."""
    name, block_index = unique_name("index", ""), []
    with create(f"{folder}/{name}.cdx.gz") as stream:
        for lines in blocks:
            gzip_member = compress("".join(f"{line}\n" for line in lines).encode())
            first_key, last_key = (
                line[: line.rindex(" ") + 1] for line in (lines[0], lines[-1])
            )
            block_index.append((first_key, last_key, stream.tell(), len(gzip_member)))
            stream.write(gzip_member)
    with create(f"{folder}/{name}.idx") as stream:
        stream.write(
            "".join("\t".join(map(str, entry)) + "\n" for entry in block_index).encode()
        )
    return Shard(block_index[0][0], block_index[-1][1], name)


def _find_overlapping_spans(spans: Sequence[Shard | Block], prefix: str) -> Sequence:
    """Binary search the sorted key ranges for those that may contain a key with this prefix."""
    start = bisect_left(spans, prefix, key=lambda span: span.last_key)
    return spans[
        start : bisect_right(
            spans, prefix, start, key=lambda span: span.first_key[: len(prefix)]
        )
    ]


class CaptureIndex:
    """Looks up keys with one range read per block. Block indexes and blocks are LRU-cached."""

    def __init__(self, folder: str, shards: Sequence[tuple], reader: RangeReader):
        self._folder = folder
        self._shards = [Shard(*shard) for shard in shards]
        self._files = reader
        self._directory = lru_cache(CACHED_DIRECTORIES)(self._read_directory)
        self._lines = lru_cache(CACHED_BLOCKS)(self._read_block)

    def _read_directory(self, shard: str) -> list[Block]:
        entries = (
            line.split("\t")
            for line in read_file(f"{self._folder}/{shard}.idx")
            .decode()
            .split("\n")[:-1]
        )
        return [
            Block(first, last, shard, int(offset), int(length))
            for first, last, offset, length in entries
        ]

    def _read_block(self, shard: str, offset: int, length: int) -> list[str]:
        return (
            decompress(self._files.read(f"{shard}.cdx.gz", offset, length))
            .decode()
            .split("\n")[:-1]
        )

    def blocks(self, prefix: str) -> list[Block]:
        """Return the blocks that may contain keys with this prefix."""
        shards = _find_overlapping_spans(self._shards, prefix)
        return [
            block
            for shard in shards
            for block in _find_overlapping_spans(self._directory(shard.name), prefix)
        ]

    def locations(
        self, prefix: str, shard: str, offset: int, length: int
    ) -> list[dict]:
        """Return the file name, offset and length of every record in one block whose key has this prefix."""
        lines = self._lines(shard, offset, length)
        start = bisect_left(lines, prefix)
        stop = bisect_right(lines, prefix, start, key=lambda line: line[: len(prefix)])
        return [json.loads(line.rpartition(" ")[2]) for line in lines[start:stop]]
