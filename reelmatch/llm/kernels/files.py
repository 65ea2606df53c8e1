"""Files in a shared folder, as tasks write and read them: on a mounted disk, HDFS, S3 or Cloud Storage."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

MAX_OPEN_FILES = 64


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"(?!file:)\w+://", path):
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
    return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)


def unique_name(prefix: str, extension: str) -> str:
    """A name that no other attempt at the same task will choose."""
    return f"{prefix}-{uuid.uuid4().hex}{extension}"


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears under its name only once it is whole."""
    system, target = resolve(path)
    folder = posixpath.dirname(target)
    draft = f"{folder}/{unique_name('.draft', '')}"
    system.create_dir(folder)
    with system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    system.move(draft, target)


def open_file(path: str) -> pa.NativeFile:
    system, location = resolve(path)
    return system.open_input_file(location)


def read_file(path: str) -> bytes:
    with open_file(path) as file:
        return file.read()


class RangeReader:
    """Reads byte ranges from the files of one folder, keeping the most recent ones open."""

    def __init__(self, folder: str):
        self._system, self._folder = resolve(folder)
        self._open: dict[str, pa.NativeFile] = {}

    def read(self, name: str, offset: int, length: int) -> bytes:
        file = self._open.pop(name, None) or self._system.open_input_file(
            f"{self._folder}/{name}"
        )
        self._open[name] = file
        if len(self._open) > MAX_OPEN_FILES:
            self._open.pop(next(iter(self._open))).close()
        return file.read_at(length, offset)

    def close(self) -> None:
        while self._open:
            self._open.popitem()[1].close()
