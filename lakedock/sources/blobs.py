"""I/O for files represented as rows. Small files are inlined in ``content``; larger ones have a ``location`` URI."""

from __future__ import annotations

import hashlib
import io
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Content above this size is split into pieces or passed by location. The threshold does not affect results.
PIECE_BYTES = 8 << 20
BATCH_BYTES = 32 << 20

_CHUNK_BYTES = 1 << 20


class StoreError(Exception):
    """A read from storage failed. This does not imply that the file is corrupt, so the task must be retried."""


def apply_file_udf(
    func: Callable[..., object], return_type: str, wanted: Column, *args: Column
) -> Column:
    """Apply ``func(*args)`` where ``wanted`` is true. Other rows yield null, and their data is not sent to Python.

    A small batch of object keys or zip files can expand to a huge amount of content, so results are flushed as
    soon as they reach BATCH_BYTES.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for row_number, row in enumerate(batch, 1):
                results.append(func(*row.as_py().values()) if row.is_valid else None)
                buffered_bytes += _byte_length(results[-1])
                if buffered_bytes >= BATCH_BYTES or row_number == len(batch):
                    yield pa.array(results, arrow_type)
                    results, buffered_bytes = [], 0

    inputs = F.struct(*(arg.alias(f"_{index}") for index, arg in enumerate(args)))
    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it in every filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        F.when(wanted, inputs)
    )


def join_uri(root: str, path: str) -> str:
    """Return the URI of ``path`` under ``root``, which may be a URI or a local directory."""
    parts = urlsplit(root if urlsplit(root).scheme else Path(root).absolute().as_uri())
    return parts._replace(path=f"{parts.path.rstrip('/')}/{quote(path)}").geturl()


def open_file(content: bytes | None, location: str | None) -> BinaryIO:
    """Open the file at ``location``, or else the inline ``content``, as a seekable binary stream."""
    if location is None:
        return io.BytesIO(content)
    file_system, path = FileSystem.from_uri(location)
    return io.BufferedReader(
        _StoredFile(file_system.open_input_file(path)), _CHUNK_BYTES
    )


def iter_chunks(source: BinaryIO) -> Iterator[bytes]:
    while chunk := source.read(_CHUNK_BYTES):
        yield chunk


def write_file(base_uri: str, chunks: Iterable[bytes]) -> str:
    """Stream bytes to a new file under ``base_uri`` and return its URI. Each attempt gets a unique file name."""
    location = join_uri(base_uri, uuid.uuid4().hex)
    file_system, path = FileSystem.from_uri(location)
    file_system.create_dir(posixpath.dirname(path))
    with file_system.open_output_stream(path) as sink:
        for chunk in chunks:
            sink.write(chunk)
    return location


def read_file(location: str) -> bytes:
    with open_file(None, location) as source:
        return b"".join(iter_chunks(source))


def size_and_sha256(location: str) -> tuple[int, str]:
    with open_file(None, location) as source:
        digest = hashlib.file_digest(source, "sha256")
        return source.tell(), digest.hexdigest()


class _StoredFile(io.RawIOBase):
    """File wrapper that distinguishes storage failures from out-of-range seeks caused by a corrupt zip."""

    def __init__(self, source: pa.NativeFile):
        self._source, self._position = source, 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def close(self) -> None:
        self._source.close()
        super().close()

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = max(
            0, offset + (0, self._position, self._source.size())[whence]
        )
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._source.size():
            return 0
        try:
            data = self._source.read_at(len(buffer), self._position)
        except OSError as error:
            raise StoreError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _byte_length(value: object) -> int:
    if isinstance(value, list | tuple):
        return sum(map(_byte_length, value))
    return len(value) if isinstance(value, bytes) else 0
