"""Unpack a landed file on an executor, holding only a few pieces in memory at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import Any, BinaryIO

from lakedock.model import UNZIP, WORKBOOK
from lakedock.sources import blobs
from lakedock.sources.containers import (
    CorruptFileError,
    first_sheet_as_csv,
    zip_members,
)
from lakedock.sources.pieces import split_on_record_boundaries

# A plain file is treated as a single member with this name.
PLAIN_MEMBER = "file.csv"

CHUNK_SCHEMA = """struct<
    member_no: int, member_name: string, piece_no: int, skip: int, rows_before: bigint,
    content: binary, location: string
>"""
UNPACK_RESULT_SCHEMA = f"pieces array<{CHUNK_SCHEMA}>, members int, error string"


def open_members(
    preproc: str,
    content: bytes | None,
    location: str | None,
    dialect: dict[str, Any] | None,
    folder: str,
) -> tuple[list[tuple], int, str | None]:
    """Unpack a file into an UNPACK_RESULT_SCHEMA value. Inline up to PIECE_BYTES and spill the rest to ``folder``."""
    pieces = []
    member_no = 0
    row_count = 0
    bytes_left = blobs.PIECE_BYTES
    try:
        with blobs.open_file(content, location) as source:
            for name, chunks in _iter_members(preproc, source):
                if dialect and not name.lower().endswith(".csv"):
                    continue
                member_no += 1
                for piece, header_count, record_count in _split_member(chunks, dialect):
                    data, spill_uri = _inline_or_spill(piece, bytes_left, folder)
                    pieces.append(
                        (
                            member_no,
                            name,
                            len(pieces) + 1,
                            header_count,
                            row_count,
                            data,
                            spill_uri,
                        )
                    )
                    row_count, bytes_left = (
                        row_count + record_count - header_count,
                        bytes_left - len(data or b""),
                    )
    except CorruptFileError as error:
        return [], 0, str(error)
    return pieces, member_no, None


def _iter_members(
    preproc: str, source: BinaryIO
) -> Iterable[tuple[str, Iterator[bytes]]]:
    if preproc == UNZIP:
        return zip_members(source)
    if preproc == WORKBOOK:
        return [("sheet.csv", first_sheet_as_csv(source))]
    return [(PLAIN_MEMBER, blobs.iter_chunks(source))]


def _split_member(
    chunks: Iterator[bytes], dialect: dict[str, Any] | None
) -> Iterator[tuple[Iterator[bytes], int, int]]:
    """Split a member into pieces, yielding the chunks, header count and total record count of each."""
    if dialect is None:
        yield chunks, 0, 0
        return
    headers_left = int(dialect["skip_header"])
    for piece, record_count in split_on_record_boundaries(
        chunks, dialect["delimiter"], dialect["encoding"], blobs.PIECE_BYTES
    ):
        yield iter([piece]), min(headers_left, record_count), record_count
        headers_left -= min(headers_left, record_count)


def _inline_or_spill(
    chunks: Iterator[bytes], bytes_left: int, folder: str
) -> tuple[bytes | None, str | None]:
    buffered = []
    for chunk in chunks:
        buffered.append(chunk)
        if (bytes_left := bytes_left - len(chunk)) < 0:
            return None, blobs.write_file(folder, chain(buffered, chunks))
    return b"".join(buffered), None
