"""Executor-side readers for zip archives and Excel workbooks, which Spark does not support natively."""

from __future__ import annotations

import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from xml.etree import ElementTree

_CHUNK_BYTES = 1 << 16
_CELL_ADDRESS = re.compile(r"([A-Z]{1,3})\d+")
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
_SHARED_STRING_INDEX = re.compile(r"\s*[0-9]{1,18}\s*")

# Exceptions raised by zipfile and ElementTree on truncated, corrupt, encrypted or mislabelled content.
_DECOMPRESSION_ERRORS = (zlib.error, lzma.LZMAError, EOFError, OSError)
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    struct.error,
    OverflowError,
    RuntimeError,
    *_DECOMPRESSION_ERRORS,
)
_XML_ERRORS = (ElementTree.ParseError, LookupError)


class CorruptFileError(Exception):
    """The file is not a valid zip archive or workbook."""


def zip_members(source: BinaryIO) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield ``(name, chunks)`` for each file in directory order. Checksums are verified even for unread members."""
    with _opened(source) as archive:
        for entry in archive.infolist():
            chunks = _iter_member_chunks(archive, entry)
            if not entry.filename.endswith("/"):
                yield entry.filename, chunks
            deque(chunks, maxlen=0)


def first_sheet_as_csv(source: BinaryIO) -> Iterator[bytes]:
    """Yield the non-empty rows of an .xlsx workbook's first sheet as quoted UTF-8 CSV lines."""
    with _opened(source) as archive:
        for entry in archive.infolist():
            deque(_iter_member_chunks(archive, entry), maxlen=0)
        workbook_path = (
            _find_part_by_type(_read_relationships(archive, ""), "officeDocument")
            or "xl/workbook.xml"
        )
        relationships = _read_relationships(archive, workbook_path)
        sheets = [
            dict(sheet.attrib)
            for sheet in _iter_elements(archive, workbook_path, "sheet")
        ]
        rel_ids = [
            value
            for sheet in sheets[:1]
            for name, value in sheet.items()
            if name.endswith("}id")
        ]
        if not rel_ids or rel_ids[0] not in relationships:
            raise CorruptFileError("the workbook has no sheet")

        strings_path = (
            _find_part_by_type(relationships, "sharedStrings") or "xl/sharedStrings.xml"
        )
        shared_strings = [
            _text(item)
            for item in _iter_elements(archive, strings_path, "si", required=False)
        ]
        for row in _iter_elements(archive, relationships[rel_ids[0]][1], "row"):
            if cells := _parse_cells(row, shared_strings):
                yield _csv_line(cells).encode()


@contextmanager
def _raise_as_corrupt(errors: tuple[type[Exception], ...]) -> Iterator[None]:
    """Re-raise errors as CorruptFileError. Wrap only stdlib calls, so bugs here are not reported as corruption."""
    try:
        yield
    except (ValueError, *errors) as error:
        raise CorruptFileError(f"{type(error).__name__}: {error}") from error


def _opened(source: BinaryIO) -> zipfile.ZipFile:
    with _raise_as_corrupt(_ZIP_ERRORS):
        return zipfile.ZipFile(source)


def _iter_member_chunks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo | str
) -> Iterator[bytes]:
    with _raise_as_corrupt(_ZIP_ERRORS), archive.open(entry) as member:
        while chunk := member.read(_CHUNK_BYTES):
            yield chunk


def _read_relationships(
    archive: zipfile.ZipFile, source: str
) -> dict[str, tuple[str, str]]:
    """Return the type and path of each part referenced by ``source``, keyed by relationship ID."""
    directory, name = posixpath.split(source)
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type", "")),
            posixpath.normpath(posixpath.join(directory, rel.get("Target", ""))).lstrip(
                "/"
            ),
        )
        for rel in _iter_elements(
            archive, posixpath.join(directory, "_rels", f"{name}.rels"), required=False
        )
    }


def _find_part_by_type(
    relationships: dict[str, tuple[str, str]], wanted: str
) -> str | None:
    return next(
        (path for part_type, path in relationships.values() if part_type == wanted),
        None,
    )


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str | None = None, required: bool = True
) -> Iterator[ElementTree.Element]:
    """Stream a part's XML elements, optionally filtered by tag ``name``, without loading the whole tree."""
    if part not in archive.namelist() or not archive.getinfo(part).file_size:
        if required:
            raise CorruptFileError(f"the workbook lacks {part}")
        return
    with archive.open(part) as xml:
        for element in _parse_xml(xml):
            if name in (None, element.tag.rpartition("}")[2]):
                yield element
                element.clear()


def _parse_xml(xml: BinaryIO) -> Iterator[ElementTree.Element]:
    with _raise_as_corrupt(_XML_ERRORS):
        for _, element in ElementTree.iterparse(xml):
            yield element


def _parse_cells(row: ElementTree.Element, shared: list[str]) -> dict[int, str]:
    """Return the row's non-empty values by column number. A cell without an address takes the next column."""
    namespace = row.tag.removesuffix("row")
    cells, column_number = {}, 0
    for cell in row.findall(f"{namespace}c"):
        address = _CELL_ADDRESS.fullmatch(cell.get("r", ""))
        column_number = _column_number(address[1]) if address else column_number + 1
        inline_string = cell.find(f"{namespace}is")
        value = (
            cell.findtext(f"{namespace}v")
            if inline_string is None
            else _text(inline_string)
        )
        if value and cell.get("t") == "s":
            if not _SHARED_STRING_INDEX.fullmatch(value) or int(value) >= len(shared):
                raise CorruptFileError(f"there is no shared string {value}")
            value = shared[int(value)]
        if value:
            cells[column_number] = value
    return cells


def _text(item: ElementTree.Element) -> str:
    """Return a string item's text, including rich text runs but excluding phonetic hints."""
    namespace = item.tag[: item.tag.find("}") + 1]
    text = "".join(
        element.findtext(f"{namespace}t", "")
        for element in (item, *item.findall(f"{namespace}r"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_number(letters: str) -> int:
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )


def _csv_line(cells: dict[int, str]) -> str:
    values = (cells.get(column_number) for column_number in range(1, max(cells) + 1))
    return (
        ",".join(
            '"' + value.replace('"', '""') + '"' if value else "" for value in values
        )
        + "\n"
    )
