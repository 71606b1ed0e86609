"""Split CSV files of any size into chunks on record boundaries.

Only record boundaries are detected, using the rules in ``functions.delimited``. The bytes are left unchanged, so any
Spark task can decode, parse and cast a chunk as if it were a small file.

A stream is split in a single task by ``split_on_record_boundaries``. A stored file is split in parallel:
``scan_range`` scans a byte range for both initial quote states (outside and inside quotes), ``planned_pieces``
propagates the quote state across ranges without reading their bytes, and ``read_piece`` reads each chunk.
"""

from __future__ import annotations

import codecs
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise
from typing import Any, BinaryIO

import numpy as np

from lakedock.sources import blobs

# The split offset, the count of records ending in the range, and the trailing count if no later quote closes a field.
_SCAN_RESULT_TYPE = "struct<cut: bigint, whole: bigint, rest: bigint>"
RANGE_SCAN_SCHEMA = (
    f"start bigint, outside {_SCAN_RESULT_TYPE}, inside {_SCAN_RESULT_TYPE}"
)
CHUNK_PLAN_SCHEMA = "array<struct<piece_no: int, skip: int, rows_before: bigint, start: bigint, end: bigint>>"

# Spark strings cannot exceed this size, so a quote still open after this many bytes is treated as unterminated.
_MAX_FIELD_SIZE = 1 << 30
_LINE_BYTES = 1 << 16
_MARK = "\N{BYTE ORDER MARK}"
_FILLER = "\N{REPLACEMENT CHARACTER}"
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def split_on_record_boundaries(
    byte_stream: Iterator[bytes], delimiter: str, encoding: str | None, size: int
) -> Iterator[tuple[bytes, int]]:
    """Yield one or more (chunk, record count) pairs. A chunk exceeds ``size`` only to fit a long record.

    Chunks after the first start with a byte order mark (BOM) so they can be decoded independently. If the
    encoding is unknown, the code unit width is inferred from the file's BOM.
    """
    buffer = bytearray()

    def fill_buffer_past(num_bytes: int) -> bool:
        while (
            len(buffer) <= num_bytes and (block := next(byte_stream, None)) is not None
        ):
            buffer.extend(block)
        return len(buffer) > num_bytes

    fill_buffer_past(4)
    scanner = _RecordScanner(delimiter, encoding, buffer)
    bom = scanner.mark if buffer.startswith(scanner.mark) else b""
    del buffer[: len(bom)]
    scan_size, unclosed_quotes = size, []
    while fill_buffer_past(size):
        has_more = fill_buffer_past(scan_size)
        text = scanner.units(buffer[:scan_size], unclosed_quotes)
        if end := scanner.whole_records.match(text).end():
            yield bom + buffer[: end * scanner.width], scanner.count(text[:end])
            del buffer[: end * scanner.width]
            bom = scanner.mark
            scan_size = size
            unclosed_quotes = []
        elif has_more and scan_size < _MAX_FIELD_SIZE:
            scan_size *= 2
        elif (quote_pos := scanner.up_to_open_quote.match(text).end()) < len(text):
            scan_size = size
            unclosed_quotes = [*unclosed_quotes, quote_pos]
        elif has_more:
            scan_size *= 2
        else:
            break
    yield bom + buffer, scanner.count(scanner.units(buffer, unclosed_quotes))


def scan_range(
    location: str, dialect: dict[str, Any], start: int, end: int
) -> tuple | None:
    """Return a ``RANGE_SCAN_SCHEMA`` value for the lines that start in a byte range, or None if there are none.

    The ``inside`` result is None if no quote in these lines would close a field.
    """
    with blobs.open_file(None, location) as source:
        scanner = _RecordScanner(
            dialect["delimiter"], dialect["encoding"], source.read(4)
        )
        if (lines := _read_lines_in_range(source, scanner, start, end)) is None:
            return None
    start, text = lines
    quoted_text, inside_result = f'"{text}', None
    if re.match(_QUOTED_FIELD_PATTERN, quoted_text):
        line_end = scanner.first_record_end(quoted_text)
        inside_result = (
            start + line_end * scanner.width if line_end >= 0 else None
        ), *scanner.whole_and_rest(quoted_text)
    return start, (start, *scanner.whole_and_rest(text)), inside_result


def planned_pieces(
    scans: list[dict[str, Any]], size: int, skip_header: bool
) -> list[tuple]:
    """Build a ``CHUNK_PLAN_SCHEMA`` value from all of a file's range scans, given in offset order."""
    closing_range_starts = [scan["start"] for scan in scans if scan["inside"]]
    counts_by_offset, in_quotes = {}, False
    for scan in scans:
        if (result := scan["inside" if in_quotes else "outside"]) is None:
            continue
        closes_later = bisect_right(closing_range_starts, scan["start"]) < bisect_right(
            closing_range_starts, scan["start"] + _MAX_FIELD_SIZE
        )
        ends_in_quotes = result["rest"] > 0 and closes_later
        record_count = (
            result["whole"] + (1 if ends_in_quotes else result["rest"]) - in_quotes
        )
        if result["cut"] is not None and (record_count or not ends_in_quotes):
            counts_by_offset[result["cut"]] = record_count
        in_quotes = ends_in_quotes

    chunks = []
    headers_remaining = int(skip_header)
    rows_before = 0
    for start, end in pairwise(
        [0, *(offset for offset in counts_by_offset if 0 < offset < size), size]
    ):
        skip = min(headers_remaining, counts_by_offset[start])
        chunks.append((len(chunks) + 1, skip, rows_before, start, end))
        headers_remaining = headers_remaining - skip
        rows_before = rows_before + counts_by_offset[start] - skip
    return chunks


def read_piece(location: str, dialect: dict[str, Any], start: int, end: int) -> bytes:
    """Read a planned chunk, prepending a BOM unless it is the first chunk."""
    with blobs.open_file(None, location) as source:
        bom = (
            _RecordScanner(
                dialect["delimiter"], dialect["encoding"], source.read(4)
            ).mark
            if start
            else b""
        )
        source.seek(start)
        return bom + source.read(end - start)


def _read_lines_in_range(
    source: BinaryIO, scanner: _RecordScanner, start: int, end: int
) -> tuple[int, str] | None:
    """Return the byte offset and code units of the lines that follow each line feed in a range.

    The first range also includes the file's first line.
    """
    width, is_first = scanner.width, start == 0
    start = start + -start % width
    end = end + -end % width
    source.seek(start)
    if is_first and source.read(len(scanner.mark)) != scanner.mark:
        source.seek(0)
    parts = [scanner.units(source.read(max(end - source.tell(), 0)), [])]
    if not is_first:
        skipped, line_feed, parts[0] = parts[0].partition("\n")
        if not line_feed:
            return None
        start += (len(skipped) + 1) * width
    line_feed = ""
    while not line_feed and (block := source.read(_LINE_BYTES)):
        remainder, line_feed, _ = scanner.units(block, []).partition("\n")
        parts += remainder, line_feed
    return start, "".join(parts)


class _RecordScanner:
    """Finds record boundaries in text with one character per code unit, so positions map directly to byte offsets."""

    def __init__(self, delimiter: str, encoding: str | None, start: bytes | bytearray):
        if encoding is None:
            wide_encodings = ("UTF-32LE", "UTF-32BE", "UTF-16LE", "UTF-16BE")
            encoding = next(
                (
                    name
                    for name in wide_encodings
                    if start.startswith(_MARK.encode(name))
                ),
                "UTF-8",
            )
        if encoding in ("UTF-16", "UTF-32"):
            encoding += (
                "LE" if start.startswith(_MARK.encode(f"{encoding}LE")) else "BE"
            )
        self.width = len("\n".encode(encoding))
        self.mark = _MARK.encode(encoding) if self.width > 1 else codecs.BOM_UTF8
        self._unit = f"{'<' if encoding.endswith('LE') else '>'}u{self.width}"

        delimiter_bytes = delimiter.encode(encoding, "ignore")
        is_encodable = delimiter_bytes.decode(encoding) == delimiter
        after_delimiter = (
            f"(?<={re.escape(self.units(delimiter_bytes, []))})"
            if is_encodable
            else "(?!)"
        )
        at_field_start = rf"(?:\A|(?<=\n)|{after_delimiter})"
        line_pattern = rf'(?:[^"\n]++|{at_field_start}{_QUOTED_FIELD_PATTERN}|(?!{at_field_start})")*+'
        self.up_to_open_quote = re.compile(line_pattern)
        self.whole_records = re.compile(rf"(?>(?:{line_pattern}\n)*)")
        self._record = re.compile(
            rf'(?:[^"\r\n]++|{at_field_start}{_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++()'
        )

    def units(self, data: bytes | bytearray, unclosed_quotes: list[int]) -> str:
        if self.width == 1:
            text = data.decode("latin-1")
        else:
            code_units = (
                np.frombuffer(data, self._unit, len(data) // self.width)
                .clip(max=0xFFFF)
                .astype("<u4")
            )
            text = code_units.tobytes().decode(
                "utf-32-le", "surrogatepass"
            ) + _FILLER * (len(data) % self.width > 0)
        for quote_pos in unclosed_quotes:
            text = text[:quote_pos] + text[quote_pos:].replace('"', _FILLER, 1)
        return text

    def count(self, text: str) -> int:
        return len(self._record.findall(text))

    def whole_and_rest(self, text: str) -> tuple[int, int]:
        """Return (complete, trailing) record counts, split at the first record with an open quote or no line feed."""
        end = self.whole_records.match(text).end()
        return self.count(text[:end]), self.count(text[end:])

    def first_record_end(self, text: str) -> int:
        """Return the index of the line feed that ends the first record, or -1 if there is none."""
        return text.find("\n", self._record.match(text).end())
