"""Decode file contents, replacing malformed bytes with U+FFFD instead of failing."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakedock.functions.columns import first_match

ENCODINGS = (
    "UTF-8",
    "ISO-8859-1",
    "US-ASCII",
    "UTF-16",
    "UTF-16BE",
    "UTF-16LE",
    "UTF-32",
)
_ALIASES = {"UTF8": "UTF-8", "LATIN1": "ISO-8859-1"}

# Byte patterns per wide encoding: (one valid character, one malformed sequence to replace with U+FFFD).
_WIDE_CHAR_PATTERNS = {
    "UTF-16BE": (r"[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].", r"[\xD8-\xDB]..\z|..?"),
    "UTF-16LE": (r".[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF]", r".[\xD8-\xDB].\z|..?"),
    "UTF-32BE": (r"\x00\x00[^\xD8-\xDF].|\x00[\x01-\x10]..", ".{1,4}"),
    "UTF-32LE": (r".[^\xD8-\xDF]\x00\x00|..[\x01-\x10]\x00", ".{1,4}"),
}


def standard_encoding(declared: Column) -> Column:
    """Normalize a declared encoding name. Return UTF-8 if it is null, or null if it is unknown."""
    name = F.upper(F.coalesce(declared, F.lit("UTF-8")))
    aliases = [
        (name == alias, F.lit(canonical_name))
        for alias, canonical_name in _ALIASES.items()
    ]
    return first_match([(name.isin(*ENCODINGS), name), *aliases], "string")


def decode_text(content: Column, encoding: str) -> Column:
    """Decode bytes to text, stripping any leading byte order mark (BOM).

    UTF-16 and UTF-32 are read as big-endian unless the BOM indicates otherwise.
    """
    if encoding not in ENCODINGS:
        raise ValueError(f"unknown encoding {encoding!r}")
    if encoding in ("UTF-16", "UTF-32"):
        le_encoding = f"{encoding}LE"
        be_encoding = f"{encoding}BE"
        has_le_bom = starts_with(content, "\ufeff".encode(le_encoding))
        return F.when(has_le_bom, _decode_wide(content, le_encoding)).otherwise(
            _decode_wide(content, be_encoding)
        )
    if encoding in _WIDE_CHAR_PATTERNS:
        return _decode_wide(content, encoding)
    data = _strip_bom(content, codecs.BOM_UTF8)
    if encoding == "UTF-8":
        return F.make_valid_utf8(data.cast("string"))
    text = F.decode(data, "ISO-8859-1")
    return (
        F.regexp_replace(text, r"[\x80-\xFF]", "\ufffd")
        if encoding == "US-ASCII"
        else text
    )


def starts_with(content: Column, prefix: bytes) -> Column:
    return F.substring(content, 1, len(prefix)) == F.lit(prefix)


def _strip_bom(content: Column, bom: bytes) -> Column:
    return F.substr(
        content, F.when(starts_with(content, bom), len(bom) + 1).otherwise(1)
    )


def _decode_wide(content: Column, encoding: str) -> Column:
    """Decode UTF-16 or UTF-32, first replacing malformed code units because Spark's ``decode`` raises on them."""
    bom = "\ufeff".encode(encoding)
    replacement = "\ufffd".encode(encoding)
    valid_pattern, invalid_pattern = _WIDE_CHAR_PATTERNS[encoding]
    sanitized = F.regexp_replace(
        F.decode(_strip_bom(content, bom), "ISO-8859-1"),
        rf"(?s)\G((?:{valid_pattern})*+)(?:{invalid_pattern})",
        "$1" + replacement.decode("latin-1"),
    )
    base_encoding = encoding.removesuffix("BE").removesuffix("LE")
    return F.decode(
        F.concat(F.lit(bom), F.encode(sanitized, "ISO-8859-1")), base_encoding
    )
