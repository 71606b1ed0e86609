"""Split CSV content stored in a string column into records and fields.

Spark's CSV reader takes paths or single lines. Here each value is an entire file whose quoted
fields may contain line breaks, so it is split with two regular expressions. Neither backtracks,
which gives linear time and constant stack depth regardless of field length.

A quote is special only at the start of a field. An unclosed quote is treated as literal text, as is
anything after a closing quote.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# An atomic group is equivalent to a possessive quantifier, but Java runs it as a tighter loop.
_QUOTED_FIELD_PATTERN = r'"(?>[^"]*)(?:""(?>[^"]*))*+"'


@dataclass(frozen=True)
class Dialect:
    """A feed's CSV format options. The quote character is always ``"`` and is escaped by doubling it."""

    delimiter: str = ","
    encoding: str = "UTF-8"
    has_header: bool = True


def split_records(text: Column, delimiter: str) -> Column:
    """Split the text into records on unquoted LF or CRLF, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_record_pattern(delimiter)), 0)


def leading_text(text: Column, delimiter: str, max_records: int) -> Column:
    """Return the prefix containing the first ``max_records`` records, without scanning the rest."""
    return F.regexp_extract(
        text, rf"\A(?:(?:\r?\n)*+{_record_pattern(delimiter)}){{0,{max_records:d}}}", 0
    )


def first_record(text: Column, delimiter: str) -> Column:
    """Return the first record as defined by ``split_records``, or an empty string if there is none."""
    return F.regexp_extract(text, _record_pattern(delimiter), 0)


def split_fields(record: Column, delimiter: str) -> Column:
    """Split a record into fields, removing quotes and preserving whitespace."""
    delim_pattern = _escape_regex(delimiter)
    unquoted_pattern = (
        f"[^{delim_pattern}]*"
        if len(delimiter) == 1
        else f"(?s:(?!{delim_pattern}).)*+"
    )
    field_pattern = f"{delim_pattern}((?:{_QUOTED_FIELD_PATTERN})?+{unquoted_pattern})"
    fields = F.regexp_extract_all(
        F.concat(F.lit(delimiter), record), F.lit(field_pattern), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, re.escape(delimiter))
    )


def field_value(field: Column) -> Column:
    """Convert an empty field to null, whether or not it was quoted."""
    return F.when(field != "", field)


def split_values(record: Column, delimiter: str) -> Column:
    """Split a record into field values, converting empty fields to null."""
    return F.transform(split_fields(record, delimiter), field_value)


def _unquote(written: Column) -> Column:
    """Unquote a field. Each match spans from an opening or escaped quote to the next closing or escaped quote."""
    unquoted = F.regexp_replace(written, r'(?:\A"|\G(?<=""))([^"]*)"("?)', "$1$2")
    return F.when(written.startswith('"'), unquoted).otherwise(written)


def _record_pattern(delimiter: str) -> str:
    return rf'(?:(?>[^"\r\n]+)|(?<=\A|\n|{_escape_regex(delimiter)}){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
