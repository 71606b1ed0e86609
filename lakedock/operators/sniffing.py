"""Dialect detection and parsing for delimited text whose dialect is not in the catalog."""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.functions.columns import evaluate_once, first_match
from lakedock.functions.delimited import first_record, split_records, split_values
from lakedock.functions.encodings import starts_with, decode_text

DELIMITERS = [",", ";", "\t", "|"]

# Check UTF-32 first, because its little-endian BOM starts with the UTF-16 little-endian BOM.
_BYTE_ORDER_MARKS = {
    "UTF-32": (codecs.BOM_UTF32_LE, codecs.BOM_UTF32_BE),
    "UTF-16": (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE),
}
_CONTROL_CHARACTER_PATTERN = r"[\x00-\x08\x0E-\x1F]"
_COLUMN_NAME_PATTERN = r"^ *[\p{L}_][\p{L}\d_ .-]*\z"


def sniff_dialect(files: DataFrame) -> DataFrame:
    """Replace ``content`` with the decoded ``text`` and its inferred ``encoding``, ``delimiter`` and ``header``.

    The encoding is null for pure ASCII, which is valid in several encodings. The delimiter is the most
    frequent of DELIMITERS outside quotes, or null if the data is binary or contains none of them. The header
    is the first record, lowercased and trimmed, if all its fields look like column names; otherwise null.
    """
    content = F.col("content")
    text = F.col("text")
    header = F.col("header")
    checks = _encoding_checks(content)
    encoding = first_match(
        ((matches, F.lit(name)) for name, matches in checks.items()), "string"
    )
    decoded = first_match(
        ((matches, decode_text(content, name)) for name, matches in checks.items()),
        "string",
    )
    first_row = _by_delimiter(
        lambda delimiter: split_values(first_record(text, delimiter), delimiter),
        "array<string>",
    )
    is_header = F.forall(header, lambda field: field.rlike(_COLUMN_NAME_PATTERN))
    return (
        files.withColumn("text", evaluate_once(decoded))
        .withColumn(
            "encoding",
            F.when(
                (encoding != "UTF-8") | (F.length(text) != F.length(content)), encoding
            ),
        )
        .withColumn("delimiter", evaluate_once(_infer_delimiter(text)))
        .withColumn("header", evaluate_once(first_row))
        .withColumn(
            "header",
            F.when(is_header, F.transform(header, lambda name: F.trim(F.lower(name)))),
        )
        .drop("content")
    )


def is_binary(text: Column) -> Column:
    return text.rlike(_CONTROL_CHARACTER_PATTERN)


def parse_data_records(text: Column) -> Column:
    """Parse each non-header record into values using the sniffed dialect. Return null if there is no delimiter."""

    def parse(delimiter: str) -> Column:
        records = F.filter(
            split_records(text, delimiter),
            lambda _, index: (index > 0) | F.col("header").isNull(),
        )
        return F.transform(records, lambda record: split_values(record, delimiter))

    return _by_delimiter(parse, "array<array<string>>")


def _by_delimiter(build_expr: Callable[[str], Column], data_type: str) -> Column:
    return first_match(
        (
            (F.col("delimiter") == delimiter, build_expr(delimiter))
            for delimiter in DELIMITERS
        ),
        data_type,
    )


def _encoding_checks(content: Column) -> dict[str, Column]:
    """Map each candidate encoding to a predicate that detects it, in priority order."""
    bom_checks = {
        name: starts_with(content, bom_le) | starts_with(content, bom_be)
        for name, (bom_le, bom_be) in _BYTE_ORDER_MARKS.items()
    }
    return {
        **bom_checks,
        "UTF-8": F.is_valid_utf8(content.cast("string")),
        "ISO-8859-1": F.lit(True),
    }


def _infer_delimiter(text: Column) -> Column:
    def pick_most_frequent(chars: Column) -> Column:
        counts = (
            F.struct(
                F.length(chars) - F.length(F.replace(chars, F.lit(delimiter))),
                F.lit(delimiter).alias("delimiter"),
            )
            for delimiter in DELIMITERS
        )
        return F.when(chars != "", F.greatest(*counts)["delimiter"])

    unquoted_delimiters = F.regexp_replace(
        text, f'"[^"]*"?|[^"{"".join(DELIMITERS)}]+', ""
    )
    return F.when(
        ~is_binary(text),
        F.transform(F.array(unquoted_delimiters), pick_most_frequent)[0],
    )
