"""Translate file patterns from PostgreSQL regex syntax to the Java syntax used by Spark.

Common patterns behave the same in both, but Java reads ``[[:digit:]]`` as six literal
characters, lets ``$`` match before a trailing line break and treats ``\\b`` as a word boundary.
"""

from __future__ import annotations

import re

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

# POSIX character classes and their Java equivalents.
_POSIX_CLASSES = {
    "alnum": r"\p{Alnum}",
    "alpha": r"\p{Alpha}",
    "ascii": r"\p{ASCII}",
    "blank": r"\p{Blank}",
    "cntrl": r"\p{Cntrl}",
    "digit": r"\p{Digit}",
    "graph": r"\p{Graph}",
    "lower": r"\p{Lower}",
    "print": r"\p{Print}",
    "punct": r"\p{Punct}",
    "space": r"\p{Space}",
    "upper": r"\p{Upper}",
    "word": r"\w",
    "xdigit": r"\p{XDigit}",
}

# Escape sequences that need translating for Java, followed by those common to both syntaxes.
_ESCAPES = {
    "b": r"\x08",
    "B": r"\\",
    "m": r"\b(?=\w)",
    "M": r"\b(?<=\w)",
    "v": r"\x0B",
    "y": r"\b",
    "Y": r"\B",
    "Z": r"\z",
}
_SHARED_ESCAPES = "aAcdDefnrsStuwWx"

# Leading inline flags. Later flags override earlier ones; 'q' makes the rest of the pattern literal.
_OPTIONS = {"c": "(?-i)", "i": "(?iu)", "q": "", "s": "", "t": "(?-x)", "x": "(?x)"}

_PREAMBLE = re.compile(
    r"(?P<literal>\*\*\*=)|(?:\*\*\*:)?(?:\(\?(?P<options>[a-z]+)\))?"
)
_BRACKET_ITEM = re.compile(r"\[:.*?:\]|\\.|[\[\]&#\s]", re.DOTALL)
_SPECIAL = re.compile(
    r"""
      (?P<escape> \\. )
    | \[ (?P<bracket> \^?+ \]?+ (?: \[:.*?:\] | \\. | [^\]] )*+ ) \]
    | (?P<comment> \(\?\# [^)]* \) )
    | (?P<java_only> \(\? (?! [:=!] | <[=!] ) | (?: [*+?] | \{\d+,?\d*\} ) \+ )
    | (?P<brace> \{ (?!\d) )
    | (?P<end> \$ )
    """,
    re.DOTALL | re.VERBOSE,
)


def to_spark_regex(spark: SparkSession, pattern: str | None) -> str | None:
    """Translate the pattern for use with ``rlike``. Return None if it is missing or invalid."""
    if pattern is None:
        return None
    try:
        translated = _translate(pattern)
        spark._jvm.java.util.regex.Pattern.compile(translated)
    except (KeyError, ValueError, IllegalArgumentException):
        return None
    return translated


def _translate(pattern: str) -> str:
    preamble = _PREAMBLE.match(pattern)
    options = "q" if preamble["literal"] else preamble["options"] or ""
    body = pattern[preamble.end() :]
    flags = "(?s)" + "".join(_OPTIONS[option] for option in options)
    return flags + (
        re.escape(body) if "q" in options else _SPECIAL.sub(_translate_special, body)
    )


def _translate_special(match: re.Match) -> str:
    if match["java_only"]:
        raise ValueError(f"{match[0]!r} is not valid in a file pattern")
    if match["escape"]:
        return _translate_escape(match[0][1])
    if match["bracket"] is not None:
        return f"[{_BRACKET_ITEM.sub(_translate_bracket_item, match['bracket'])}]"
    return {"comment": "", "brace": r"\{", "end": r"\z"}[match.lastgroup]


def _translate_bracket_item(match: re.Match) -> str:
    item = match[0]
    if item.startswith("[:"):
        return _POSIX_CLASSES[item[2:-2]]
    return _translate_escape(item[-1])


def _translate_escape(character: str) -> str:
    if character.isascii() and character.isalpha() and character not in _SHARED_ESCAPES:
        return _ESCAPES[character]
    return "\\" + character
