"""Strict parsing of text fields into the catalog's column types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakedock.functions.columns import first_match
from lakedock.functions.times import TIME_PATTERN, DATE_PATTERN

# Maps each non-string catalog type to its Spark type and validation regex.
# A plain cast is more lenient: it trims whitespace and accepts values such as 'NaN', '1d' or '2025'.
PARSED_TYPES = {
    "integer": ("int", r"[+-]?\d+"),
    "long": ("bigint", r"[+-]?\d+"),
    "double": ("double", r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?"),
    "date": ("date", DATE_PATTERN),
    "timestamp": ("timestamp_ntz", rf"{DATE_PATTERN}[ T]{TIME_PATTERN}Z?"),
}


def type_name(declared: Column) -> Column:
    """Normalize a declared type name. Unknown types default to string."""
    return F.when(F.lower(declared).isin(*PARSED_TYPES), F.lower(declared)).otherwise(
        "string"
    )


def spark_type(type_nm: str) -> str:
    return PARSED_TYPES[type_nm][0] if type_nm in PARSED_TYPES else "string"


def parse_value(text: Column, type_nm: str) -> Column:
    """Parse a field as the given type. Return null if it is malformed or out of range."""
    if type_nm not in PARSED_TYPES:
        return text
    data_type, pattern = PARSED_TYPES[type_nm]
    value = text.try_cast(data_type)
    is_valid = F.rlike(text, F.lit(rf"^{pattern}\z"))
    if type_nm == "double":
        is_valid &= F.abs(value) < float("inf")
    return F.when(is_valid, value)


def is_unparsable(text: Column, type_nm: Column) -> Column:
    """Return true if a field is non-null and cannot be parsed as the type named in ``type_nm``."""
    failed = first_match(
        ((type_nm == name, parse_value(text, name).isNull()) for name in PARSED_TYPES),
        "boolean",
    )
    return text.isNotNull() & failed.eqNullSafe(True)
