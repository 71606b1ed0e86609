"""Timestamp helpers. Timestamps are ``timestamp_ntz`` in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def timestamp_literal(time: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def compact_time(time: Column) -> Column:
    """Format a timestamp as yyyyMMddHHmmss, truncating fractional seconds."""
    return F.translate(F.substring(time.cast("string"), 1, 19), "-: ", "")


def parse_event_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset into UTC. Return null for any other input."""
    with_seconds = F.regexp_replace(
        F.translate(text, ",", "."), r"(?<=T\d\d:\d\d)(?=[Z+-])", ":00"
    )
    instant = F.regexp_extract(
        with_seconds, rf"^{DATE_PATTERN}T{TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z", 0
    ).try_cast("timestamp_ltz")
    utc_ts = F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_literal(datetime(1970, 1, 1))
    )
    # Fast path: nearly all timestamps arrive in a format that needs no normalization or time zone conversion.
    return F.when(
        text.rlike(rf"^{DATE_PATTERN}T{TIME_PATTERN}Z\z"),
        text.try_cast("timestamp_ntz"),
    ).otherwise(utc_ts)


def millis_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in milliseconds, rounded down."""
    return F.floor((end - start).cast("decimal(20,6)") * 1000).cast("bigint")
