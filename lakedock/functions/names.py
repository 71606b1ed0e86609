"""Expressions for parsing object keys and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakedock.functions.times import compact_time

# Archive folder for files whose name does not start with a letter.
FALLBACK_FOLDER = "dates"


def decode_key(key: Column) -> Column:
    """URL-decode the key once. Malformed ``%`` escapes are preserved, and invalid UTF-8 becomes U+FFFD."""
    escaped = F.regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25")
    # The JVM would otherwise emit a single U+FFFD for all three bytes of an encoded surrogate.
    decoded = F.url_decode(F.regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF"))
    return F.when(key.contains("%"), decoded).otherwise(
        F.replace(key, F.lit("+"), F.lit(" "))
    )


def file_name(key_path: Column) -> Column:
    """Return the part after the last slash, or the whole key if there is no slash."""
    return F.substring_index(key_path, "/", -1)


def extension(file: Column) -> Column:
    """Return the part after the last dot, or the whole name if there is no dot."""
    return F.substring_index(file, ".", -1)


def account(principal: Column) -> Column:
    """Return the part of a principal id after the last colon, or the whole id if there is no colon."""
    return F.substring_index(principal, ":", -1)


def object_path(bucket: Column, key_path: Column) -> Column:
    return F.concat(F.lit("s3://"), bucket, F.lit("/"), key_path)


def file_name_template(file: Column) -> Column:
    """Replace each digit sequence with ``#``, producing a template shared by all files in a feed."""
    return F.regexp_replace(file, "[0-9]+", "#")


def archive_path_parts(file: Column, created_at: Column) -> dict[str, Column]:
    """Return a file's archive path components: ``name`` (alphabetic prefix) and ``subfolder`` (creation month)."""
    prefix = F.lower(F.regexp_extract(file, "^[A-Za-z]{1,32}", 0))
    return {
        "name": F.when(prefix != "", prefix).otherwise(FALLBACK_FOLDER),
        "subfolder": F.substring(compact_time(created_at), 1, 6),
    }
