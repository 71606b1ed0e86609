"""Range partitioning on a table's first key column, so that a merge rewrites only the affected ranges.

Each partition is named after its lower bound. Integer, date and timestamp_ntz keys preserve their order, so
nearby keys share a partition. Keys of any other type are assigned by hash.
"""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType

from lakedock.functions.columns import quoted_col, bisect_right

KEY_RANGE = "_key_range"
MIN_RANGE_START = -(2**63)
# Target size of a range. A range is split again once it reaches twice this size.
RANGE_BYTES = 256 << 20


def partition_name(start: int) -> str:
    return f"{KEY_RANGE}={start}"


def start_of(partition: str) -> int:
    return int(partition.removeprefix(f"{KEY_RANGE}="))


def assign_range(rows: DataFrame, key: str, starts: Collection[int]) -> Column:
    """Return the start of each row's range. ``starts`` must include MIN_RANGE_START, which null keys map to."""
    bounds = F.from_json(F.lit(json.dumps(sorted(starts))), "array<long>")
    return F.element_at(
        bounds, bisect_right(bounds, len(starts), _position(rows, key))
    ).alias(KEY_RANGE)


def needs_split(size: int) -> bool:
    return size >= 2 * RANGE_BYTES


def compute_split_points(rows: DataFrame, key: str, size: int) -> set[int]:
    """Return the boundaries that split ``size`` bytes of rows into ranges of about RANGE_BYTES."""
    num_ranges = size // RANGE_BYTES
    quantiles = F.from_json(
        F.lit(json.dumps([i / num_ranges for i in range(1, num_ranges)])),
        "array<double>",
    )
    (starts,) = rows.agg(
        F.percentile_approx(
            _position(rows, key), quantiles, max(10_000, 10 * num_ranges)
        )
    ).first()
    return set(starts or ())


def _position(rows: DataFrame, key: str) -> Column:
    value = quoted_col(key)
    data_type = rows.select(value).schema[0].dataType
    if isinstance(data_type, DateType | TimestampNTZType):
        value = F.timestamp_diff(
            "SECOND",
            F.lit("1970-01-01").cast("timestamp_ntz"),
            value.cast("timestamp_ntz"),
        )
    elif not isinstance(data_type, IntegralType):
        value = F.xxhash64(value)
    return F.coalesce(value.cast("long"), F.lit(MIN_RANGE_START))
