"""Operators for staged lines: typed rows ready to merge, each with a file_id, line_no and arrived_at.

A line may be delivered more than once, but redeliveries are always exact duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedock.functions.columns import (
    columns,
    has_non_null_key,
    select_columns,
    row_struct,
)
from lakedock.model import LINE_ORDER
from lakedock.skew import KeyedOrder, skew_join

INCOMING = "_incoming"


class MergeConflictError(ValueError):
    """Raised when a merge is ambiguous because multiple incoming rows match the same target row."""


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row by ``order_cols`` for each non-null key.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    require_columns(keys, "key")
    non_key_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(row_struct(non_key_cols), row_struct(order_cols)).alias("_latest")
    return (
        df.filter(has_non_null_key(keys))
        .groupBy(*columns(keys))
        .agg(latest)
        .select(*columns(keys), "_latest.*")
    )


def deduplicate_lines(staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the latest line per key. Null keys never match, so for those only exact duplicates are dropped."""
    return latest_per_key(staged, keys, LINE_ORDER).unionByName(
        staged.filter(~has_non_null_key(keys)).distinct()
    )


def line_order(staged: DataFrame, keys: Sequence[str]) -> KeyedOrder:
    """Return the order in which to apply each key's lines."""
    require_columns(keys, "key")
    return KeyedOrder(staged.filter(has_non_null_key(keys)), keys, LINE_ORDER)


def check_single_matches(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> None:
    """Raise if multiple incoming rows match one target row, as SQL MERGE does. Reads only the key columns."""
    require_columns(keys, "key")
    duplicate_keys = (
        incoming.groupBy(*columns(keys))
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
    )
    if conflict := skew_join(
        select_columns(target, keys), duplicate_keys, keys, "left_semi"
    ).first():
        raise MergeConflictError(
            f"several incoming rows match the key {conflict.asDict()}"
        )


def with_incoming(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each target row to the single incoming row with its key, added as the struct column INCOMING."""
    require_columns(keys, "key")
    incoming_by_key = incoming.filter(has_non_null_key(keys)).select(
        *columns(keys), row_struct(incoming.columns).alias(INCOMING)
    )
    return skew_join(target, incoming_by_key, keys, how)


def find_unmatched_rows(
    incoming: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in ``target``, including all rows with a null key."""
    require_columns(keys, "key")
    return select_columns(
        skew_join(incoming, select_columns(target, keys).distinct(), keys, "left_anti"),
        incoming.columns,
    )


def require_columns(names: Sequence[str], role: str) -> None:
    if not names:
        raise ValueError(f"a merge needs at least one {role} column")
