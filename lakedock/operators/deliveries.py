"""Merge a batch of files into a table with the same result as merging them sequentially.

One merge per file would rewrite the table thousands of times. Instead, files that would fail are
identified from their keys alone, and all remaining rows are applied in a single merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedock.functions.columns import columns, has_non_null_key, select_columns
from lakedock.model import ARRIVAL_ORDER
from lakedock.operators import scd1, scd2
from lakedock.operators.conflicts import (
    LOAD_NO,
    find_conflicting_files,
    find_duplicate_keys_per_file,
)
from lakedock.operators.staged import latest_per_key, require_columns
from lakedock.skew import (
    KeyedOrder,
    broadcast_if_small,
    is_broadcastable,
    prepare_join_side,
    split_by_keys,
)


def assign_load_order(
    files: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER, limit: int | None = None
) -> DataFrame:
    """Add LOAD_NO. Gaps are allowed, so it can use a distributed sort that scales to any number of files per table.

    The values are nondeterministic across evaluations, so checkpoint the result before reusing it.
    """
    files = (
        files.orderBy(*order_by)
        if limit is None
        else files.orderBy(*order_by).limit(limit)
    )
    return files.withColumn(LOAD_NO, F.monotonically_increasing_id() + 1)


def merge_files(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the merged table and the files rejected by ``find_conflicting_files``, which are not applied.

    ``source`` contains the files' typed rows, each with its LOAD_NO. If ``tracked_cols`` is given, the merge
    is SCD type 2 and the rows must include the audit columns.
    """
    require_columns(keys, "key")
    current_rows = target if tracked_cols is None else target.filter("is_current")
    duplicates = broadcast_if_small(
        find_duplicate_keys_per_file(source, keys), reused=True
    )
    if duplicates.isEmpty():
        accepted = upserts = source
        failed = source.limit(0).select(
            LOAD_NO, F.lit(None).cast("string").alias("clashing_key")
        )
    else:
        failed = find_conflicting_files(source, duplicates, current_rows, keys)
        accepted = source.join(failed, LOAD_NO, "left_anti")
        # A duplicate key in an accepted file must be new to the target, so its rows are simply inserted.
        target = target.unionByName(
            select_columns(
                accepted.join(duplicates, [*keys, LOAD_NO], "left_semi"), target.columns
            )
        )
        upserts = accepted.join(duplicates, [*keys, LOAD_NO], "left_anti")
    if tracked_cols is not None:
        return (
            scd2.replay(
                target,
                upserts,
                KeyedOrder(source.filter(has_non_null_key(keys)), keys, [LOAD_NO]),
                tracked_cols,
            ),
            failed,
        )
    latest_rows = _get_latest_rows(upserts.filter(has_non_null_key(keys)), keys)
    null_key_rows = select_columns(
        accepted.filter(~has_non_null_key(keys)), target.columns
    )
    return (
        scd1.upsert(target, latest_rows, keys, guard=False).unionByName(null_key_rows),
        failed,
    )


def _get_latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key by load order. If few keys span multiple files, only their rows are shuffled."""
    if not is_broadcastable(df):
        counts = df.groupBy(*columns(keys)).agg(F.count("*").alias("_files"))
        if (
            shared_keys := prepare_join_side(
                select_columns(counts.filter("_files > 1"), keys), reused=True
            )
        ).is_broadcast:
            duplicate_rows, unique_rows = split_by_keys(df, shared_keys, keys)
            return unique_rows.unionByName(
                latest_per_key(duplicate_rows, keys, [LOAD_NO])
            )
    return latest_per_key(df, keys, [LOAD_NO])
