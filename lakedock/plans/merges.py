"""Merge operations on stored tables. Each is one atomic commit that rewrites only the affected key ranges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedock.functions.columns import select_columns
from lakedock.functions.times import timestamp_literal
from lakedock.operators import scd1, scd2
from lakedock.operators.differences import net_changes
from lakedock.operators.staged import deduplicate_lines, line_order
from lakedock.plans.changes import Merge, read_latest_merge
from lakedock.session import checkpoint
from lakedock.sources.storage import scratch_table
from lakedock.sources.table import CommitMetadata, PartitionSubset, Table


def upsert_rows(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    metadata: CommitMetadata | None = None,
    *,
    keep_changes: bool = True,
) -> None:
    """Upsert one row per key, creating the table if needed. ``read_latest_changes`` requires ``keep_changes``."""
    partitions = (
        table.holding(select_columns(rows, keys))
        if table.exists
        else PartitionSubset(frozenset(), rows, keys[0])
    )

    def apply_upsert(target: DataFrame) -> DataFrame:
        return scd1.upsert(target, rows, keys, guard=False) if table.exists else rows

    if keep_changes:
        merge = Merge(table, select_columns(rows, keys), partitions)
        merge.store(apply_upsert(merge.matched), metadata)
    else:
        table.replace(partitions, apply_upsert(partitions.rows), metadata)


def upsert_staged(table: Table, staged: DataFrame, keys: Sequence[str]) -> None:
    """Upsert multiple staged files at once, keeping the latest record for each key."""
    latest = deduplicate_lines(staged, keys)
    merge = Merge(table, select_columns(staged, keys))
    merge.store(scd1.upsert(merge.matched, latest, keys, guard=False))


def merge_staged(
    table: Table,
    staged: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    load_time: datetime,
) -> None:
    """Merge the latest record per key into an SCD2 table. Expired and inserted rows are committed together."""
    with scratch_table(table.spark, deduplicate_lines(staged, keys)) as latest:
        merge = Merge(table, select_columns(latest, keys))
        versions = scd2.open_versions(latest, timestamp_literal(load_time))
        merge.store(
            scd2.merge(merge.matched, versions, keys, tracked_columns, guard=False)
        )


def backfill_staged(
    table: Table, staged: DataFrame, keys: Sequence[str], tracked_columns: Sequence[str]
) -> None:
    """Replay all staged records into an SCD2 table, keeping each intermediate version with its own effective date."""
    versions = scd2.open_versions(staged.distinct(), F.col("arrived_at"))
    merge = Merge(table, select_columns(staged, keys))
    merge.store(
        scd2.replay(merge.matched, versions, line_order(staged, keys), tracked_columns)
    )


def insert_missing(
    table: Table, staged: DataFrame, keys: Sequence[str], load_time: datetime
) -> DataFrame:
    """Insert a current row for each staged key that lacks one, and return the inserted rows with their ``kind``."""
    versions = scd2.open_versions(
        deduplicate_lines(staged, keys), timestamp_literal(load_time)
    )
    merge = Merge(table, select_columns(staged, keys))
    missing = checkpoint(scd2.find_missing_versions(merge.matched, versions, keys))
    merge.store(merge.matched.unionByName(missing.drop("kind")))
    return missing


def read_latest_changes(table: Table) -> DataFrame:
    """Return the ``net_changes`` of the latest merge from its saved change data, without scanning the table."""
    return net_changes(*read_latest_merge(table))
