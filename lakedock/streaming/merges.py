"""Merge streams of staged lines into target tables, handling out-of-order input.

Each job adds one underscore-prefixed metadata column to its target table and must then be
that table's only writer.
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
    add_missing_columns,
)
from lakedock.model import LINE_ID, LINE_ORDER
from lakedock.operators import scd1, scd2
from lakedock.operators.staged import deduplicate_lines, line_order
from lakedock.plans.changes import Merge
from lakedock.session import checkpoint
from lakedock.skew import skew_join, deduplicate_stream
from lakedock.sources.table import Table
from lakedock.sources.warehouse import Warehouse
from lakedock.streaming.batches import MicroBatch, run_batches

# SCD Type 1: the LINE_ORDER values of the line that last wrote the row.
WRITTEN_BY = "_written_by"
# SCD Type 2: true for rows the stream inserted, false for existing rows that were current when it saw them, else null.
FROM_STREAM = "_from_stream"


def upsert_stream(
    warehouse: Warehouse,
    lines_df: DataFrame,
    table_name: str,
    keys: Sequence[str],
    trigger_interval: str | None = None,
) -> Table:
    """Upsert lines into an SCD Type 1 table. A late-arriving line never overwrites a newer one."""

    def merge_batch(batch: MicroBatch) -> None:
        target = warehouse.target(table_name)
        if not batch.is_new_to(target):
            return
        latest_df = deduplicate_lines(batch.rows, keys).withColumn(
            WRITTEN_BY, row_struct(LINE_ORDER)
        )
        merge = Merge(target, select_columns(batch.rows, keys))
        if WRITTEN_BY in merge.matched.columns:
            latest_df = _drop_stale_lines(latest_df, merge.matched, keys)
        existing_df = add_missing_columns(merge.matched, latest_df.select(WRITTEN_BY))
        merge.store(scd1.upsert(existing_df, latest_df, keys, guard=False), batch.notes)

    run_batches(
        _deduplicate_null_key_lines(lines_df, keys),
        warehouse,
        f"upsert.{table_name}",
        merge_batch,
        every=trigger_interval,
    )
    return warehouse.target(table_name)


def track_history(
    warehouse: Warehouse,
    lines_df: DataFrame,
    table_name: str,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    trigger_interval: str | None = None,
) -> Table:
    """Merge lines into an SCD Type 2 table, inserting late-arriving lines at the correct point in the history.

    All lines are logged because a no-op line can become a change once a late line is inserted before it.
    A key with a late line is rolled back to that line's timestamp, and its log is replayed from there.
    A batch with no late lines is replayed without a rollback.
    """

    def merge_batch(batch: MicroBatch) -> None:
        target = warehouse.target(table_name)
        line_log = warehouse.control(f"lines.{table_name}")
        if not batch.is_new_to(target):
            return
        keyed_df = batch.rows.filter(has_non_null_key(keys))
        if batch.is_new_to(line_log):
            line_log.append(
                keyed_df.withColumn("_batch", F.lit(batch.number).cast("bigint")),
                batch.notes,
            )
        merge = Merge(target, select_columns(batch.rows, keys))
        history_df = _with_origin(merge.matched)
        pending_df = batch.rows

        if batch.number > 0:
            cutoffs_df = keyed_df.groupBy(*columns(keys)).agg(
                F.min("arrived_at").alias("_since")
            )
            # Parquet statistics let the scan skip log files older than the batch's earliest line.
            recent_df = line_log.read().filter(
                F.col("arrived_at") >= keyed_df.agg(F.min("arrived_at")).scalar()
            )
            replay_df = skew_join(
                recent_df.filter(F.col("_batch") < batch.number), cutoffs_df, keys
            )
            replay_df = checkpoint(replay_df.filter("arrived_at >= _since"))
            if not replay_df.isEmpty():
                history_df = checkpoint(
                    _roll_back_history(
                        history_df,
                        select_columns(replay_df, [*keys, "_since"]).distinct(),
                        keys,
                    )
                )
                pending_df = pending_df.unionByName(
                    select_columns(replay_df, pending_df.columns)
                )

        versions_df = scd2.open_versions(
            pending_df.distinct(), F.col("arrived_at")
        ).withColumn(FROM_STREAM, F.lit(True))
        merge.store(
            scd2.replay(
                history_df, versions_df, line_order(pending_df, keys), tracked_cols
            ),
            batch.notes,
        )

    run_batches(
        _deduplicate_null_key_lines(lines_df, keys),
        warehouse,
        f"history.{table_name}",
        merge_batch,
        every=trigger_interval,
    )
    return warehouse.target(table_name)


def _deduplicate_null_key_lines(lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate only null-key lines. Merging keyed lines is idempotent, so they need no deduplication state."""
    return lines_df.filter(has_non_null_key(keys)).unionByName(
        deduplicate_stream(lines_df.filter(~has_non_null_key(keys)), LINE_ID)
    )


def _drop_stale_lines(
    latest_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop lines whose key was already written by the same or a later line."""
    last_writes_df = (
        existing_df.filter(F.col(WRITTEN_BY).isNotNull())
        .groupBy(*columns(keys))
        .agg(F.max(WRITTEN_BY).alias("_held"))
    )
    return (
        skew_join(latest_df, last_writes_df, keys, "left")
        .filter(f"(_held >= {WRITTEN_BY}) IS NOT TRUE")
        .drop("_held")
    )


def _with_origin(history_df: DataFrame) -> DataFrame:
    existing_origin = (
        F.col(FROM_STREAM) if FROM_STREAM in history_df.columns else F.lit(None)
    )
    return history_df.withColumn(
        FROM_STREAM, F.coalesce(existing_origin, F.when(F.col("is_current"), False))
    )


def _roll_back_history(
    history_df: DataFrame, cutoffs_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Roll back the stream's changes to each key at or after its ``_since`` cutoff."""
    should_reopen = F.expr(
        f"({FROM_STREAM} IS NOT NULL AND NOT is_current AND end_date >= _since) IS TRUE"
    )
    return (
        skew_join(history_df, cutoffs_df, keys, "left")
        .filter(f"({FROM_STREAM} AND effective_date >= _since) IS NOT TRUE")
        .withColumns(
            {
                "end_date": F.when(~should_reopen, F.col("end_date")),
                "is_current": should_reopen | F.col("is_current"),
            }
        )
        .select(*columns(history_df.columns))
    )
