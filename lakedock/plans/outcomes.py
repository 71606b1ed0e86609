"""Log each file's processing outcome. Entries are retained after files are removed from the registry."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedock.catalog import Catalog, Entity
from lakedock.functions.columns import first_match
from lakedock.functions.times import timestamp_literal
from lakedock.model import (
    DELETED,
    FAILED,
    OBJECT_ID,
    OUTCOME_LOG_SCHEMA,
    READY,
    RUNNING,
)
from lakedock.operators.lifecycle import STATE_COLUMNS
from lakedock.plans.merges import upsert_rows
from lakedock.plans.registry import Registry, Run
from lakedock.session import checkpoint
from lakedock.sources.pointer import retry_on_conflict
from lakedock.sources.table import CommitMetadata, Table
from lakedock.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"
DISCARDED = "discarded"
UNSUPPORTED = "unsupported"
UNREADABLE = "unreadable"
BAD_CATALOG = "bad_catalog"
CONFLICT = "conflict"
LATE = "late"
LOAD_ERROR = "load_error"

# A file's registry state after each outcome. Loaded and discarded files are removed from the registry.
FINAL_STATES = {
    UNSUPPORTED: RUNNING,
    UNREADABLE: FAILED,
    BAD_CATALOG: READY,
    CONFLICT: READY,
    LATE: READY,
    LOAD_ERROR: READY,
}

# Optional columns that a step can report alongside a file's outcome.
_DETAIL_COLUMN_TYPES = {
    "rows_read": "bigint",
    "error": "string",
    "clashing_key": "string",
}
_LAST_CHANGE_COLUMNS = ["id", *STATE_COLUMNS]


def outcome_log(warehouse: Warehouse) -> Table:
    """Return the control table that holds the latest outcome of each processed file."""
    return warehouse.control("outcomes", OUTCOME_LOG_SCHEMA)


def commit_outcomes(
    warehouse: Warehouse,
    files: DataFrame,
    run: Run,
    metadata: CommitMetadata | None = None,
) -> DataFrame:
    """Finalize a run step: log the files that have an ``outcome`` first, then update the registry.

    Files without an outcome keep their ``state`` in the registry and continue to the next step. Both groups
    are returned with their registry state as ``final_state``, which is null if the row was deleted. Files
    that another run has since claimed are skipped.
    """
    files = Registry(warehouse).still_held(files, run)
    outcome_state = first_match(
        (
            (F.col("outcome") == name, F.lit(state))
            for name, state in FINAL_STATES.items()
        ),
        "string",
    )
    final_state = F.when(F.col("outcome").isNull(), F.col("state")).otherwise(
        outcome_state
    )
    null_defaults = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _DETAIL_COLUMN_TYPES.items()
        if name not in files.columns
    }
    files = checkpoint(
        files.withColumns(
            {
                "final_state": final_state,
                "finished_at": timestamp_literal(run.now),
                **null_defaults,
            }
        )
    )

    _record(warehouse, files.filter(F.col("outcome").isNotNull()))
    Registry(warehouse).update(
        files.withColumns(run.stamp(F.coalesce("final_state", F.lit(DELETED)))),
        metadata,
        run,
    )
    _log_run_summary(run, files)
    return files


def get_unresolved_failures(warehouse: Warehouse) -> DataFrame:
    """Return failed files that have not since been requeued or reclaimed, with their owner account and error."""
    failed = _read_logged_failures(warehouse).join(
        Registry(warehouse).read(), _LAST_CHANGE_COLUMNS, "left_semi"
    )
    return failed.select(
        "id",
        "owner_acc",
        *OBJECT_ID,
        "table_id",
        "outcome",
        "state",
        "error",
        "clashing_key",
    )


def with_failure(warehouse: Warehouse, registry: DataFrame) -> DataFrame:
    """Add ``failure`` to registry rows: the failure outcome that caused the current state, or null if none did."""
    failures = _read_logged_failures(warehouse).select(
        *_LAST_CHANGE_COLUMNS, F.col("outcome").alias("failure")
    )
    return registry.join(failures, _LAST_CHANGE_COLUMNS, "left")


def requeue_failed(
    warehouse: Warehouse, now: datetime, entity: Entity | None = None
) -> None:
    """Requeue failed files. Call this after fixing their source objects or the catalog."""
    failed = _read_logged_failures(warehouse)
    if entity is not None:
        failed = failed.filter(F.col("table_id") == entity.table_id)
    Registry(warehouse).requeue(
        lambda registry: registry.join(failed, _LAST_CHANGE_COLUMNS, "left_semi"), now
    )


def reconcile_tables(warehouse: Warehouse, catalog: Catalog) -> DataFrame:
    """Return each entity's routed, loaded and failed file counts, along with its target table's row counts."""
    per_entity = outcome_log(warehouse).read().groupBy("table_id")
    is_loaded = F.col("outcome") == LOADED
    counts = [
        per_entity.agg(
            F.count_if(is_loaded).alias("loaded"),
            F.count_if(~is_loaded).alias("failed"),
        )
    ]
    for entity in catalog.entities:
        if (table := warehouse.target(entity.name)).exists:
            current_count = (
                F.count_if("is_current") if entity.keeps_history else F.lit(None)
            )
            row_counts = table.read().agg(
                F.count("*").alias("rows"), current_count.alias("current")
            )
            counts.append(row_counts.withColumn("table_id", F.lit(entity.table_id)))

    null_bigint = F.lit(None).cast("bigint")
    entities = catalog.entity_rows.select("table_id", "table_nm").withColumns(
        {
            "loaded": F.lit(0),
            "failed": F.lit(0),
            "rows": null_bigint,
            "current": null_bigint,
        }
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            counts,
            entities,
        )
        .groupBy("table_id")
        .agg(
            F.max("table_nm").alias("table_nm"),
            (F.sum("loaded") + F.sum("failed")).alias("files_routed"),
            F.sum("loaded").alias("files_loaded"),
            F.sum("failed").alias("files_failed"),
            F.sum("rows").alias("table_rows"),
            F.sum("current").alias("current_rows"),
        )
        .filter(F.col("table_nm").isNotNull())
    )


def _read_logged_failures(warehouse: Warehouse) -> DataFrame:
    """Read the logged failures, renaming columns so they can be joined to the registry on _LAST_CHANGE_COLUMNS."""
    failed = outcome_log(warehouse).read().filter(F.col("error").isNotNull())
    return failed.withColumnsRenamed(
        {"final_state": "state", "finished_at": "last_updated"}
    )


@retry_on_conflict
def _record(warehouse: Warehouse, outcomes: DataFrame) -> None:
    table = outcome_log(warehouse)
    upsert_rows(table, outcomes.select(*table.schema.names), ["id"], keep_changes=False)


def _log_run_summary(run: Run, files: DataFrame) -> None:
    # Collects only one row per outcome or state.
    counts = (
        files.groupBy(F.coalesce("outcome", "state"))
        .agg(F.count("*"), F.count("error"))
        .collect()
    )
    summary = ", ".join(f"{total} {name}" for name, total, _ in sorted(counts))
    log.info("run %s ended: %s", run.job_id, summary or "there were no files to claim")
    if total_errors := sum(error_count for _, _, error_count in counts):
        log.warning(
            "run %s: %d files failed; the outcome log has the error of each",
            run.job_id,
            total_errors,
        )
