"""The lifecycle of a registered file: Registered, Running, then Ready, Failed or Discarded."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.functions.times import timestamp_literal
from lakedock.model import DELETED, DISCARDED, FAILED, READY, REGISTERED, RUNNING
from lakedock.skew import KeyedOrder, skew_join

# Allowed next states for each state. A transition back to Registered is a retry.
VALID_TRANSITIONS = {
    REGISTERED: [RUNNING],
    RUNNING: [READY, FAILED, DISCARDED, REGISTERED],
    READY: [DELETED, REGISTERED],
    FAILED: [REGISTERED],
    DISCARDED: [DELETED],
}

# The registry columns that an update sets.
STATE_COLUMNS = ["state", "job_id", "last_updated"]


def check_run_readiness(registry: DataFrame) -> DataFrame:
    """Return one row indicating whether a run can start: files are pending and none are running.

    ``claim_type`` is what a run would report for a 'jobstart' trigger, and ``untyped_claim_type`` for any other.
    """
    has_pending = F.col("registered") > 0
    return registry.agg(
        F.count_if(F.col("state") == RUNNING).alias("running"),
        F.count_if(F.col("state") == REGISTERED).alias("registered"),
    ).withColumns(
        {
            "may_start": has_pending & (F.col("running") == 0),
            "claim_type": F.when(has_pending, "hasentries").otherwise("emptyentries"),
            "untyped_claim_type": F.when(has_pending, "hasentries").otherwise(
                "wronginput"
            ),
        }
    )


def is_stuck(now: datetime, timeout: timedelta) -> Column:
    """Return a predicate for claimed files that have not been updated for longer than ``timeout``."""
    return F.col("state").isin(RUNNING, READY) & (
        F.coalesce("last_updated", "created") < timestamp_literal(now - timeout)
    )


def get_latest_states(changes: DataFrame) -> DataFrame:
    """Derive each file's latest state from its change events. Supports streaming DataFrames.

    Deletion is terminal, so the first deletion determines the state; otherwise the latest change does.
    Duplicate events do not affect the state, but are included in the ``changes`` count.
    """
    change = F.struct("changed_at", "change_id", "new_state", "job_id")
    return (
        changes.groupBy("file_id")
        .agg(
            F.coalesce(
                F.min(F.when(F.col("new_state") == DELETED, change)), F.max(change)
            ).alias("deciding"),
            F.count("*").alias("changes"),
            F.min("changed_at").alias("first_changed_at"),
        )
        .selectExpr(
            "file_id",
            "deciding.new_state AS state",
            "deciding.job_id",
            "deciding.changed_at AS last_updated",
            "changes",
            "first_changed_at",
        )
    )


def apply_updates(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ``updates`` (at most one per ``id``) to the registry. Unknown ids are ignored; Deleted removes the row."""
    update = F.col("_update")
    return (
        registry.join(
            updates.select("id", F.struct(*STATE_COLUMNS).alias("_update")),
            "id",
            "left",
        )
        .filter(~update["state"].eqNullSafe(DELETED))
        .withColumns(
            {
                name: F.when(update.isNull(), F.col(name)).otherwise(update[name])
                for name in STATE_COLUMNS
            }
        )
        .select(*registry.columns)
    )


def find_invalid_transitions(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Return changes that are invalid transitions from the previous change or, if there is none, the registry state."""
    order = KeyedOrder(changes, ["file_id"], ["changed_at", "change_id"])
    transitions = order.previous(
        changes.distinct(), "earlier_state", F.col("new_state")
    )
    is_valid = F.greatest(
        *(
            F.col("from_state").eqNullSafe(state) & F.col("new_state").isin(next_states)
            for state, next_states in VALID_TRANSITIONS.items()
        )
    )
    return (
        skew_join(
            transitions,
            registry.selectExpr("id AS file_id", "state"),
            ["file_id"],
            "left",
        )
        .withColumn("from_state", F.coalesce("earlier_state", "state"))
        .filter(~is_valid)
        .select(
            "change_id", "file_id", "from_state", "new_state", "job_id", "changed_at"
        )
    )


def summarise_runs(changes: DataFrame) -> DataFrame:
    """Summarise file outcomes per run. Each file counts under the first listed outcome that the run assigned it."""
    outcomes = {
        "discarded": DISCARDED,
        "loaded": DELETED,
        "failed": FAILED,
        "left_ready": READY,
    }
    rank = F.nullifzero(
        F.array_position(F.lit(list(outcomes.values())), F.col("new_state"))
    )
    return (
        changes.filter(F.col("job_id").isNotNull())
        .groupBy("job_id", "file_id")
        .agg(
            F.min(rank).alias("rank"),
            F.min("changed_at").alias("first"),
            F.max("changed_at").alias("last"),
        )
        .groupBy("job_id")
        .agg(
            F.count("*").alias("files"),
            *(
                F.count_if(F.col("rank") == priority).alias(name)
                for priority, name in enumerate(outcomes, 1)
            ),
            F.count_if(F.col("rank").isNull()).alias("unfinished"),
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
        )
    )
