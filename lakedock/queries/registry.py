"""Queries for maintaining the file registry and checking it against worker updates and the object store."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.functions.names import object_path
from lakedock.functions.times import compact_time
from lakedock.operators import inventory, lifecycle
from lakedock.operators.arrivals import LandingZone
from lakedock.plans.registry import Registry, Run
from lakedock.queries.film import JOB_ID, NOW, create_seeded_warehouse
from lakedock.sources.inputs import Inputs
from lakedock.sources.warehouse import Warehouse
from lakedock.streaming.files import track_file_states


def start_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a new load run can start.

    A run can start when files are pending and none are running, which prevents concurrent writes to a table.
    """
    return lifecycle.check_run_readiness(Inputs(spark, data_dir).read("file_reg"))


def claim_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim the 100 oldest pending files.

    They are marked Running in the registry so that no other run can claim them.
    """
    claimed = _create_registry(spark, data_dir).claim_next(Run(JOB_ID, NOW))
    return claimed.select(
        "id",
        object_path(F.col("bucket"), F.col("key_path")).alias("object_path"),
        "file",
        "file_size",
        compact_time(F.col("created")).alias("time_text"),
        *lifecycle.STATE_COLUMNS,
    )


def registry_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply worker updates and deletions in a single step and return the registry."""
    registry = _create_registry(spark, data_dir)
    changes = Inputs(spark, data_dir).read("file_state_changes")
    registry.update(
        lifecycle.get_latest_states(changes).withColumnRenamed("file_id", "id")
    )
    return registry.read()


def requeue_stuck_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue claimed files with no update for over an hour and return each file's previous and current state.

    Files left Running by a crashed run would otherwise block new runs indefinitely.
    """
    registry = _create_registry(spark, data_dir)
    previous_states = registry.read().selectExpr("id", "state AS previous_state")
    registry.requeue_stuck(NOW, timedelta(hours=1))
    return previous_states.join(registry.read(), "id").selectExpr(
        "id",
        "previous_state",
        "state",
        "last_updated",
        "state != previous_state AS requeued",
    )


def illegal_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid file state transitions, such as duplicate claims and updates after deletion."""
    inputs = Inputs(spark, data_dir)
    return lifecycle.find_invalid_transitions(
        inputs.read("file_reg"), inputs.read("file_state_changes")
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's timing and its counts of loaded, discarded, failed and unfinished files."""
    return lifecycle.summarise_runs(Inputs(spark, data_dir).read("file_state_changes"))


def stream_file_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each file, maintained from the stream of state changes."""
    return track_file_states(
        Warehouse.fresh(spark), Inputs(spark, data_dir).stream("file_state_changes")
    ).read()


def reconcile_registry_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are unregistered, missing, overwritten or registered more than once.

    The registry is populated only from the queue, so lost and duplicate messages are detected only here.
    """
    inputs = Inputs(spark, data_dir)
    return inventory.reconcile(inputs.read("file_reg"), inputs.objects(), LandingZone())


def resent_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files resent under a different object key. Loading them would overwrite newer values."""
    return inventory.find_duplicate_objects(Inputs(spark, data_dir).objects())


def _create_registry(spark: SparkSession, data_dir: str) -> Registry:
    return Registry(create_seeded_warehouse(Inputs(spark, data_dir), registry=True))
