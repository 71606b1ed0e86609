"""Queries for loading landed files into their target tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lakedock.catalog import Catalog
from lakedock.model import HISTORY, OBJECT_ID, OVERWRITE
from lakedock.operators.census import describe_named_tables
from lakedock.plans.ingest import ingest, resume
from lakedock.plans.loading import read_target_table
from lakedock.plans.merges import read_latest_changes
from lakedock.plans.outcomes import get_unresolved_failures, reconcile_tables
from lakedock.plans.preparation import route_files
from lakedock.plans.rebuild import rebuild_table
from lakedock.plans.recovery import replay_discarded, retry_failed
from lakedock.plans.registry import Registry, Run
from lakedock.queries.film import (
    CORRECTED_CATALOGS,
    JOB_ID,
    KEYS,
    NOW,
    save_as_tables,
    create_seeded_warehouse,
)
from lakedock.session import checkpoint
from lakedock.sources.inputs import Inputs
from lakedock.sources.warehouse import Warehouse
from lakedock.streaming.ingest import follow_queue, ingest_queue


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire backlog and return the outcome of each file."""
    inputs = Inputs(spark, data_dir)
    outcomes = ingest(
        create_seeded_warehouse(inputs, KEYS, registry=True),
        inputs.catalog(),
        inputs.store(),
        Run(),
    )
    return outcomes.select("id", "table_id", "outcome", "final_state", "rows_read")


def failed_file_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire backlog and return the sender and failure reason for each failed file."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs, KEYS, registry=True)
    ingest(warehouse, inputs.catalog(), inputs.store(), Run())
    return get_unresolved_failures(warehouse)


def ingest_into_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire backlog into Spark catalog tables and summarise their contents when read by name.

    The four film tables are seeded as if written by another job, with SCD2 tables partitioned by is_current.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs, registry=True)
    catalog = inputs.catalog()
    # Opening a target drops any table that an earlier trial warehouse registered under the same name.
    for entity in catalog.entities:
        warehouse.target(entity.name)
    save_as_tables(inputs, warehouse)
    ingest(warehouse, catalog, inputs.store(), Run())
    return checkpoint(describe_named_tables(catalog))


def retry_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the backlog, retry all failed files with the corrected catalogs, and return each retry's outcome."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs, KEYS, registry=True)
    corrected_catalog = _corrected_catalog(inputs)
    ingest(warehouse, inputs.catalog(), inputs.store(), Run())
    retried = retry_failed(warehouse, corrected_catalog, inputs.store(), Run(now=NOW))
    files = retried.select(
        "id", "previous_state", "table_id", "outcome", "final_state", "rows_read"
    )
    return _with_table_row_counts(files, warehouse, corrected_catalog)


def replay_discarded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the backlog, replay discarded files from the archive with the corrected catalogs, and list them.

    This backfills files that were delivered before their feed was added to the catalog.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs, KEYS, registry=True)
    corrected_catalog = _corrected_catalog(inputs)
    route_files(warehouse, inputs.catalog(), inputs.store(), Run())
    replayed = replay_discarded(warehouse, corrected_catalog, Run(now=NOW))
    return _with_table_row_counts(
        replayed.select("id", *OBJECT_ID, "table_id", "outcome", "rows_read"),
        warehouse,
        corrected_catalog,
    )


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted run, ingest the backlog, and return the remaining registry entries with their outcomes.

    Each table tracks its loaded files, so loads committed before the interruption are not reapplied.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs, KEYS, registry=True)
    previous_states = (
        Registry(warehouse).read().selectExpr("id", "state AS previous_state")
    )
    outcomes = resume(warehouse, inputs.catalog(), inputs.store(), Run())
    remaining_files = Registry(warehouse).read()
    return (
        remaining_files.join(previous_states, "id")
        .join(outcomes.select("id", "outcome"), "id", "left")
        .select("id", "file", "previous_state", "state", "outcome")
    )


def ingest_queue_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and load all files from queue notifications, then reconcile file and row counts per table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs, KEYS)
    ingest_queue(warehouse, inputs, Run())
    return reconcile_tables(warehouse, inputs.catalog())


def ingest_continuously(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the continuous job until it catches up with the queue, then reconcile file and row counts per table.

    The job registers new files and, if no other run is active, loads them along with the backlog
    and any files left unfinished by crashed runs.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs, KEYS, registry=True)
    follow_queue(warehouse, inputs, JOB_ID)
    return reconcile_tables(warehouse, inputs.catalog())


def load_reviews_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending review CSV files and return the table."""
    return _load_and_read_table(spark, data_dir, "reviews", OVERWRITE)


def load_movies_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending movie CSV files as SCD2 and return the table."""
    return _load_and_read_table(spark, data_dir, "movies", HISTORY)


def load_zipped_cast_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unzip and upsert the pending cast credit files and return the table."""
    return _load_and_read_table(spark, data_dir, "cast_credits", OVERWRITE)


def load_workbook_crew_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending crew credit workbooks as SCD2 and return the table."""
    return _load_and_read_table(spark, data_dir, "crew_credits", HISTORY)


def first_load_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the box office table, upsert all files from its headerless feed, and return the table."""
    return _load_and_read_table(spark, data_dir, "box_office", OVERWRITE)


def first_load_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the venues SCD2 table from its UTF-16 feed and return it, renaming columns that need quoting."""
    venues = _load_and_read_table(spark, data_dir, "venues", HISTORY)
    return venues.withColumnsRenamed({"venue name": "venue_name", "group": "group_nm"})


def load_changes_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending review files and return only the rows added to or removed from the table."""
    warehouse, _ = _run_table_load(Inputs(spark, data_dir), "reviews", OVERWRITE)
    return read_latest_changes(warehouse.target("film.reviews"))


def rebuild_cast_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending cast credits, rebuild a copy of the table from the archived zips, and return the copy."""
    warehouse, catalog = _run_table_load(
        Inputs(spark, data_dir), "cast_credits", OVERWRITE
    )
    return rebuild_table(
        warehouse, catalog, "film.cast_credits", into="film.cast_credits_rebuilt"
    ).read()


def _corrected_catalog(inputs: Inputs) -> Catalog:
    return replace(inputs, catalogs=CORRECTED_CATALOGS).catalog()


def _with_table_row_counts(
    files: DataFrame, warehouse: Warehouse, catalog: Catalog
) -> DataFrame:
    row_counts = catalog.broadcast(
        reconcile_tables(warehouse, catalog).select("table_id", "table_rows")
    )
    return files.join(row_counts, "table_id", "left").select(
        *files.columns, "table_rows"
    )


def _load_and_read_table(
    spark: SparkSession, data_dir: str, name: str, default_scd_type: str
) -> DataFrame:
    return read_target_table(
        *_run_table_load(Inputs(spark, data_dir), name, default_scd_type),
        f"film.{name}",
    )


def _run_table_load(
    inputs: Inputs, name: str, default_scd_type: str
) -> tuple[Warehouse, Catalog]:
    catalog = inputs.catalog(default_scd_type)
    warehouse = create_seeded_warehouse(inputs, KEYS.keys() & {name}, registry=True)
    ingest(warehouse, catalog, inputs.store(), Run(), table=f"film.{name}")
    return warehouse, catalog
