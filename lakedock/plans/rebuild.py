"""Rebuild a table from the archive to correct a catalog error or files that were loaded late."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from lakedock.catalog import Catalog
from lakedock.operators.deliveries import assign_load_order
from lakedock.operators.routing import matches_entities
from lakedock.plans.loading import load_table
from lakedock.plans.outcomes import CONFLICT, LATE, LOADED, outcome_log
from lakedock.plans.preparation import latest_copies, stage_csvs
from lakedock.session import checkpoint
from lakedock.sources.table import Table
from lakedock.sources.warehouse import Warehouse


def rebuild_table(
    warehouse: Warehouse, catalog: Catalog, table_name: str, into: str
) -> Table:
    """Replay all of a table's loaded, conflicting and late files into a new table, and return the new table.

    Files are parsed with the current catalog and merged in creation order, regardless of which run processed
    them or skipped them as late. If the original table was seeded with ``adopt``, the new one is seeded with the
    same rows. The original table and the registry are not modified.
    """
    entity = catalog.entity(table_name)
    original = warehouse.target(table_name)
    rebuilt = warehouse.target(into)
    if rebuilt.exists:
        raise FileExistsError(f"the table {into} exists already")
    if original.notes.get("adopted"):
        rebuilt.adopt(original.as_adopted())

    processed = (
        outcome_log(warehouse)
        .read()
        .filter(
            matches_entities([entity]) & F.col("outcome").isin(LOADED, CONFLICT, LATE)
        )
    )
    files = checkpoint(assign_load_order(processed.select("id", "table_id", "created")))
    if not files.isEmpty():
        originals = latest_copies(warehouse.archived(entity.table_id), files)
        csvs = stage_csvs(warehouse, [entity], originals, warehouse.staging_area())
        database_nm, _, table_nm = into.partition(".")
        target_entity = replace(entity, database_nm=database_nm, table_nm=table_nm)
        load_table(
            warehouse, catalog, target_entity, csvs.filter(F.col("error").isNull())
        )
    return warehouse.target(into)
