"""Seed tables for the film database and defaults shared by the queries."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from lakedock.plans.registry import Registry
from lakedock.sources.inputs import Inputs
from lakedock.sources.warehouse import Warehouse

JOB_ID = "run-1"
NOW = datetime(2025, 4, 1)
CORRECTED_CATALOGS = ("entity_catalog_v2", "attribute_catalog_v2")

KEYS = {
    "reviews": ["review_id"],
    "cast_credits": ["movie_id", "person_id"],
    "movies": ["movie_id"],
    "crew_credits": ["movie_id", "person_id", "job"],
}
MOVIE_TRACKED_COLUMNS = ["title", "status", "release_date", "budget", "rating"]


def create_seeded_warehouse(
    inputs: Inputs, table_names: Iterable[str] = (), registry: bool = False
) -> Warehouse:
    """Create a warehouse seeded from ``inputs`` with the given film tables and, optionally, the file registry."""
    warehouse = Warehouse.fresh(inputs.spark)
    for name in table_names:
        warehouse.target(f"film.{name}").adopt(inputs.read(name))
    if registry:
        Registry(warehouse).adopt(inputs.read("file_reg"))
    return warehouse


def save_as_tables(inputs: Inputs, warehouse: Warehouse) -> None:
    """Write the film tables with ``saveAsTable`` under a fresh warehouse's root. Raises if a table already exists."""
    inputs.spark.sql("CREATE DATABASE IF NOT EXISTS film")
    for name in KEYS:
        df = inputs.read(name)
        partition_by = ["is_current"] if "is_current" in df.columns else []
        df.write.saveAsTable(
            f"film.{name}",
            "parquet",
            partitionBy=partition_by,
            path=f"{warehouse.root}/given/{name}",
        )
