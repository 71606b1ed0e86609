"""Streaming jobs that consume registry updates and files from the object store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedock.catalog import Catalog
from lakedock.model import OBJECT_ID
from lakedock.operators.lifecycle import get_latest_states
from lakedock.operators.records import read_typed_rows
from lakedock.operators.scd2 import open_versions
from lakedock.skew import deduplicate_stream
from lakedock.sources.table import Table
from lakedock.sources.warehouse import Warehouse
from lakedock.streaming.batches import append_stream, maintain_aggregate


def track_file_states(
    warehouse: Warehouse, changes_df: DataFrame, trigger_interval: str | None = None
) -> Table:
    """Maintain the file_states table from updates that may be late, duplicated or out of order."""
    states_df = get_latest_states(deduplicate_stream(changes_df, ["change_id"]))
    return maintain_aggregate(
        warehouse, states_df, "file_states", ["file_id"], trigger_interval
    )


def stage_feed(
    warehouse: Warehouse,
    objects_df: DataFrame,
    catalog: Catalog,
    table_name: str,
    trigger_interval: str | None = None,
) -> Table:
    """Append typed rows from a table's source files to its staging table as the files arrive.

    Each row gets SCD Type 2 audit columns that mark it as current, effective from its object's last-modified time.
    """
    records_df = read_typed_rows(
        objects_df, catalog, table_name, keep=[*OBJECT_ID, "last_modified"]
    )
    records_df = open_versions(records_df, F.col("last_modified")).drop("last_modified")
    return append_stream(
        warehouse, records_df, f"staged.{table_name}", trigger_interval
    )
