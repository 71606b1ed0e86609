"""Target table schemas and load settings from the catalog, and the catalog problems that block loading."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.catalog import Catalog, target_table
from lakedock.model import HISTORY
from lakedock.operators.routing import pending_files, route

# Audit columns appended to the declared columns of an SCD Type 2 table, as (name, type, nullable).
_AUDIT_ATTRIBUTES = [
    ("effective_date", "timestamp", False),
    ("end_date", "timestamp", True),
    ("is_current", "boolean", False),
]


def table_columns(catalog: Catalog) -> DataFrame:
    """Return the ordered column definitions of every target table, including audit columns."""
    audit_cols = [
        F.struct(
            (F.size("columns") + offset).alias("position"),
            F.lit(name).alias("col_nm"),
            F.lit(type_nm).alias("type_nm"),
            F.lit(nullable).alias("is_nullable"),
            F.lit(False).alias("is_key"),
            F.lit(False).alias("is_tracked"),
        )
        for offset, (name, type_nm, nullable) in enumerate(_AUDIT_ATTRIBUTES, 1)
    ]
    columns = F.when(
        F.col("scd_type") == HISTORY, F.concat("columns", F.array(*audit_cols))
    ).otherwise(F.col("columns"))
    return catalog.entity_rows.join(catalog.column_lists, "table_id").select(
        "table_id", F.inline(columns)
    )


def load_settings(catalog: Catalog) -> DataFrame:
    """Return each entity's target table, file options, and ordered key, non-key and tracked columns."""
    return catalog.entity_rows.join(catalog.column_lists, "table_id", "left").select(
        "table_id",
        target_table(),
        "scd_type",
        "has_header",
        "delimiter",
        "encoding",
        _names("c.is_key").alias("key_cols"),
        _names("NOT c.is_key").alias("non_key_cols"),
        _names("c.is_tracked").alias("tracked_cols"),
    )


def find_catalog_problems(catalog: Catalog) -> DataFrame:
    """Return one row per table_id that cannot be loaded, with the list of its ``problems``."""
    problems = {
        entity.table_id: entity_problems
        for entity in catalog.entities
        if (entity_problems := catalog.problems(entity))
    }
    problems |= {table_id: ["no_entity"] for table_id in catalog.orphaned_ids}
    schema = pa.schema([("table_id", pa.int64()), ("problems", pa.list_(pa.string()))])
    return catalog.spark.createDataFrame(
        pa.table([list(problems), list(problems.values())], schema=schema)
    )


def count_blocked_files(registry: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per catalog problem, with the number of pending files it blocks."""
    pending_counts = route(pending_files(registry), catalog).groupBy("table_id").count()
    return (
        find_catalog_problems(catalog)
        .join(pending_counts, "table_id", "left")
        .select(
            "table_id",
            F.explode("problems").alias("problem"),
            F.zeroifnull("count").alias("waiting_files"),
        )
    )


def _names(condition: str) -> Column:
    return F.expr(f"coalesce(filter(columns, c -> {condition}).col_nm, array())")
