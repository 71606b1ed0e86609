"""Data quality checks that validate landed files against the catalog.

Loads map fields by position and never reject records, so these checks surface errors that would otherwise be silent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakedock.catalog import Catalog
from lakedock.functions.columns import evaluate_once
from lakedock.functions.delimited import field_value
from lakedock.functions.values import is_unparsable
from lakedock.model import OBJECT_ID, WORKBOOK
from lakedock.operators.records import read_leading_records, read_records, route_files


def detect_header_drift(objects: DataFrame, catalog: Catalog) -> DataFrame:
    """Return files whose header differs from the catalog's column list, ignoring case and surrounding spaces."""

    def normalise_names(names_col: str) -> Column:
        return F.transform(
            names_col, lambda name: F.trim(F.lower(F.coalesce(name, F.lit(""))))
        )

    def subtract_names(left_col: str, right_col: str) -> Column:
        return F.filter(left_col, lambda name: ~F.array_contains(right_col, name))

    entities = [entity for entity in catalog.entities if entity.has_header]
    position_matches = F.zip_with(
        "expected", "found", lambda expected, found: expected.eqNullSafe(found)
    )
    return (
        read_leading_records(route_files(objects, catalog), entities, 1, headers=True)
        .join(catalog.broadcast(catalog.column_lists), "table_id")
        .withColumns(
            {
                "expected": normalise_names("columns.col_nm"),
                "found": normalise_names("fields"),
            }
        )
        .filter("expected != found")
        .select(
            *OBJECT_ID,
            "table_id",
            subtract_names("expected", "found").alias("missing_cols"),
            subtract_names("found", "expected").alias("unexpected_cols"),
            F.array_position(position_matches, False)
            .cast("int")
            .alias("first_difference"),
        )
    )


def find_invalid_records(objects: DataFrame, catalog: Catalog) -> DataFrame:
    """Return data records with the wrong field count, unparsable values, or nulls in required columns.

    A workbook row ends at its last non-empty cell, so it is never flagged for having too few fields.
    """

    def fails_to_parse(attribute: Column, index: Column) -> Column:
        return is_unparsable(F.get("fields", index), attribute["type_nm"])

    def violates_not_null(attribute: Column, index: Column) -> Column:
        is_required = attribute["is_key"] | ~attribute["is_nullable"]
        return is_required & (
            F.get("fields", index).isNull() | F.get("unparsable", index)
        )

    field_surplus = F.size("fields") - F.size("columns")
    workbook_table_ids = [
        entity.table_id for entity in catalog.entities if entity.preproc == WORKBOOK
    ]
    field_surplus = F.when(
        F.col("table_id").isin(workbook_table_ids), F.greatest(field_surplus, F.lit(0))
    ).otherwise(field_surplus)
    return (
        read_records(route_files(objects, catalog), catalog.entities)
        .join(catalog.broadcast(catalog.column_lists), "table_id")
        .withColumn("unparsable", evaluate_once(F.transform("columns", fails_to_parse)))
        .withColumns(
            {
                "field_surplus": field_surplus,
                "null_cols": F.filter("columns", violates_not_null)["col_nm"],
            }
        )
        .filter(
            "field_surplus != 0 OR array_contains(unparsable, true) OR size(null_cols) > 0"
        )
        .withColumn(
            "unparsable_cols",
            F.expr("filter(columns, (_, index) -> unparsable[index]).col_nm"),
        )
        .select(
            *OBJECT_ID,
            "row_no",
            "table_id",
            "field_surplus",
            "unparsable_cols",
            "null_cols",
            "fields",
        )
    )


def profile_columns(objects: DataFrame, catalog: Catalog) -> DataFrame:
    """Profile each catalog column across all landed files: empty count, unparsable count and maximum length."""
    join_keys = ["table_id", "position"]
    counts = (
        read_records(route_files(objects, catalog), catalog.entities)
        .select("table_id", F.posexplode("field_texts").alias("index", "field"))
        .withColumns(
            {"position": F.col("index") + 1, "field": field_value(F.col("field"))}
        )
        .join(catalog.broadcast(catalog.attribute_rows), join_keys)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("present"),
            F.count("field").alias("filled"),
            F.count_if(is_unparsable(F.col("field"), F.col("type_nm"))).alias(
                "unparsable_values"
            ),
            F.max(F.length("field")).alias("max_length"),
        )
    )
    # Every record has a first field, so the highest per-column count equals the record count.
    rows_read = F.max("present").over(Window.partitionBy("table_id"))
    return (
        catalog.attribute_rows.join(counts, join_keys, "left")
        .fillna(0, ["present", "filled", "unparsable_values"])
        .select(
            "table_id",
            "ordinal_pos",
            "col_nm",
            rows_read.alias("rows_read"),
            (rows_read - F.col("filled")).alias("empty_values"),
            "unparsable_values",
            "max_length",
        )
    )
