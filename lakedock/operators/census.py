"""Profile the target tables as seen by a job that reads them by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.catalog import Catalog
from lakedock.functions.columns import quoted_col, quoted
from lakedock.operators.specs import table_columns

_COUNT_COLUMNS = ["table_rows", "null_values", "distinct_values"]


def describe_named_tables(catalog: Catalog) -> DataFrame:
    """Return the stored type and exact counts for each catalog column of every table registered in Spark.

    Each table is scanned once, and each task shuffles only one row per distinct value of a column.
    """
    spark = catalog.spark
    stored_types = []
    unpivoted_dfs = []
    for entity in catalog.entities:
        table_name = f"{quoted(entity.database_nm)}.{quoted(entity.table_nm)}"
        if spark.catalog.tableExists(table_name):
            table = spark.table(table_name)
            stored_types += [
                (entity.table_id, entity.name, *field) for field in table.dtypes
            ]
            values = F.inline(
                F.array(*(_name_value_struct(*field) for field in table.dtypes))
            )
            unpivoted_dfs.append(
                table.select(
                    F.lit(entity.table_id).cast("bigint").alias("table_id"), values
                )
            )

    empty_df = spark.createDataFrame(
        [], "table_id bigint, col_nm string, value string"
    ).limit(0)
    counts = (
        reduce(DataFrame.unionByName, unpivoted_dfs, empty_df)
        .groupBy("table_id", "col_nm", "value")
        .agg(F.count("*").alias("times"))
        .groupBy("table_id", "col_nm")
        .agg(
            F.sum("times"),
            F.sum(F.when(F.col("value").isNull(), F.col("times"))),
            F.count("value"),
        )
        .toDF("table_id", "col_nm", *_COUNT_COLUMNS)
    )
    return (
        spark.createDataFrame(
            stored_types,
            "table_id bigint, target_table string, col_nm string, stored_type string",
        )
        .join(
            table_columns(catalog).select("table_id", "position", "col_nm"),
            ["table_id", "col_nm"],
        )
        .join(counts, ["table_id", "col_nm"], "left")
        .fillna(0, _COUNT_COLUMNS)
        .select(
            "table_id",
            "position",
            "target_table",
            "col_nm",
            "stored_type",
            *_COUNT_COLUMNS,
        )
    )


def _name_value_struct(name: str, data_type: str) -> Column:
    # Adding 0 normalizes -0.0 to 0.0, so equal values cast to the same string.
    value = quoted_col(name) + 0 if data_type == "double" else quoted_col(name)
    return F.struct(F.lit(name).alias("col_nm"), value.cast("string").alias("value"))
