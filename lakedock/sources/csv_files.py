"""Read CSV files directly from a path, with no limit on file size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakedock.catalog import Layout
from lakedock.functions.columns import quoted_col, quoted
from lakedock.functions.delimited import Dialect
from lakedock.functions.values import parse_value


def scan_csv(
    spark: SparkSession,
    path: str,
    dialect: Dialect,
    layout: Layout,
    multi_line: bool = True,
) -> DataFrame:
    """Read the CSV files at ``path`` into typed columns, using the same parsing rules as for landed files.

    With ``multi_line``, quoted fields may contain line breaks, so files are not splittable and each is read
    by a single task. Disable it for feeds without embedded line breaks.
    """
    string_schema = ", ".join(f"{quoted(name)} string" for name, _ in layout.columns)
    raw_df = spark.read.csv(
        path,
        schema=string_schema,
        sep=dialect.delimiter,
        encoding=dialect.encoding,
        header=dialect.has_header,
        escape='"',
        multiLine=multi_line,
    )
    return raw_df.select(
        *(
            parse_value(quoted_col(name), type_name).alias(name)
            for name, type_name in layout.columns
        )
    )
