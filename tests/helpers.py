"""Helpers for building small test inputs and comparing results regardless of row order."""

import io
import math
import zipfile
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakedock import model
from lakedock.catalog import Catalog

STOP_MESSAGE = "stopped by the test"


def day(day_offset, seconds=0):
    return datetime(2025, 3, 1) + timedelta(days=day_offset, seconds=seconds)


def arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Missing columns default to null."""
    schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_part(data_dir, dataset, schema, rows):
    """Append a Parquet part file to a dataset in the input directory."""
    add_file(data_dir, dataset, arrow_table(schema, rows))


def add_file(data_dir, dataset, table):
    dataset_dir = data_dir / f"{dataset}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, dataset_dir / f"part-{len(list(dataset_dir.iterdir())):04d}.parquet"
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def to_multiset(rows):
    """Convert a DataFrame or a list of dicts to a multiset of rows."""

    def to_hashable(value):
        if isinstance(value, dict):
            return tuple(
                sorted((name, to_hashable(item)) for name, item in value.items())
            )
        if isinstance(value, list):
            return tuple(map(to_hashable, value))
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    return Counter(
        map(to_hashable, rows if isinstance(rows, list) else collect_dicts(rows))
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def evaluate(spark, data_type, values, column_fn):
    """Apply a column function to a list of values and return the results in input order."""
    df = make_df(spark, f"n int, value {data_type}", list(enumerate(values)))
    results = collect_dicts(
        df.repartition(2).select("n", column_fn(df["value"]).alias("result"))
    )
    return [row["result"] for row in sorted(results, key=lambda row: row["n"])]


def explain_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def entity_row(table_id, name, **overrides):
    defaults = {
        "file_pattern": f"^{name}",
        "preproc": "na",
        "scd_type": "1",
        "header_row": True,
    }
    return {
        "table_id": table_id,
        "database_nm": "shop",
        "table_nm": name,
        **defaults,
        **overrides,
    }


def attribute_rows(table_id, column_types, key_cols=(), tracked_cols=()):
    return [
        (
            table_id,
            name,
            data_type,
            True,
            name in key_cols,
            name in tracked_cols,
            10 * position,
        )
        for position, (name, data_type) in enumerate(column_types.items(), 1)
    ]


def make_catalog(spark, entities, attributes=()):
    return Catalog(
        make_df(spark, model.ENTITY_CATALOG_SCHEMA, entities),
        make_df(spark, model.ATTRIBUTE_CATALOG_SCHEMA, attributes),
    )


def object_row(name, content, **overrides):
    return {
        "bucket": "raw-landing",
        "key_path": f"land/{name}",
        "last_modified": day(0),
        "content": content,
        **overrides,
    }


def registry_row(file_id, name, **overrides):
    location = {
        "bucket": "raw-landing",
        "key_path": f"land/{name}",
        "file": name,
        "file_ext": name.rpartition(".")[2],
    }
    return {
        "id": file_id,
        **location,
        "created": day(0, file_id),
        "state": "Registered",
        **overrides,
    }


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()
