"""Parse landed files into records and map the records to an entity's schema.

The input has one row per file, with its ``table_id`` and ``content``. Each file is unpacked and parsed
using its entity's dialect. Files that are corrupt or belong to none of the given entities produce no rows.

The output has one row per record: the other input columns, a 1-based ``row_no`` spanning all CSVs in
the file, the untyped values as ``fields``, and the same values as ``field_texts``, where empty ones are not null.
All functions support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.catalog import Catalog, Entity, Layout
from lakedock.functions.columns import evaluate_once
from lakedock.functions.delimited import (
    field_value,
    leading_text,
    split_fields,
    split_records,
)
from lakedock.functions.encodings import decode_text
from lakedock.functions.values import parse_value
from lakedock.model import OBJECT_ID, PLAIN
from lakedock.operators.routing import route_objects
from lakedock.operators.unpack import passthrough_csvs, map_entity_setting, extract_csvs
from lakedock.sources.storage import spill_folder

_CHUNK_COLUMNS = [
    "members",
    "error",
    "member_no",
    "member_name",
    "piece_no",
    "skip",
    "rows_before",
    "content",
]


def route_files(
    objects: DataFrame, catalog: Catalog, keep: Sequence[str] = OBJECT_ID
) -> DataFrame:
    """Route stored objects and select the columns that the record readers expect."""
    return route_objects(objects, catalog).select(*keep, "table_id", "content")


def read_records(
    files: DataFrame, entities: Collection[Entity], *, headers: bool = False
) -> DataFrame:
    """Read all data records from each file, including header rows if ``headers`` is set."""
    readable_entities = [entity for entity in entities if entity.is_readable]
    return parse_csv_chunks(
        _extract_csv_chunks(files, readable_entities, headers), readable_entities
    )


def read_leading_records(
    files: DataFrame, entities: Collection[Entity], limit: int, *, headers: bool = False
) -> DataFrame:
    """Read the first ``limit`` records of each file, as ``read_records`` would, without parsing the rest."""
    readable_entities = [entity for entity in entities if entity.is_readable]
    chunks = _extract_csv_chunks(files, readable_entities, headers).filter(
        F.col("rows_before") < limit
    )
    return parse_csv_chunks(chunks, readable_entities, limit + 1).filter(
        F.col("row_no") <= limit
    )


def parse_csv_chunks(
    chunks: DataFrame, entities: Collection[Entity], limit: int | None = None
) -> DataFrame:
    """Parse CSV chunks from ``unpack`` into records, reading only the first ``limit`` per chunk if set."""

    def dispatch_by_delimiter(build_expr: Callable[[str], Column]) -> Column:
        return map_entity_setting(
            entities,
            lambda entity: entity.dialect.delimiter,
            "array<string>",
            build_expr,
        )

    content = F.col("content")
    record = F.col("_record")
    text = map_entity_setting(
        entities,
        lambda entity: entity.dialect.encoding,
        "string",
        partial(decode_text, content),
    )

    def split_chunk(text: Column) -> Column:
        if limit is None:
            return dispatch_by_delimiter(partial(split_records, text))
        return dispatch_by_delimiter(
            lambda delimiter: split_records(
                leading_text(text, delimiter, limit), delimiter
            )
        )

    return (
        chunks.select(
            "*",
            F.posexplode(F.transform(F.array(text), split_chunk)[0]).alias(
                "row_no", "_record"
            ),
        )
        .filter("row_no >= skip")
        .withColumn("row_no", F.expr("rows_before + row_no - skip + 1"))
        .withColumn(
            "field_texts",
            evaluate_once(dispatch_by_delimiter(partial(split_fields, record))),
        )
        .withColumn("fields", F.transform("field_texts", field_value))
        .drop("_record", *_CHUNK_COLUMNS)
    )


def typed_columns(layout: Layout) -> list[Column]:
    """Map a record's fields to the entity's typed columns by position. Missing and unparsable fields become null."""
    return [
        parse_value(field_value(F.get("field_texts", index)), type_nm).alias(name)
        for index, (name, type_nm) in enumerate(layout.columns)
    ]


def read_typed_rows(
    objects: DataFrame, catalog: Catalog, table: str, keep: Sequence[str] = OBJECT_ID
) -> DataFrame:
    """Read all rows from a table's stored files, returning the ``keep`` columns, ``row_no`` and the typed columns."""
    entity = catalog.entity(table)
    records = read_records(route_files(objects, catalog, keep), [entity])
    return records.select(*keep, "row_no", *typed_columns(catalog.layout(entity)))


def _extract_csv_chunks(
    files: DataFrame, entities: Collection[Entity], headers: bool
) -> DataFrame:
    if all(entity.preproc == PLAIN for entity in entities):
        return passthrough_csvs(files, entities, headers=headers)
    return extract_csvs(
        files, entities, spill_folder(files.sparkSession), headers=headers
    )
