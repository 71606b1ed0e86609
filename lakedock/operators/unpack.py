"""Extract the contents of landed files: zip members, a workbook's sheet, or the plain file itself.

Input files are rows in the format described in ``sources.blobs`` and may be of any size. The output has one row
per chunk, with these columns replacing the file's own content or location:

- ``member_no`` and ``piece_no`` (both 1-based across the file), ``member_name``, and the member count ``members``
- the chunk's ``content`` or ``location``
- for CSV, ``skip`` (header records at the start of the chunk) and ``rows_before`` (its row offset in the file)
- ``error``, if the file is corrupt. A corrupt file produces no chunks and never affects other files.

A file with no chunks keeps one row, with ``member_no`` and ``piece_no`` set to 0.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.catalog import Entity
from lakedock.functions.columns import first_match
from lakedock.model import PLAIN, PREPROCESSORS, UNZIP
from lakedock.operators.routing import matches_entities
from lakedock.session import shuffle_partitions
from lakedock.sources import blobs, members, storage
from lakedock.sources.members import PLAIN_MEMBER
from lakedock.sources.pieces import (
    CHUNK_PLAN_SCHEMA,
    RANGE_SCAN_SCHEMA,
    planned_pieces,
    read_piece,
    scan_range,
)


def has_suffix(name: Column, suffix: str) -> Column:
    return F.lower(name).endswith(suffix)


def csv_dialect(delimiter: Column, encoding: Column, skip_header: Column) -> Column:
    return F.struct(
        delimiter.alias("delimiter"),
        encoding.alias("encoding"),
        skip_header.alias("skip_header"),
    )


def map_entity_setting(
    entities: Collection[Entity],
    get_setting: Callable[[Entity], Any],
    data_type: str,
    build_expr: Callable[[Any], Column] = F.lit,
) -> Column:
    """Apply ``build_expr`` to a setting of each row's entity. Entities with the same value share a CASE branch."""
    table_ids = defaultdict(list)
    for entity in entities:
        table_ids[get_setting(entity)].append(entity.table_id)
    if len(table_ids) == 1:
        return build_expr(*table_ids).cast(data_type)
    return first_match(
        (
            (F.col("table_id").isin(ids), build_expr(value))
            for value, ids in table_ids.items()
        ),
        data_type,
    )


def unpack_files(
    files: DataFrame, preproc: Column, folder: str, dialect: Column | None = None
) -> DataFrame:
    """Unpack each file into chunks according to ``preproc``. Content too large for a row spills to ``folder``.

    Without a ``dialect``, each member is one chunk. With one, only CSVs are kept, split at record boundaries.
    A small plain file passes through as a single chunk, and its bytes are never sent to Python.
    """
    if "location" not in files.columns:
        files = files.withColumn("location", F.lit(None).cast("string"))
    unpacked = _with_unpacked_members(files, preproc, folder, dialect)
    chunks = F.coalesce(
        "_opened.pieces",
        F.array(
            _whole_file_chunk(
                F.lit(False) if dialect is None else dialect["skip_header"]
            )
        ),
    )
    annotated = unpacked.withColumns(
        {
            "members": F.coalesce("_opened.members", F.lit(1)),
            "error": F.col("_opened.error"),
        }
    )
    return _spread(annotated.withColumn("_piece", F.explode_outer(chunks))).fillna(
        0, ["member_no", "piece_no"]
    )


def with_content(chunks: DataFrame) -> DataFrame:
    """Load ``content`` from storage for chunks that have only a ``location``."""
    location = F.col("location")
    loaded = chunks.withColumn(
        "_loaded",
        blobs.apply_file_udf(blobs.read_file, "binary", location.isNotNull(), location),
    )
    return loaded.withColumn("content", F.coalesce("content", "_loaded")).drop(
        "location", "_loaded"
    )


def extract_csvs(
    routed: DataFrame,
    entities: Collection[Entity],
    folder: str,
    *,
    headers: bool = False,
) -> DataFrame:
    """Extract CSV chunks, with their content, from the given entities' files. Also supports streaming DataFrames."""
    preproc = map_entity_setting(entities, lambda entity: entity.preproc, "string")
    files = routed.filter(
        matches_entities(
            entity for entity in entities if entity.preproc in PREPROCESSORS
        )
    )
    return with_content(
        unpack_files(files, preproc, folder, _entity_dialect(entities, headers))
    )


def split_by_byte_ranges(
    stored_files: DataFrame, entities: Collection[Entity]
) -> DataFrame:
    """Read each plain file in parallel by byte range, producing the same records as ``extract_csvs``.

    Files must have a ``location`` and a ``size``. Only a few numbers per byte range are shuffled.
    """
    num_partitions = shuffle_partitions(stored_files.sparkSession)
    step = F.lit(blobs.PIECE_BYTES)
    always = F.lit(True)
    files = (
        stored_files.filter(matches_entities(entities))
        .drop("content")
        .withColumn("_dialect", _entity_dialect(entities, False))
    )
    file_keys = ["location", "_dialect"]
    size = F.col("size")
    start = F.col("_start")
    chunk = F.col("_piece")

    offsets = F.explode(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), step))
    ranges = (
        files.select(*file_keys, size)
        .distinct()
        .withColumn("_start", offsets)
        .repartition(num_partitions, "location", start)
    )
    scan = blobs.apply_file_udf(
        scan_range,
        RANGE_SCAN_SCHEMA,
        always,
        *map(F.col, file_keys),
        start,
        start + step,
    )
    scans = (
        ranges.withColumn("_scan", scan)
        .groupBy(*file_keys, size)
        .agg(F.collect_list("_scan").alias("_scans"))
    )
    plan = blobs.apply_file_udf(
        planned_pieces,
        CHUNK_PLAN_SCHEMA,
        always,
        F.sort_array("_scans"),
        size,
        F.col("_dialect.skip_header"),
    )
    chunk_plans = scans.withColumn("_plan", plan).select(
        *file_keys, F.explode("_plan").alias("_piece")
    )

    chunks = files.join(chunk_plans, file_keys).repartition(
        num_partitions, "location", chunk["piece_no"]
    )
    content = blobs.apply_file_udf(
        read_piece,
        "binary",
        always,
        *map(F.col, file_keys),
        chunk["start"],
        chunk["end"],
    )
    values = (
        1,
        PLAIN_MEMBER,
        chunk["piece_no"],
        chunk["skip"],
        chunk["rows_before"],
        F.col("content"),
        None,
    )
    chunk_struct = F.struct(*map(F.lit, values)).cast(members.CHUNK_SCHEMA)
    new_cols = {
        "members": F.lit(1),
        "error": F.lit(None).cast("string"),
        "_piece": chunk_struct,
    }
    return _spread(chunks.withColumn("content", content).withColumns(new_cols)).drop(
        *file_keys
    )


def passthrough_csvs(
    routed: DataFrame, entities: Collection[Entity], *, headers: bool = False
) -> DataFrame:
    """Return the ``extract_csvs`` result for plain files with inline content, without starting a Python worker."""
    chunk = _whole_file_chunk(_skips_header(entities, headers))
    new_cols = {
        "members": F.lit(1),
        "error": F.lit(None).cast("string"),
        "_piece": chunk,
    }
    return _spread(
        routed.filter(matches_entities(entities)).withColumns(new_cols)
    ).drop("location")


def unpack(
    files: DataFrame, preproc: str, folder: str, dialect: Column | None = None
) -> DataFrame:
    """Return one row per chunk with status 'ok', and one row per corrupt file with status 'damaged'."""
    return (
        unpack_files(files, F.lit(preproc), folder, dialect)
        .filter("member_no > 0 OR error IS NOT NULL")
        .withColumn(
            "status", F.when(F.col("error").isNull(), "ok").otherwise("damaged")
        )
    )


def unpack_level(zips: DataFrame, max_depth: int, folder: str) -> DataFrame:
    """Extract one nesting level of the zips at ``member_path``, which is empty for top-level objects.

    A valid zip is replaced by its members; those named *.zip get status 'packed' for the next level.
    A nested zip is left unchanged if it is 'damaged' or 'too_deep'. A corrupt top-level object produces no rows.
    """
    path = F.col("member_path")
    is_nested = F.size("member_path") > 0

    def build_member_entry(member: Column) -> Column:
        name = member["member_name"]
        status = (
            F.when(has_suffix(name, ".zip"), "packed").otherwise("ok").alias("status")
        )
        blob_cols = (member[field].alias(field) for field in ("content", "location"))
        return F.struct(
            F.array_append(path, name).alias("member_path"), *blob_cols, status
        )

    skip_reason = F.when(
        is_nested & F.col("_opened.error").isNotNull(), "damaged"
    ).when(F.size(path) >= max_depth, "too_deep")
    skipped = F.array(
        F.struct(path, "content", "location", skip_reason.alias("status"))
    )
    entries = F.when(
        skip_reason.isNull(), F.transform("_opened.pieces", build_member_entry)
    ).otherwise(skipped)
    passthrough_cols = zips.drop("member_path", "content", "location").columns
    return _with_unpacked_members(zips, F.lit(UNZIP), folder).select(
        *passthrough_cols, F.inline(entries)
    )


def _with_unpacked_members(
    files: DataFrame, preproc: Column, folder: str, dialect: Column | None = None
) -> DataFrame:
    content = F.col("content")
    location = F.col("location")
    needs_udf = (preproc != PLAIN) | location.isNotNull()
    if dialect is None:
        dialect = F.lit(None).cast("string")
    else:
        needs_udf |= F.length(content) > blobs.PIECE_BYTES
    udf_args = (
        preproc,
        content,
        location,
        dialect,
        F.lit(storage.to_arrow_uri(files.sparkSession, folder)),
    )
    return files.withColumn(
        "_opened",
        blobs.apply_file_udf(
            members.open_members, members.UNPACK_RESULT_SCHEMA, needs_udf, *udf_args
        ),
    )


def _entity_dialect(entities: Collection[Entity], headers: bool) -> Column:
    return csv_dialect(
        map_entity_setting(entities, lambda entity: entity.dialect.delimiter, "string"),
        map_entity_setting(entities, lambda entity: entity.dialect.encoding, "string"),
        _skips_header(entities, headers),
    )


def _skips_header(entities: Collection[Entity], headers: bool) -> Column:
    return map_entity_setting(
        entities, lambda entity: entity.has_header and not headers, "boolean"
    )


def _whole_file_chunk(skip_header: Column) -> Column:
    values = 1, PLAIN_MEMBER, 1, skip_header, 0, F.col("content"), None
    return F.struct(*map(F.lit, values)).cast(members.CHUNK_SCHEMA)


def _spread(unpacked: DataFrame) -> DataFrame:
    return (
        unpacked.drop("content", "location", "_opened")
        .select("*", "_piece.*")
        .drop("_piece")
    )
