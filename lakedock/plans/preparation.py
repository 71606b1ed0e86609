"""Prepare claimed files for loading: route them, archive the originals and stage their CSVs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.catalog import Catalog, Entity
from lakedock.functions.names import archive_path_parts
from lakedock.model import (
    ARCHIVED_COLUMNS,
    DISCARDED,
    FAILED,
    PLAIN,
    PREPROCESSORS,
    READY,
    RUNNING,
    UNZIP,
    WORKBOOK,
)
from lakedock.operators.routing import matches_entities, route
from lakedock.operators.unpack import (
    passthrough_csvs,
    split_by_byte_ranges,
    extract_csvs,
)
from lakedock.plans import outcomes
from lakedock.plans.registry import Registry, Run
from lakedock.skew import broadcast_if_small
from lakedock.sources import blobs
from lakedock.sources.objects import ObjectStore
from lakedock.sources.storage import scratch_folder, store
from lakedock.sources.warehouse import Warehouse

MISSING_OBJECT = "the object is not in the store"
UNKNOWN_PREPROC = "the entity's preproc is unknown"

_STAGED_CSVS_SCHEMA = """
    id bigint, table_id bigint, created timestamp_ntz, piece_no int, skip int, rows_before bigint, content binary,
    error string
"""
_CONTENT_COLUMNS = ["content", "size", "location"]

# Adds each file's size and its content or location, dropping files whose object is missing.
ContentFetcher = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PreparedFiles:
    """``files`` holds each file's new state and staged_files, plus an outcome and error if processing ends here.

    ``csvs`` holds the CSV chunks of the Ready files. A Ready file with no CSVs has a single row with piece_no 0.
    """

    files: DataFrame
    csvs: DataFrame


def archive_originals(
    warehouse: Warehouse, objects: ObjectStore, files: DataFrame
) -> DataFrame:
    """Copy each file's object into the archive, and return the copies with the columns of ``files``."""
    return warehouse.archive(
        files.withColumns(archive_path_parts(F.col("file"), F.col("created"))), objects
    )


def latest_copies(archived: DataFrame, files: DataFrame) -> DataFrame:
    """Join each file to the content of its latest ``archived`` copy. Selecting the copy reads only metadata."""
    latest = archived.groupBy("id").agg(
        F.max(F.struct("last_updated", "copy"))["copy"].alias("copy")
    )
    return archived.select("id", "copy", *_CONTENT_COLUMNS).join(
        broadcast_if_small(files.join(latest, "id")), ["id", "copy"]
    )


def archive_registry(warehouse: Warehouse, objects: ObjectStore, run: Run) -> DataFrame:
    """Archive all registered files regardless of state. Files with no object are recorded in missing_objects."""
    files = Registry(warehouse).read().select(*ARCHIVED_COLUMNS)
    archived = archive_originals(warehouse, objects, files)
    missing = files.join(archived, "id", "left_anti").withColumn(
        "job_id", F.lit(run.job_id)
    )
    warehouse.control("missing_objects").append(missing)
    return archived


def prepare(
    warehouse: Warehouse,
    entities: Collection[Entity],
    files: DataFrame,
    originals: ContentFetcher,
    *,
    carry: Sequence[str] = (),
    area: str | None = None,
) -> PreparedFiles:
    """Fetch routed files with ``originals`` and stage their CSVs, passing the ``carry`` columns through.

    Files with no entity are only archived. Files whose entity has an unknown preproc are skipped.
    """
    is_supported = matches_entities(
        entity for entity in entities if entity.preproc in PREPROCESSORS
    )
    to_fetch = files.filter(F.col("table_id").isNull() | is_supported).select(
        *ARCHIVED_COLUMNS, "table_id", *carry
    )
    archived = originals(to_fetch).select(
        "id", "table_id", "created", *carry, *_CONTENT_COLUMNS
    )
    csvs = stage_csvs(warehouse, entities, archived, area)
    return PreparedFiles(
        _with_state(files, csvs, is_supported), csvs.filter(F.col("error").isNull())
    )


def stage_csvs(
    warehouse: Warehouse,
    entities: Collection[Entity],
    archived: DataFrame,
    area: str | None = None,
) -> DataFrame:
    """Extract CSVs from archived files, one chunk per row. A corrupt file yields a single row with its ``error``.

    If ``area`` is given, all CSVs are staged there. Otherwise, small plain files are read from the archive to avoid
    writing them twice. Zips, workbooks and large files are in separate folders or row groups, so none is read twice.
    """
    plain_entities = [entity for entity in entities if entity.preproc == PLAIN]
    compressed_entities = [
        entity for entity in entities if entity.preproc in (UNZIP, WORKBOOK)
    ]
    is_large = F.col("size") > blobs.PIECE_BYTES
    large_files = archived.filter(matches_entities(plain_entities) & is_large)
    # Avoid skew: scans partition by size, so a few tasks would get all the small workbooks, the slowest files to open.
    num_partitions = warehouse.spark.sparkContext.defaultParallelism
    repartitioned = archived.filter(matches_entities(compressed_entities)).repartition(
        num_partitions, *archived.drop("content").columns
    )
    with scratch_folder(warehouse.spark) as temp_dir:
        if area:
            chunks = _split_into_chunks(
                repartitioned.unionByName(
                    archived.filter(matches_entities(plain_entities))
                ),
                entities,
                temp_dir,
            )
            return store(warehouse.spark, chunks, area, ["table_id"])
        csvs = passthrough_csvs(archived.filter(~is_large), plain_entities)
        if not compressed_entities and large_files.isEmpty():
            return csvs
        chunks = _split_into_chunks(
            repartitioned.unionByName(large_files), entities, temp_dir
        )
        return csvs.unionByName(warehouse.stage(chunks, ["table_id"]))


def route_files(
    warehouse: Warehouse, catalog: Catalog, objects: ObjectStore, run: Run
) -> DataFrame:
    """Claim and route the backlog. Files that match no pattern are archived, then removed from the registry."""
    files = Registry(warehouse).claim(
        lambda registry: route(registry.filter(run.may_take(RUNNING)), catalog), run
    )
    is_unmatched = F.col("table_id").isNull()
    archive_originals(
        warehouse,
        objects,
        files.filter(is_unmatched).select(*ARCHIVED_COLUMNS, "table_id"),
    )
    status_columns = {
        "state": F.when(is_unmatched, DISCARDED).otherwise(RUNNING),
        "outcome": F.when(is_unmatched, outcomes.DISCARDED),
    }
    files = outcomes.commit_outcomes(warehouse, files.withColumns(status_columns), run)
    return files.withColumns(archive_path_parts(F.col("file"), F.col("created")))


def preprocess(
    warehouse: Warehouse, catalog: Catalog, objects: ObjectStore, run: Run
) -> DataFrame:
    """Claim the pending files that match an entity, stage their CSVs, and mark each file Ready or Failed.

    A Ready file's ``staged_key`` is the Parquet folder of its CSVs, followed by ``#`` and the filter that selects them.
    """

    def select_routed_files(registry: DataFrame) -> DataFrame:
        return route(registry.filter(run.may_take(RUNNING, READY)), catalog).filter(
            F.col("table_id").isNotNull()
        )

    claimed = Registry(warehouse).claim(select_routed_files, run)
    area = warehouse.staging_area()
    originals = partial(archive_originals, warehouse, objects)
    files = prepare(warehouse, catalog.entities, claimed, originals, area=area).files
    staged_key = F.concat(F.lit(f"{area}/table_id="), "table_id", F.lit("#id="), "id")
    files = files.withColumn("staged_key", F.when(F.col("state") == READY, staged_key))
    return outcomes.commit_outcomes(
        warehouse, files, run, {"staged": {run.job_id: area}}
    )


def read_staged_csvs(warehouse: Warehouse, run: Run) -> DataFrame:
    """Read the CSVs staged by the latest ``preprocess`` call, which must belong to the same run."""
    area = Registry(warehouse).table().notes.get("staged", {}).get(run.job_id)
    if area is None:
        raise LookupError(f"the latest staged files are not those of run {run.job_id}")
    return (
        warehouse.spark.read.schema(_STAGED_CSVS_SCHEMA)
        .parquet(area)
        .filter(F.col("error").isNull())
    )


def _split_into_chunks(
    archived: DataFrame, entities: Collection[Entity], temp_dir: str
) -> DataFrame:
    """Split files into CSV chunks. Plain files with a location are seekable, so no task has to read a whole one."""
    plain_entities = [entity for entity in entities if entity.preproc == PLAIN]
    is_splittable = matches_entities(plain_entities) & F.col("location").isNotNull()
    if not plain_entities or (splittable := archived.filter(is_splittable)).isEmpty():
        return extract_csvs(archived, entities, temp_dir)
    return extract_csvs(
        archived.filter(~is_splittable), entities, temp_dir
    ).unionByName(split_by_byte_ranges(splittable, plain_entities))


def _with_state(files: DataFrame, csvs: DataFrame, is_supported: Column) -> DataFrame:
    def build_status(
        state: str, outcome: str | None = None, error: Column | str | None = None
    ) -> Column:
        return F.struct(
            F.lit(state).alias("state"),
            F.lit(outcome).alias("outcome"),
            F.lit(error).alias("error"),
        )

    status = (
        F.when(F.col("table_id").isNull(), build_status(DISCARDED, outcomes.DISCARDED))
        .when(
            ~is_supported, build_status(RUNNING, outcomes.UNSUPPORTED, UNKNOWN_PREPROC)
        )
        .when(
            F.col("staged_files").isNull(),
            build_status(FAILED, outcomes.UNREADABLE, MISSING_OBJECT),
        )
        .when(
            F.col("error").isNotNull(),
            build_status(FAILED, outcomes.UNREADABLE, F.col("error")),
        )
        .otherwise(build_status(READY))
    )
    staged = csvs.filter("piece_no <= 1").selectExpr(
        "id", "members AS staged_files", "error"
    )
    return files.join(staged, "id", "left").withColumns(
        {
            "staged_files": F.zeroifnull("staged_files"),
            **{name: status[name] for name in ("state", "outcome", "error")},
        }
    )
