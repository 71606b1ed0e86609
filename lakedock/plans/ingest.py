"""End-to-end ingestion: claim, route, archive, unpack, merge and clean up, with one outcome per file.

The registry is updated twice, at the claim and at the end, and each target table once in between.
A run interrupted at any point leaves its files Running, and ``resume`` completes them with the same result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock import model
from lakedock.catalog import Catalog, Entity
from lakedock.functions.names import extension, file_name
from lakedock.functions.times import timestamp_literal
from lakedock.operators.conflicts import LOAD_NO
from lakedock.operators.deliveries import assign_load_order
from lakedock.operators.routing import matches_entities, route
from lakedock.operators.specs import find_catalog_problems
from lakedock.plans import outcomes
from lakedock.plans.loading import EffectiveDatePolicy, load_table
from lakedock.plans.preparation import (
    ContentFetcher,
    PreparedFiles,
    archive_originals,
    prepare,
    read_staged_csvs,
)
from lakedock.plans.registry import FileSelector, Registry, Run
from lakedock.skew import broadcast_if_small
from lakedock.sources.objects import ObjectStore
from lakedock.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_CONCURRENT_TABLES = 16


def ingest(
    warehouse: Warehouse,
    catalog: Catalog,
    object_store: ObjectStore,
    run: Run,
    *,
    wanted: Column | FileSelector | None = None,
    table: str | None = None,
    order: Sequence[str] = model.ARRIVAL_ORDER,
    limit: int | None = None,
    rule: EffectiveDatePolicy = EffectiveDatePolicy(),
) -> DataFrame:
    """Load registered files into their target tables and return the files with their outcomes.

    ``wanted`` selects registry rows, defaulting to pending files and those already claimed by this run.
    ``table`` restricts the run to one target table, and ``limit`` to the first N files. Each entity's files
    are loaded in ``order``.

    An invalid file does not affect other files. If a table cannot be written, its files stay Ready and
    the other tables are still loaded; the errors are then raised as an ExceptionGroup.
    """
    entities = catalog.entities if table is None else [catalog.entity(table)]
    if wanted is None:
        wanted = run.may_take(model.RUNNING, model.READY)

    def select_files(registry: DataFrame) -> DataFrame:
        files = route(
            registry.filter(wanted) if isinstance(wanted, Column) else wanted(registry),
            catalog,
        )
        files = files.withColumn(
            "table_id", F.when(F.col("state") != model.DISCARDED, F.col("table_id"))
        )
        if table is not None:
            files = files.filter(matches_entities(entities))
        return assign_load_order(files, order, limit)

    fetch_content = partial(archive_originals, warehouse, object_store)
    return load_claimed(
        warehouse,
        catalog,
        entities,
        Registry(warehouse).claim(select_files, run),
        fetch_content,
        run,
        rule,
    )


def load_claimed(
    warehouse: Warehouse,
    catalog: Catalog,
    entities: Sequence[Entity],
    claimed: DataFrame,
    fetch_content: ContentFetcher,
    run: Run,
    rule: EffectiveDatePolicy,
) -> DataFrame:
    """Complete a run for claimed files that are already routed and assigned a LOAD_NO."""
    log.info("run %s started", run.job_id)
    prepare_files = partial(
        prepare, warehouse, entities, claimed, fetch_content, carry=[LOAD_NO]
    )
    return _finish_run(warehouse, catalog, claimed, prepare_files, run, rule)


def ingest_keys(
    warehouse: Warehouse,
    catalog: Catalog,
    object_store: ObjectStore,
    run: Run,
    bucket: str,
    key_paths: Sequence[str],
) -> DataFrame:
    """Register and ingest files that have no queue notification, such as a full extract.

    A file still in the registry, for example after an interrupted run, is retried without being registered again.
    """
    is_requested = (F.col("bucket") == bucket) & F.col("key_path").isin(list(key_paths))
    rows = [{"bucket": bucket, "key_path": key_path} for key_path in key_paths]
    files = warehouse.spark.createDataFrame(rows, model.FILE_REGISTRY_SCHEMA)
    name = file_name(F.col("key_path"))
    files = files.withColumns(
        {
            "file": name,
            "file_ext": extension(name),
            "created": timestamp_literal(run.now),
        }
    )
    Registry(warehouse).register(
        lambda registry: files.join(registry, model.OBJECT_ID, "left_anti"), run.job_id
    )
    return ingest(
        warehouse,
        catalog,
        object_store,
        run,
        wanted=is_requested,
        order=["created", "key_path", "id"],
    )


def resume(
    warehouse: Warehouse, catalog: Catalog, object_store: ObjectStore, run: Run
) -> DataFrame:
    """Process an interrupted run's unfinished files along with the backlog. No other run may be active."""
    is_unfinished = F.col("state").isin(
        model.REGISTERED, model.RUNNING, model.READY, model.DISCARDED
    )
    return ingest(warehouse, catalog, object_store, run, wanted=is_unfinished)


def merge_preprocessed(warehouse: Warehouse, catalog: Catalog, run: Run) -> DataFrame:
    """Load the CSVs staged by this run's ``preprocess``, as the final step of a step-by-step run."""
    csvs = read_staged_csvs(warehouse, run)

    def select_files(registry: DataFrame) -> DataFrame:
        staged = csvs.filter("piece_no <= 1").select("id", "table_id")
        return assign_load_order(
            registry.filter(run.holds(model.RUNNING, model.READY)).join(staged, "id")
        )

    files = (
        Registry(warehouse)
        .claim(select_files, run)
        .withColumns({"outcome": F.lit(None), "error": F.lit(None)})
    )
    prepared = PreparedFiles(
        files, csvs.join(broadcast_if_small(files.select("id", LOAD_NO)), "id")
    )
    return _finish_run(
        warehouse, catalog, files, lambda: prepared, run, EffectiveDatePolicy()
    )


def _finish_run(
    warehouse: Warehouse,
    catalog: Catalog,
    claimed: DataFrame,
    prepare_files: Callable[[], PreparedFiles],
    run: Run,
    rule: EffectiveDatePolicy,
) -> DataFrame:
    with Registry(warehouse).kept_alive(claimed, run):
        prepared = prepare_files()
        load_results, errors = _load_tables(
            warehouse, catalog, prepared.csvs, run, rule
        )
    file_outcomes = outcomes.commit_outcomes(
        warehouse, _with_outcome(prepared.files, catalog, load_results), run
    )
    if errors:
        raise ExceptionGroup(
            f"run {run.job_id} could not load {len(errors)} of its tables", errors
        )
    return file_outcomes


def _load_tables(
    warehouse: Warehouse,
    catalog: Catalog,
    csvs: DataFrame,
    run: Run,
    rule: EffectiveDatePolicy,
) -> tuple[list[DataFrame], list[Exception]]:
    """Load each valid entity that has files. Tables load concurrently, with a single writer per table."""
    # Safe to collect: at most one value per entity.
    (table_ids,) = csvs.agg(F.collect_set("table_id")).first()
    loadable = [
        entity
        for entity in catalog.entities
        if entity.table_id in table_ids and not catalog.problems(entity)
    ]
    table_locks = {entity.name: Lock() for entity in loadable}

    def load_entity(entity: Entity) -> DataFrame:
        with table_locks[entity.name]:
            return load_table(
                warehouse,
                catalog,
                entity,
                csvs.filter(F.col("table_id") == entity.table_id),
                run,
                rule,
            )

    with ThreadPoolExecutor(MAX_CONCURRENT_TABLES) as pool:
        futures = {
            entity: pool.submit(
                inheritable_thread_target(warehouse.spark)(load_entity), entity
            )
            for entity in loadable
        }
    load_results, errors = [], []
    for entity, future in futures.items():
        if error := future.exception():
            error.add_note(f"while loading {entity.name}")
            errors.append(error)
        else:
            load_results.append(future.result())
    return load_results, errors


def _with_outcome(
    files: DataFrame, catalog: Catalog, load_results: list[DataFrame]
) -> DataFrame:
    """Populate outcome, rows_read, error and clashing_key for the files that were ready to load."""
    empty_results = files.limit(0).selectExpr(
        "id", "outcome", "bigint(NULL) AS rows_read", "string(NULL) AS clashing_key"
    )
    all_results = reduce(
        DataFrame.unionByName, load_results, empty_results
    ).withColumnRenamed("outcome", "merged")
    fallback_outcome = F.when(
        F.col("problems").isNotNull(), outcomes.BAD_CATALOG
    ).otherwise(outcomes.LOAD_ERROR)
    error = (
        F.when(F.col("outcome") == outcomes.BAD_CATALOG, F.array_join("problems", ", "))
        .when(F.col("outcome") == outcomes.LOAD_ERROR, "the table could not be written")
        .when(
            F.col("outcome") == outcomes.LATE,
            "the table has newer versions of rows that the file changes",
        )
        .otherwise(
            F.coalesce(
                "error",
                F.concat(F.lit("several rows match the table's key "), "clashing_key"),
            )
        )
    )
    return (
        files.join(all_results, "id", "left")
        .join(catalog.broadcast(find_catalog_problems(catalog)), "table_id", "left")
        .withColumn("outcome", F.coalesce("outcome", "merged", fallback_outcome))
        .withColumn("error", error)
        .drop("merged", "problems", LOAD_NO)
    )
