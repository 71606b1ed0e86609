"""Load CSV files into an entity's target table.

If the table does not exist, it is created from the first file's rows, and that file is then merged as usual.
As a result, its null-key rows are inserted twice, and if it has duplicate keys, it fails but its rows remain.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedock.catalog import Catalog, Entity, Layout
from lakedock.functions.columns import select_columns, add_missing_columns
from lakedock.functions.times import timestamp_literal
from lakedock.operators import scd1, scd2
from lakedock.operators.conflicts import LOAD_NO
from lakedock.operators.deliveries import merge_files
from lakedock.operators.records import parse_csv_chunks, typed_columns
from lakedock.plans.changes import Merge
from lakedock.plans.outcomes import CONFLICT, LATE, LOADED
from lakedock.plans.registry import Registry, Run
from lakedock.session import unique_folder
from lakedock.skew import broadcast_if_small
from lakedock.sources.csv_files import scan_csv
from lakedock.sources.pointer import retry_on_conflict
from lakedock.sources.storage import scratch_table, store
from lakedock.sources.table import PartitionSubset, Table
from lakedock.sources.warehouse import Warehouse

_LOAD_RESULT_SCHEMA = (
    "id bigint, table_id bigint, outcome string, rows_read bigint, clashing_key string"
)


@dataclass(frozen=True)
class EffectiveDatePolicy:
    """Sets the effective date of SCD2 rows: ``load_time`` if given, otherwise the file's creation time.

    With ``hold_late``, a late-arriving file is skipped if it would expire a row with a later effective date.
    """

    load_time: datetime | None = None
    hold_late: bool = False


@retry_on_conflict
def load_table(
    warehouse: Warehouse,
    catalog: Catalog,
    entity: Entity,
    csvs: DataFrame,
    run: Run | None = None,
    rule: EffectiveDatePolicy = EffectiveDatePolicy(),
) -> DataFrame:
    """Atomically merge staged files in LOAD_NO order and return each file's outcome, rows_read and clashing_key.

    The commit records which files it includes, so they are not reapplied if a run stops before cleaning up the
    registry. Only files still claimed by ``run`` after the table is opened are merged. If another run claims
    them later, one of the two runs hits a write conflict and retries.
    """
    table = warehouse.target(entity.name)
    layout = _get_validated_layout(catalog, entity)
    registry = Registry(warehouse)
    if run is not None:
        csvs = registry.still_held(csvs, run)
    if (committed := _find_committed_files(table, registry)) is not None:
        csvs = csvs.join(broadcast_if_small(committed.select("id")), "id", "left_anti")
    files = csvs.filter("piece_no <= 1").select("id", "table_id", LOAD_NO)

    with scratch_table(
        warehouse.spark, _parse_typed_rows(csvs, entity, layout, rule)
    ) as rows:
        if table.exists:
            partitions = _read_affected_partitions(table, rows, layout)
        else:
            first_load_no = [file[LOAD_NO] for file in files.orderBy(LOAD_NO).take(1)]
            partitions = PartitionSubset(
                frozenset(),
                rows.filter(F.col(LOAD_NO).isin(first_load_no)).drop(LOAD_NO),
                layout.keys[0],
            )
        merge, late_files = Merge(
            table, select_columns(rows, layout.keys), partitions
        ), files.select(LOAD_NO).limit(0)
        if entity.keeps_history and rule.hold_late:
            late_versions = scd2.find_late_versions(
                merge.matched, rows, layout.keys, layout.tracked
            )
            late_files = broadcast_if_small(
                late_versions.select(LOAD_NO).distinct(), reused=True
            )
        tracked_columns = layout.tracked if entity.keeps_history else None
        merged, failed_files = merge_files(
            merge.matched,
            rows.join(late_files, LOAD_NO, "left_anti"),
            layout.keys,
            tracked_columns,
        )

        results, results_path = _build_load_results(
            files, rows, failed_files, late_files
        ), unique_folder(f"{table.path}/receipts")
        results = store(
            warehouse.spark,
            results if committed is None else results.unionByName(committed),
            results_path,
        )
        merge.store(merged, {"receipt": results_path})
    return results.filter(F.col("table_id") == entity.table_id).drop("table_id")


def load_csv(
    warehouse: Warehouse,
    catalog: Catalog,
    table_name: str,
    path: str,
    load_time: datetime,
    multi_line: bool = True,
) -> None:
    """Merge the CSV at ``path`` as a single batch. Raises if multiple source rows match the same target row."""
    entity = catalog.entity(table_name)
    table = warehouse.target(table_name)
    layout = _get_validated_layout(catalog, entity)
    source = scan_csv(warehouse.spark, path, entity.dialect, layout, multi_line)
    if entity.keeps_history:
        source = scd2.open_versions(source, timestamp_literal(load_time))

    with scratch_table(warehouse.spark, source) as rows:
        if not table.exists:
            table.append(rows)
        merge = Merge(
            table,
            select_columns(rows, layout.keys),
            _read_affected_partitions(table, rows, layout),
        )
        if entity.keeps_history:
            merge.store(scd2.merge(merge.matched, rows, layout.keys, layout.tracked))
        else:
            merge.store(scd1.upsert(merge.matched, rows, layout.keys))


def read_target_table(
    warehouse: Warehouse, catalog: Catalog, table_name: str
) -> DataFrame:
    """Read a target table, or return an empty DataFrame with the catalog schema if it does not exist yet."""
    table = warehouse.target(table_name)
    entity = catalog.entity(table_name)
    if table.exists:
        return table.read()
    empty = warehouse.spark.createDataFrame([], catalog.layout(entity).ddl)
    return (
        scd2.open_versions(empty, F.lit(None).cast("timestamp_ntz"))
        if entity.keeps_history
        else empty
    )


def _get_validated_layout(catalog: Catalog, entity: Entity) -> Layout:
    layout = catalog.layout(entity)
    errors = catalog.problems(entity)
    if entity.keeps_history:
        errors += [
            f"{name} is an audit column"
            for name, _ in layout.columns
            if name.lower() in scd2.AUDIT_COLUMNS
        ]
    if errors:
        raise ValueError(f"{entity.name} cannot be loaded: {', '.join(errors)}")
    return layout


def _read_affected_partitions(
    table: Table, rows: DataFrame, layout: Layout
) -> PartitionSubset:
    """Read the partitions that ``rows`` can affect, adding any columns that are new in the catalog."""
    partitions = table.holding(select_columns(rows, layout.keys))
    return replace(
        partitions, rows=add_missing_columns(partitions.rows, rows.drop(LOAD_NO))
    )


def _parse_typed_rows(
    csvs: DataFrame, entity: Entity, layout: Layout, rule: EffectiveDatePolicy
) -> DataFrame:
    records = parse_csv_chunks(
        csvs.select("created", LOAD_NO, "skip", "rows_before", "content"), [entity]
    )
    if not entity.keeps_history:
        return records.select(*typed_columns(layout), LOAD_NO)
    effective_date = (
        F.col("created")
        if rule.load_time is None
        else timestamp_literal(rule.load_time)
    )
    rows = records.select(
        *typed_columns(layout), LOAD_NO, effective_date.alias("effective_date")
    )
    return scd2.open_versions(rows, F.col("effective_date"))


def _build_load_results(
    files: DataFrame, rows: DataFrame, failed_files: DataFrame, late_files: DataFrame
) -> DataFrame:
    outcome = (
        F.when(F.col("is_late"), LATE)
        .when(F.col("clashing_key").isNull(), LOADED)
        .otherwise(CONFLICT)
    )
    return (
        files.join(rows.groupBy(LOAD_NO).count(), LOAD_NO, "left")
        .join(failed_files, LOAD_NO, "left")
        .join(late_files.withColumn("is_late", F.lit(True)), LOAD_NO, "left")
        .select(
            "id",
            "table_id",
            outcome.alias("outcome"),
            F.zeroifnull("count").alias("rows_read"),
            "clashing_key",
        )
    )


def _find_committed_files(table: Table, registry: Registry) -> DataFrame | None:
    """Return files already committed to the table but still in the registry. Relies on ids never being reused."""
    if "receipt" not in table.notes:
        return None
    results = table.spark.read.schema(_LOAD_RESULT_SCHEMA).parquet(
        table.notes["receipt"]
    )
    return results.filter(F.col("outcome") == LOADED).join(
        registry.read(), "id", "left_semi"
    )
