"""Target tables registered in the Spark catalog, so that any job can read them by name.

A change is committed once the table's pointer is updated. The new locations are then published to the catalog,
and the pointer's version is recorded last, as a table property. If a job fails in between, the next job to open
the table finishes publishing. Files are never deleted.
"""

from __future__ import annotations

import json
import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from dataclasses import replace
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from lakedock.functions.columns import columns, quoted
from lakedock.skew import skew_join
from lakedock.sources import storage
from lakedock.sources.key_ranges import KEY_RANGE
from lakedock.sources.table import CommitMetadata, PartitionSubset, TableState, Table

log = logging.getLogger(__name__)

# Directory for scratch warehouses. Their catalog entries can be replaced by any other table with the same name.
SCRATCH_WAREHOUSES_DIR = "lakedock-warehouses"

_OWNER = "lakedock.path"
_VERSION = "lakedock.version"
_MADE_HERE = "lakedock.created"


def open_table(spark: SparkSession, path: str, name: str) -> Table:
    """Open the table ``name`` (``database.table``), whose changes are written under ``path``.

    If the name is invalid in the catalog or owned by another warehouse, the table is usable but not registered.
    A scratch warehouse never modifies a table created by other jobs.
    """
    if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
        log.warning(
            "%s is no valid name in Spark's catalog, so the table is only at %s",
            name,
            path,
        )
        return Table(spark, path)
    name = ".".join(map(quoted, name.split(".")))
    if not (entry := _get_catalog_entry(spark, name)):
        return OwnedTable(spark, path, name, told=0)

    properties = entry.get("table_properties", {})
    owner = properties.get(_OWNER)
    published_version = int(properties.get(_VERSION, 0))
    scratch_id = _scratch_warehouse_id(owner or entry.get("location", ""))
    if owner == path and _MADE_HERE in properties:
        return OwnedTable(spark, path, name, published_version)
    if owner == path or (owner is None and scratch_id == _scratch_warehouse_id(path)):
        table_cls = (
            PartitionedExternalTable if "partition_columns" in entry else ExternalTable
        )
        return table_cls(spark, path, name, entry, published_version if owner else None)
    if scratch_id and entry["type"] == "EXTERNAL":
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        return OwnedTable(spark, path, name, told=0)
    log.warning(
        "%s belongs to %s, so this warehouse's table is only at %s",
        name,
        owner or "other jobs",
        path,
    )
    return Table(spark, path)


class _NamedTable(Table, ABC):
    """Base class for tables registered in the catalog.

    ``told`` is the version published to the catalog, or None if this warehouse has not published any change.
    """

    def __init__(self, spark: SparkSession, path: str, name: str, told: int | None):
        super().__init__(spark, path)
        self._name, self._told = name, told
        self._shown = self._state.folders if told == self.version else {}
        if told is not None and told < self.version and self.exists:
            self._publish()

    def _extended_by(self, rows: DataFrame) -> PartitionSubset | None:
        # The catalog allows only one location per partition.
        return super()._extended_by(rows) or (self.whole() if self.exists else None)

    def _commit(self, state: TableState) -> None:
        super()._commit(state)
        self._publish()

    def _publish(self) -> None:
        self._relocate()
        existing_cols = self.spark.table(self._name).columns
        if new_fields := [
            field
            for field in self.schema.toNullable()
            if field.name not in existing_cols
        ]:
            self._alter(f"ADD COLUMNS ({StructType(new_fields).toDDL()})")
        self._mark()

    @abstractmethod
    def _relocate(self) -> None:
        """Point the catalog at the table's current data directories. This operation is idempotent."""

    def _mark(self) -> None:
        self._alter(
            f"SET TBLPROPERTIES ('{_OWNER}' = {_text(self.path)}, '{_VERSION}' = '{self.version}')"
        )
        self.spark.catalog.refreshTable(self._name)
        self._told, self._shown = self.version, self._state.folders

    def _add_partition(self, partition: str, data_dir: str) -> None:
        self._alter(
            f"ADD IF NOT EXISTS {_partition_clause(partition)} LOCATION {self._location(data_dir)}"
        )

    def _move_partition(self, partition: str, data_dir: str) -> None:
        self._alter(
            f"{_partition_clause(partition)} SET LOCATION {self._location(data_dir)}"
        )

    def _location(self, data_dir: str) -> str:
        return _text(storage.qualify_path(self.spark, data_dir))

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._name} {clause}")


class OwnedTable(_NamedTable):
    """A table created by this warehouse. It is registered in the catalog of any session that opens it.

    Once the table is large, readers see its KEY_RANGE partition column. All rows for a key are in one partition,
    so readers never see a closed row without its successor.
    """

    def _relocate(self) -> None:
        state = self._state
        entry = _get_catalog_entry(self.spark, self._name)
        if entry and entry.get("table_properties", {}).get(_OWNER) != self.path:
            raise RuntimeError(
                f"another job has taken the name {self._name}; this change is only at {self.path}"
            )
        is_new = (
            not entry
            or not self._told
            or ("partition_columns" in entry) != bool(state.range_key)
        )
        if is_new:
            self._create(replacing=bool(entry))
        if not state.range_key:
            if not is_new:
                self._alter(f"SET LOCATION {self._location(*state.folders.values())}")
            return
        for partition, data_dir in state.folders.items():
            if is_new or data_dir != self._shown.get(partition):
                self._add_partition(partition, data_dir)
                if not is_new:
                    self._move_partition(partition, data_dir)

    def _create(self, replacing: bool) -> None:
        schema = self.schema.toNullable()
        data_dir = next(iter(self._state.folders.values()))
        partitioning = ""
        if self._state.range_key:
            schema = schema.add(KEY_RANGE, LongType())
            data_dir = f"{self.path}/data"
            partitioning = f"PARTITIONED BY ({KEY_RANGE})"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._name.partition('.')[0]}")
        if replacing:
            self.spark.sql(f"DROP TABLE {self._name}")
        self.spark.sql(
            f"CREATE TABLE {self._name} ({schema.toDDL()}) USING parquet {partitioning} LOCATION {self._location(data_dir)} "
            f"TBLPROPERTIES ('{_OWNER}' = {_text(self.path)}, '{_MADE_HERE}' = 'true')"
        )


class ExternalTable(_NamedTable):
    """A Parquet table created by other jobs. It is read through the catalog and keeps its name.

    Those jobs control the partitioning, so an unpartitioned table is fully rewritten on every change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        entry: dict[str, Any],
        told: int | None,
    ):
        self._partition_by = entry.get("partition_columns", [])
        self._is_plain = (
            entry.get("provider", "").lower() == "parquet"
            and "num_buckets" not in entry
        )
        super().__init__(spark, path, name, told)
        if told is None or not self.exists:
            location = entry.get("location", "")
            self._state = TableState(
                folders={"": location}, notes={"adopted": [location]}
            )
        self._state = replace(self._state, schema=self.read().schema.jsonValue())

    def read(self) -> DataFrame:
        return self.spark.table(self._name)

    def _write(
        self, subset: PartitionSubset, rows: DataFrame
    ) -> tuple[dict[str, str], str | None]:
        if not self._is_plain:
            raise ValueError(f"{self._name} is not a plain Parquet table")
        if self._told is None:
            self._mark()
        return {"": self._stored(rows, self._partition_by)}, None

    def _relocate(self) -> None:
        self._alter(f"SET LOCATION {self._location(*self._state.folders.values())}")


class PartitionedExternalTable(ExternalTable):
    """A partitioned table created by other jobs. Only partitions with affected keys or new rows are rewritten.

    A key can be in any partition, so the key columns of all partitions are scanned.
    Partitions are selected by a hash of their values (the *tag*), which Spark uses for partition pruning.
    """

    def whole(self) -> PartitionSubset:
        return PartitionSubset(frozenset(self._known()), self.read())

    def holding(self, keys_df: DataFrame) -> PartitionSubset:
        matched = skew_join(
            self.read(), keys_df.distinct(), keys_df.columns, "left_semi"
        )
        # Collects at most one row per partition.
        return self._tagged(
            {tag for (tag,) in matched.select(self._tag()).distinct().collect()}
        )

    def replace(
        self,
        subset: PartitionSubset,
        rows: DataFrame,
        metadata: CommitMetadata | None = None,
    ) -> None:
        schema = self._schema_after(rows.schema)
        written_dirs, _ = self._write(subset, rows)
        (data_dir,) = written_dirs.values()
        # A partition has a single location, so insert-only partitions need their existing rows copied over.
        written_tags, read_tags = (
            set(self._tags(names).values())
            for names in (self._filled(data_dir), subset.partitions)
        )
        insert_only = self._tagged(written_tags - read_tags)
        if insert_only.partitions:
            insert_only.rows.write.parquet(
                data_dir, mode="append", partitionBy=self._partition_by
            )
        for partition in subset.partitions | insert_only.partitions:
            storage.make_folder(self.spark, f"{data_dir}/{partition}")
        metadata = {**self.notes, **(metadata or {})}
        self._commit(TableState(schema.jsonValue(), written_dirs, notes=metadata))

    def _extended_by(self, rows: DataFrame) -> PartitionSubset | None:
        return None

    def _relocate(self) -> None:
        (data_dir,) = self._state.folders.values()
        # Sorted order publishes a history table's closed rows before its current rows change.
        for partition in sorted(self._filled(data_dir)):
            self._add_partition(partition, f"{data_dir}/{partition}")
            self._move_partition(partition, f"{data_dir}/{partition}")

    def _known(self) -> list[str]:
        return [
            partition
            for (partition,) in self.spark.sql(
                f"SHOW PARTITIONS {self._name}"
            ).collect()
        ]

    def _filled(self, data_dir: str) -> set[str]:
        return storage.list_partitions(self.spark, data_dir, len(self._partition_by))

    def _tagged(self, tags: set[int]) -> PartitionSubset:
        partitions = frozenset(
            partition
            for partition, tag in self._tags(self._known()).items()
            if tag in tags
        )
        return PartitionSubset(partitions, self.read().filter(self._tag().isin(tags)))

    def _tags(self, partitions: Collection[str]) -> dict[str, int]:
        raw_values = pa.table(
            {
                "texts": pa.array(
                    map(_parse_partition_values, partitions), pa.list_(pa.string())
                )
            }
        )
        typed_values = self._typed(
            F.get("texts", level) for level in range(len(self._partition_by))
        )
        tags = (
            self.spark.createDataFrame(raw_values)
            .select(F.xxhash64(*typed_values))
            .collect()
        )
        return {
            partition: tag for partition, (tag,) in zip(partitions, tags, strict=True)
        }

    def _tag(self) -> Column:
        return F.xxhash64(*columns(self._partition_by))

    def _typed(self, raw_values: Iterable[Column]) -> list[Column]:
        return [
            value.cast(self.schema[name].dataType)
            for name, value in zip(self._partition_by, raw_values)
        ]


def _get_catalog_entry(spark: SparkSession, name: str) -> dict[str, Any] | None:
    """Return the table's catalog metadata, or None if the table does not exist."""
    return _describe_extended(spark, name) if spark.catalog.tableExists(name) else None


def _describe_extended(spark: SparkSession, table_or_partition: str) -> dict[str, Any]:
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {table_or_partition} AS JSON").first()[0]
    )


def _scratch_warehouse_id(path: str) -> str | None:
    return path.partition(f"/{SCRATCH_WAREHOUSES_DIR}/")[2].partition("/")[0] or None


def _parse_partition_values(partition: str) -> list[str | None]:
    raw_values = (level.partition("=")[2] for level in partition.split("/"))
    return [
        None if value == storage.NULL_PARTITION else unquote(value)
        for value in raw_values
    ]


def _partition_clause(partition: str) -> str:
    levels = (map(unquote, level.split("=", 1)) for level in partition.split("/"))
    return f"PARTITION ({', '.join(f'{quoted(name)} = {_text(value)}' for name, value in levels)})"


def _text(value: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", value) + "'"
