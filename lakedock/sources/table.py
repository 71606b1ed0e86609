"""Atomic updates to Parquet tables.

Plain Parquet has no MERGE, and a directory cannot be overwritten while it is being read. Updates are therefore
copy-on-write: changed partitions are written to a new directory and committed by advancing the version pointer.
The pointer also stores commit metadata (``notes``), so a job can commit its progress together with its data.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, fields, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakedock.functions.columns import select_columns, add_missing_columns
from lakedock.session import unique_folder
from lakedock.sources import key_ranges, storage
from lakedock.sources.key_ranges import KEY_RANGE
from lakedock.sources.pointer import VersionPointer

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class PartitionSubset:
    """A subset of a table's partitions, all of their rows, and the merge ``key``."""

    partitions: frozenset[str]
    rows: DataFrame
    key: str | None = None


@dataclass(frozen=True)
class TableState:
    """Table metadata stored in the version pointer."""

    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    range_key: str | None = None
    notes: dict[str, Any] = field(default_factory=dict)


class Table:
    """A snapshot of a table taken when it was opened, plus any changes committed through this instance.

    If ``schema`` is given, a table that does not exist reads as empty.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self._pointer = VersionPointer(spark, f"{path}/versions")
        stored_state = {
            f.name: self._pointer.state.get(f.name) for f in fields(TableState)
        }
        self._state = (
            TableState(**stored_state)
            if self.version
            else TableState(schema and schema.jsonValue())
        )

    @property
    def version(self) -> int:
        return self._pointer.version

    @property
    def exists(self) -> bool:
        return bool(self._state.folders)

    @property
    def schema(self) -> StructType:
        if self._state.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return StructType.fromJson(self._state.schema)

    @property
    def notes(self) -> CommitMetadata:
        return self._state.notes

    def read(self) -> DataFrame:
        return self._rows_in(self._state.folders.values())

    def as_adopted(self) -> DataFrame:
        """Return the rows the table was initialized with by ``adopt``, or an empty DataFrame if it was not."""
        return self._rows_in(self.notes.get("adopted", []))

    def whole(self) -> PartitionSubset:
        return PartitionSubset(
            frozenset(self._state.folders), self.read(), self._state.range_key
        )

    def holding(self, keys_df: DataFrame) -> PartitionSubset:
        """Return the partitions whose ranges cover the given keys. A merge reads and rewrites only these.

        A table is range-partitioned by the first key column once it grows large. Until then, all partitions
        are returned.
        """
        key = keys_df.columns[0]
        if key != self._state.range_key:
            return replace(self.whole(), key=key)
        # Collects at most one row per partition.
        range_starts = (
            keys_df.select(key_ranges.assign_range(keys_df, key, self._range_starts()))
            .distinct()
            .collect()
        )
        partitions = frozenset(
            key_ranges.partition_name(start) for (start,) in range_starts
        )
        return PartitionSubset(
            partitions,
            self._rows_in(self._state.folders[name] for name in partitions),
            key,
        )

    def adopt(self, source_df: DataFrame) -> Table:
        """Initialize the table from a plain file scan if it does not exist.

        A single Parquet file or flat directory is referenced in place instead of being copied.
        """
        if not self.exists:
            # Spark lists files as URIs.
            files = [unquote(file) for file in source_df.inputFiles()]
            locations = (
                files
                if len(files) == 1
                else list({posixpath.dirname(file) for file in files})
            )
            if len(locations) != 1 or any(
                f"/{name}=" in locations[0] for name in source_df.columns
            ):
                locations = [self._stored(source_df)]
            state = TableState(
                source_df.schema.jsonValue(),
                {"": locations[0]},
                notes={"adopted": locations},
            )
            self._commit(state)
        return self

    def append(self, rows: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Append rows, creating the table if it does not exist."""
        if subset := self._extended_by(rows):
            self._schema_after(rows.schema)
            rows = add_missing_columns(subset.rows, rows).unionByName(rows)
        self.replace(subset or PartitionSubset(frozenset(), rows), rows, metadata)

    def replace(
        self,
        subset: PartitionSubset,
        rows: DataFrame,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Replace the partitions in ``subset`` with ``rows``."""
        schema = self._schema_after(rows.schema)
        partition_dirs = dict(self._state.folders)
        for partition in subset.partitions:
            del partition_dirs[partition]
        new_dirs, range_key = self._write(subset, rows)
        if partition_dirs.keys() & new_dirs.keys():
            raise ValueError(
                f"rows for {self.path} have keys outside the portion that they replace"
            )
        metadata = {**self.notes, **(metadata or {})}
        self._commit(
            TableState(
                schema.jsonValue(), partition_dirs | new_dirs, range_key, metadata
            )
        )

    def _extended_by(self, rows: DataFrame) -> PartitionSubset | None:
        """Return the partitions that must be rewritten to append ``rows``."""
        return (
            self.holding(select_columns(rows, [self._state.range_key]))
            if self._state.range_key
            else None
        )

    def _write(
        self, subset: PartitionSubset, rows: DataFrame
    ) -> tuple[dict[str, str], str | None]:
        """Write ``rows``, splitting oversized partitions.

        Return each partition's new directory, and the range key if the output is range-partitioned.
        """
        key = subset.key
        is_range_partitioned = (
            subset.key is not None and subset.key == self._state.range_key
        )
        if is_range_partitioned:
            range_starts = self._range_starts()
            new_dirs = self._stored_by_range(rows, key, range_starts, subset.partitions)
        elif key is not None and key_ranges.needs_split(
            subset_size := self._size_of(subset)
        ):
            range_starts = {
                key_ranges.MIN_RANGE_START
            } | key_ranges.compute_split_points(subset.rows, key, subset_size)
            new_dirs = self._stored_by_range(
                rows, key, range_starts, map(key_ranges.partition_name, range_starts)
            )
        else:
            range_starts = {key_ranges.MIN_RANGE_START}
            folder = self._stored(rows)
            if key is None or not key_ranges.needs_split(
                storage.folder_size(self.spark, folder)
            ):
                return {posixpath.basename(folder): folder}, None
            new_dirs = {key_ranges.partition_name(key_ranges.MIN_RANGE_START): folder}

        sizes = {
            partition: storage.folder_size(self.spark, folder)
            for partition, folder in new_dirs.items()
        }
        if oversized := [
            partition
            for partition, size in sizes.items()
            if key_ranges.needs_split(size)
        ]:
            oversized_df = self.spark.read.schema(rows.schema).parquet(
                *map(new_dirs.get, oversized)
            )
            if (
                split_points := key_ranges.compute_split_points(
                    oversized_df, key, sum(map(sizes.get, oversized))
                )
                - range_starts
            ):
                new_dirs |= self._stored_by_range(
                    oversized_df, key, range_starts | split_points, oversized
                )
        return new_dirs, key

    def _stored(self, rows: DataFrame, partition_by: Collection[str] = ()) -> str:
        folder = unique_folder(f"{self.path}/data")
        rows.write.parquet(folder, partitionBy=list(partition_by))
        return folder

    def _stored_by_range(
        self,
        rows: DataFrame,
        key: str,
        range_starts: set[int],
        required_partitions: Iterable[str],
    ) -> dict[str, str]:
        """Write ``rows`` partitioned by key range, creating directories for ``required_partitions`` even if empty."""
        partitioned_df = rows.select(
            "*", key_ranges.assign_range(rows, key, range_starts)
        ).hint("rebalance", KEY_RANGE)
        folder = self._stored(partitioned_df, [KEY_RANGE])
        written_partitions, required_partitions = storage.list_partitions(
            self.spark, folder
        ), set(required_partitions)
        for partition in required_partitions - written_partitions:
            storage.make_folder(self.spark, f"{folder}/{partition}")
        return {
            partition: f"{folder}/{partition}"
            for partition in written_partitions.union(required_partitions)
        }

    def _size_of(self, subset: PartitionSubset) -> int:
        return sum(
            storage.folder_size(self.spark, self._state.folders[name])
            for name in subset.partitions
        )

    def _range_starts(self) -> set[int]:
        return set(map(key_ranges.start_of, self._state.folders))

    def _schema_after(self, incoming_schema: StructType) -> StructType:
        """Validate ``incoming_schema`` and return the evolved table schema.

        New columns are added and read as null in older files. Existing columns cannot be dropped or change type.
        """
        if not self.exists:
            return incoming_schema
        schema = self.schema
        incoming_columns = {column.simpleString() for column in incoming_schema}
        missing_columns = [
            column.simpleString()
            for column in schema
            if column.simpleString() not in incoming_columns
        ]
        if missing_columns:
            raise ValueError(f"rows for {self.path} lack the columns {missing_columns}")
        return StructType(
            [
                *schema,
                *(
                    column
                    for column in incoming_schema
                    if column.name not in schema.names
                ),
            ]
        )

    def _commit(self, state: TableState) -> None:
        self._pointer.move(asdict(state))
        self._state = state

    def _rows_in(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *map(storage.as_pattern, sorted(folders))
        )
