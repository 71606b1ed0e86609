"""Directory layout of the warehouse, which holds all job output."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakedock.model import ARCHIVED_FILES_SCHEMA
from lakedock.session import shared_root, unique_folder
from lakedock.sources import storage
from lakedock.sources.named import SCRATCH_WAREHOUSES_DIR, open_table
from lakedock.sources.objects import ObjectStore
from lakedock.sources.table import Table


class Warehouse:
    """Target tables, control tables, the archive, staging areas and streaming checkpoints under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty scratch warehouse in shared storage, for runs that must be isolated from a real one."""
        return cls(
            spark, unique_folder(f"{shared_root(spark)}/{SCRATCH_WAREHOUSES_DIR}")
        )

    def target(self, name: str) -> Table:
        """Open a target table by Spark catalog name (``database.table``), escaped to prevent path traversal."""
        database, _, table = name.partition(".")
        return open_table(
            self.spark,
            f"{self.root}/tables/{_folder_name(database)}/{_folder_name(table)}",
            name,
        )

    def control(self, name: str, schema: StructType | str | None = None) -> Table:
        """Open a control table, such as the registry. With a ``schema``, it reads as empty until the first write."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return Table(
            self.spark, f"{self.root}/control/{_folder_name(name)}", schema=schema
        )

    def archive(self, files_df: DataFrame, object_store: ObjectStore) -> DataFrame:
        """Archive a batch of files, partitioned by ``name``, ``subfolder`` and, once routed, ``table_id``.

        Each object is written by the task that fetches it, so the partitioned write does not shuffle file content.
        """
        folder = unique_folder(f"{self.root}/archive")
        partition_cols = [
            column
            for column in ("name", "subfolder", "table_id")
            if column in files_df.columns
        ]
        objects_df = object_store.fetch(
            files_df,
            storage.to_arrow_uri(self.spark, storage.large_files_folder(folder)),
            together=partition_cols,
        )
        return storage.store(self.spark, objects_df, folder, partition_cols)

    def archived(self, table_id: int | None) -> DataFrame:
        """Read all archived copies of an entity's files, or of files discarded by routing if ``table_id`` is None."""
        partition_value = (
            storage.NULL_PARTITION if table_id is None else f"{table_id:d}"
        )
        path_glob = (
            f"{self.root}/archive/*/name=*/subfolder=*/table_id={partition_value}"
        )
        archived_df = self.spark.read.schema(ARCHIVED_FILES_SCHEMA).parquet(
            *[path_glob] * any(storage.matching(self.spark, path_glob))
        )
        return archived_df.withColumns(
            {
                "table_id": F.lit(table_id).cast("bigint"),
                "copy": F.col("_metadata.file_path"),
            }
        )

    def staging_area(self) -> str:
        return unique_folder(f"{self.root}/staging")

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` to a new staging area. Files are staged as rows, so their names are never used as paths."""
        return storage.store(self.spark, df, self.staging_area(), partition_by)

    def stream_position(self, stream_name: str) -> str:
        return f"{self.root}/streams/{_folder_name(stream_name)}"


def _folder_name(name: str) -> str:
    return quote(name, safe="").replace(".", "%2E") or "%"
