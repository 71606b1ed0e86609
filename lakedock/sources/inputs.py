"""Input datasets for the jobs, stored as Parquet at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakedock import model
from lakedock.catalog import Catalog
from lakedock.sources import storage
from lakedock.sources.objects import Buckets, ObjectStore, ObjectTable

CATALOGS = ("entity_catalog", "attribute_catalog")

_SCHEMAS = {
    "queue_messages": model.QUEUE_MESSAGES_SCHEMA,
    "file_reg": model.FILE_REGISTRY_SCHEMA,
    "file_state_changes": model.STATE_CHANGES_SCHEMA,
    "entity_catalog": model.ENTITY_CATALOG_SCHEMA,
    "attribute_catalog": model.ATTRIBUTE_CATALOG_SCHEMA,
    "landed_objects": model.LANDED_OBJECTS_SCHEMA,
}


@dataclass(frozen=True)
class Inputs:
    """Read-only access to the input datasets. Each may be a single file or a directory of files.

    ``buckets`` maps bucket names to URIs. If set, jobs read objects from those URIs instead of landed_objects.
    ``files_per_batch`` limits the number of files per streaming micro-batch. ``catalogs`` names the entity
    and attribute catalog datasets.
    """

    spark: SparkSession
    folder: str
    buckets: Mapping[str, str] | None = None
    files_per_batch: int | None = None
    catalogs: Sequence[str] = CATALOGS

    def has(self, name: str) -> bool:
        return storage.exists(self.spark, f"{self.folder}/{name}.parquet")

    def read(self, name: str, schema_name: str | None = None) -> DataFrame:
        """Read a dataset using the schema registered for ``schema_name`` (default: ``name``), if there is one."""
        schema = _SCHEMAS.get(schema_name or name)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a dataset as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(
            _SCHEMAS.get(name) or self.read(name).schema
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def catalog(self, default_scd_type: str | None = None) -> Catalog:
        return Catalog(*map(self.read, self.catalogs, CATALOGS), default_scd_type)

    def objects(self) -> DataFrame:
        return self.read("landed_objects")

    def store(self) -> ObjectStore:
        return Buckets(self.buckets) if self.buckets else ObjectTable(self.objects())
