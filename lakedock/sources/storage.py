"""File utilities that work on any file system Spark is configured for."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from lakedock.session import shared_root, unique_folder

# Placeholder for null values in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Write options for rows that contain whole files. By default Parquet buffers at least 100 rows regardless of size.
# Small row groups keep read batches small and spread the expensive parsing across tasks. Duplicate files
# compress to almost nothing, so for those only maxRecordsPerFile has that effect.
_WHOLE_FILE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.block.size": 8 << 20,
    "maxRecordsPerFile": 5_000,
}


def store(
    spark: SparkSession, rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back using ``spark``."""
    options = _WHOLE_FILE_OPTIONS if ("content", "binary") in rows.dtypes else {}
    rows.write.options(**options).parquet(folder, partitionBy=list(partition_by))
    return spark.read.schema(rows.schema).parquet(folder)


def large_files_folder(folder: str) -> str:
    """Return the subdirectory for files too large to store inline. Spark's Parquet reader ignores it."""
    return f"{folder}/_large"


def spill_folder(spark: SparkSession) -> str:
    """Return a unique scratch path in shared storage."""
    return unique_folder(f"{shared_root(spark)}/lakedock-scratch")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a ``spill_folder`` and delete it on exit."""
    folder = spill_folder(spark)
    try:
        yield folder
    finally:
        file_system, path = _get_filesystem_and_path(spark, folder)
        file_system.delete(path, True)


@contextmanager
def scratch_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in shared storage for the duration of the context.

    Unlike a checkpoint, the copy is columnar, so key-only scans benefit from column pruning.
    """
    with scratch_folder(spark) as folder:
        yield store(spark, rows, folder)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme of the file system Spark resolves it to."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert a location to a PyArrow-compatible URI for tasks that read or write individual files."""
    return quote(qualify_path(spark, location), safe="/:@")


def as_pattern(location: str) -> str:
    """Escape glob characters in a location, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def list_partitions(spark: SparkSession, folder: str, levels: int = 1) -> set[str]:
    """Return the partition names in a Parquet directory, such as ``year=2025/month=3``."""
    return {
        "/".join(path.split("/")[-levels:])
        for path in matching(spark, as_pattern(folder) + "/*=*" * levels)
    }


def matching(spark: SparkSession, pattern: str) -> Iterator[str]:
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return (
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def folder_size(spark: SparkSession, folder: str) -> int:
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _get_filesystem_and_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a text file, raising FileExistsError if it already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{location}.{uuid.uuid4().hex}.draft"
    )
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
