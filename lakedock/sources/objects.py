"""Object stores that fetch the content of registered files from a table or directly from buckets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedock.functions.columns import columns
from lakedock.model import OBJECT_ID
from lakedock.session import shuffle_partitions
from lakedock.skew import join_large_rows
from lakedock.sources import blobs


class ObjectStore(Protocol):
    def fetch(
        self, files_df: DataFrame, spill_uri: str, together: Sequence[str] = ()
    ) -> DataFrame:
        """Look up each row's object by bucket and key_path, and add its ``size`` and ``content`` or ``location``.

        Objects too large to store inline are copied under ``spill_uri``. Rows with no matching object are dropped.
        Rows are clustered by the ``together`` columns when that does not require shuffling file content.
        """


@dataclass(frozen=True)
class ObjectTable:
    """Object store backed by a table with bucket, key_path and content columns."""

    objects: DataFrame

    def fetch(
        self, files_df: DataFrame, spill_uri: str, together: Sequence[str] = ()
    ) -> DataFrame:
        # An inner join lets Spark broadcast a small set of claimed files and avoid shuffling the content.
        joined_df = join_large_rows(
            files_df, self.objects.select(*OBJECT_ID, "content"), OBJECT_ID
        )
        return joined_df.withColumns(
            {
                "size": F.length("content").cast("bigint"),
                "location": F.lit(None).cast("string"),
            }
        )


@dataclass(frozen=True)
class Buckets:
    """Object store for files of any size, with a root URI per bucket such as ``s3://raw-landing`` or a mount point.

    Tasks read only the requested files, so buckets are never listed.
    """

    roots: Mapping[str, str]

    def fetch(
        self, files_df: DataFrame, spill_uri: str, together: Sequence[str] = ()
    ) -> DataFrame:
        roots, connections = dict(self.roots), {}

        def read_object(
            bucket: str, key_path: str
        ) -> tuple[bytes | None, int, str | None] | None:
            if bucket not in connections:
                connections[bucket] = fs.FileSystem.from_uri(roots[bucket])
            file_system, root = connections[bucket]
            file_info = file_system.get_file_info(f"{root}/{key_path}")
            if not file_info.is_file:
                return None
            with file_system.open_input_file(file_info.path) as source:
                if source.size() <= blobs.PIECE_BYTES:
                    return source.read(), source.size(), None
                return (
                    None,
                    source.size(),
                    blobs.write_file(spill_uri, blobs.iter_chunks(source)),
                )

        is_allowed_path = F.col("bucket").isin(list(roots)) & ~F.array_contains(
            F.split("key_path", "/"), ".."
        )
        object_col = blobs.apply_file_udf(
            read_object,
            "content binary, size bigint, location string",
            is_allowed_path,
            *columns(OBJECT_ID),
        )
        # Set the partition count explicitly: AQE would size tasks by the tiny rows, not the files they refer to.
        row_hash = F.xxhash64(*columns(files_df.columns))
        files_df = files_df.repartitionByRange(
            shuffle_partitions(files_df.sparkSession), *together, row_hash
        )
        return (
            files_df.withColumn("_found", object_col)
            .filter("_found IS NOT NULL")
            .select(*columns(files_df.columns), "_found.*")
        )
