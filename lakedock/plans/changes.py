"""Commit a merge along with before and after images of the affected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakedock.functions.columns import add_missing_columns
from lakedock.session import unique_folder
from lakedock.skew import prepare_join_side, split_by_keys
from lakedock.sources.storage import as_pattern
from lakedock.sources.table import CommitMetadata, PartitionSubset, Table


class Merge:
    """A single merge into a table, operating on the ``matched`` rows whose key is among the incoming ``keys``.

    Matched rows and their replacements are saved as two plain Parquet tables; all other rows pass through.
    If the table does not exist, ``partitions`` is required and all of its rows are treated as matched.
    """

    def __init__(
        self, table: Table, keys: DataFrame, partitions: PartitionSubset | None = None
    ):
        self._table = table
        self._portion = partitions or table.holding(keys)
        self._folder, df = unique_folder(f"{table.path}/changes"), self._portion.rows
        if table.exists:
            matched, self._others = split_by_keys(
                df, prepare_join_side(keys.distinct()), keys.columns
            )
            self.matched = self._kept(matched, "matched")
        else:
            self.matched, self._others = df, None

    def store(self, merged: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Replace the matched rows with ``merged`` in one atomic commit."""
        df, sides = self._kept(merged, "merged"), ["merged"]
        if self._others is not None:
            df, sides = add_missing_columns(self._others, df).unionByName(df), [
                "matched",
                "merged",
            ]
        change_paths = {side: f"{self._folder}/{side}" for side in sides}
        self._table.replace(
            self._portion, df, {**(metadata or {}), "changes": change_paths}
        )

    def _kept(self, df: DataFrame, side: str) -> DataFrame:
        df.write.parquet(path := f"{self._folder}/{side}")
        return self._table.spark.read.schema(df.schema).parquet(as_pattern(path))


def read_latest_merge(table: Table) -> tuple[DataFrame, DataFrame]:
    """Return the latest merge's matched rows and their replacements. Both are empty before the first merge."""

    def read_side(side: str) -> DataFrame:
        path = table.notes.get("changes", {}).get(side)
        return table.spark.read.schema(table.schema).parquet(
            *([as_pattern(path)] if path else [])
        )

    return read_side("matched"), read_side("merged")
