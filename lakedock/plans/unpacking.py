"""Extract all zips and workbooks in the object store, whether or not they are registered or routed."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedock.model import OBJECT_ID, UNZIP, WORKBOOK
from lakedock.operators.unpack import (
    csv_dialect,
    has_suffix,
    unpack,
    unpack_level,
    with_content,
)
from lakedock.sources import storage
from lakedock.sources.warehouse import Warehouse

MAX_ZIP_DEPTH = 8


def stage_zip_members(warehouse: Warehouse, objects: DataFrame) -> DataFrame:
    """Stage the members of each valid *.zip object. Corrupt zips are listed separately, without content."""
    return _stage_members(
        warehouse, partial(unpack, _filter_by_suffix(objects, ".zip"), UNZIP)
    )


def stage_sheets(warehouse: Warehouse, objects: DataFrame) -> DataFrame:
    """Stage the first sheet of each valid *.xlsx object as CSV chunks. Corrupt workbooks are listed separately."""
    dialect = csv_dialect(F.lit(","), F.lit("UTF-8"), skip_header=F.lit(False))
    with storage.scratch_folder(warehouse.spark) as temp_dir:
        return warehouse.stage(
            with_content(
                unpack(_filter_by_suffix(objects, ".xlsx"), WORKBOOK, temp_dir, dialect)
            ),
            ["status"],
        )


def stage_nested_members(
    warehouse: Warehouse, objects: DataFrame, max_depth: int = MAX_ZIP_DEPTH
) -> DataFrame:
    """Extract nested zips up to ``max_depth`` levels deep and stage their members.

    Each level is written once. The next level reads back only the nested zips and redistributes them across all tasks.
    """
    initial_columns = {
        "location": F.lit(None).cast("string"),
        "member_path": F.array().cast("array<string>"),
    }
    pending_zips = _filter_by_suffix(objects, ".zip").withColumns(initial_columns)
    levels = []
    while True:
        level = _stage_members(
            warehouse, partial(unpack_level, pending_zips, max_depth)
        )
        levels.append(level.filter("status != 'packed'"))
        pending_zips = level.filter("status = 'packed'").drop("status")
        if pending_zips.isEmpty():
            return reduce(DataFrame.unionByName, levels)


def _stage_members(
    warehouse: Warehouse, extract_members: Callable[[str], DataFrame]
) -> DataFrame:
    """Write members to a new staging area. ``extract_members`` takes the output folder for large members."""
    area = warehouse.staging_area()
    return storage.store(
        warehouse.spark,
        extract_members(storage.large_files_folder(area)),
        area,
        ["status"],
    )


def _filter_by_suffix(objects: DataFrame, suffix: str) -> DataFrame:
    return objects.filter(has_suffix(F.col("key_path"), suffix)).select(
        *OBJECT_ID, "content"
    )
