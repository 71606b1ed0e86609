"""Test how staging work is distributed across tasks, using synthetic files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakedock.plans.preparation import stage_csvs
from tests.helpers import make_catalog, day, entity_row, make_df, make_zip

ARCHIVE_SCHEMA = "id bigint, table_id bigint, created timestamp_ntz, content binary, size bigint, location string"


@pytest.mark.parametrize("has_area", [False, True])
def test_zip_files_in_one_partition_are_distributed_across_tasks(
    spark, warehouse, has_area
):
    csvs = {
        file_id: f"id\n{file_id}\n".encode()
        for file_id in range(50 * spark.sparkContext.defaultParallelism)
    }
    zips = {file_id: make_zip({"part.csv": csv}) for file_id, csv in csvs.items()}
    archived_df = make_df(
        spark,
        ARCHIVE_SCHEMA,
        [
            (file_id, 1, day(0), zip_bytes, len(zip_bytes))
            for file_id, zip_bytes in zips.items()
        ],
    )
    entities = make_catalog(spark, [entity_row(1, "orders", preproc="unzip")]).entities
    staged_df = stage_csvs(
        warehouse,
        entities,
        archived_df.coalesce(1),
        warehouse.staging_area() if has_area else None,
    )

    assert sorted(
        (row.id, bytes(row.content)) for row in staged_df.collect()
    ) == sorted(csvs.items())
    assert (
        max(
            pq.read_metadata(part).num_rows
            for part in Path(warehouse.root).rglob("part-*.parquet")
        )
        <= 100
    )
