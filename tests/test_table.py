import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from lakedock.plans.changes import read_latest_merge
from lakedock.plans.merges import read_latest_changes, upsert_rows
from lakedock.sources import key_ranges, storage
from lakedock.sources.objects import Buckets
from lakedock.sources.pointer import ConcurrentWriteError, VersionPointer
from lakedock.sources.table import Table
from lakedock.sources.warehouse import Warehouse
from tests.helpers import STOP_MESSAGE, assert_same_rows, make_df


def rows(spark, start, end, value="old"):
    return spark.range(start, end, numPartitions=1).withColumn("value", F.lit(value))


def test_reads_are_snapshot_isolated(spark, warehouse):
    table = warehouse.target("shop.items")
    table.append(rows(spark, 0, 3))
    snapshot_df = warehouse.target("shop.items").read()
    upsert_rows(table, rows(spark, 2, 4, "new"), ["id"])
    assert dict(snapshot_df.collect()) == {0: "old", 1: "old", 2: "old"}
    assert dict(warehouse.target("shop.items").read().collect()) == {
        0: "old",
        1: "old",
        2: "new",
        3: "new",
    }


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.target("shop.items")
    table.append(rows(spark, 0, 3))
    failing_df = spark.range(8, numPartitions=8).withColumn(
        "value", F.expr("if(id = 7, raise_error('no'), 'new')")
    )
    with pytest.raises((SparkRuntimeException, Py4JJavaError)):
        table.replace(table.whole(), failing_df)
    assert dict(warehouse.target("shop.items").read().collect()) == {
        0: "old",
        1: "old",
        2: "old",
    }


def test_second_concurrent_writer_is_rejected(spark, warehouse):
    first_writer = warehouse.target("shop.items")
    second_writer = warehouse.target("shop.items")
    first_writer.append(rows(spark, 0, 1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(rows(spark, 1, 2))
    assert warehouse.target("shop.items").read().count() == 1


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(key_ranges, "RANGE_BYTES", 8_000)


def test_upserting_adjacent_keys_into_unsorted_data_rewrites_few_files(
    spark, warehouse, small_ranges
):
    table = warehouse.target("shop.items")
    upsert_rows(table, rows(spark, 0, 20_000).repartition(8, F.xxhash64("id")), ["id"])
    files_before = set(table.read().inputFiles())
    upsert_rows(table, rows(spark, 7_000, 7_100, "new"), ["id"])
    assert (
        len(files_before) >= 8
        and len(files_before - set(table.read().inputFiles())) <= 2
    )
    expected = {n: "new" if 7_000 <= n < 7_100 else "old" for n in range(20_000)}
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert_same_rows(spark.table("shop.items").drop(key_ranges.KEY_RANGE), table.read())
    assert (
        len(read_latest_merge(table)[0].inputFiles()) <= 2
        and read_latest_changes(table).count() == 200
    )

    with pytest.raises(ValueError, match="outside the portion"):
        table.replace(table.holding(spark.range(1)), rows(spark, 19_999, 20_000))


@pytest.mark.parametrize("key", ["id", "string(id)", "date_from_unix_date(id)"])
def test_oversized_key_range_is_split_without_data_loss(
    spark, warehouse, small_ranges, key
):
    def make_keyed_df(start, end, value):
        return rows(spark, start, end, value).withColumn(
            "id", F.expr(f"if(id % 5000 = 0, NULL, {key})")
        )

    table = warehouse.target("shop.items")
    upsert_rows(table, make_keyed_df(0, 5_000, "old"), ["id"])
    initial_range_count = spark.sql("SHOW PARTITIONS shop.items").count()
    upsert_rows(table, make_keyed_df(4_000, 16_000, "new"), ["id"])
    table.append(make_keyed_df(16_000, 16_001, "new"))
    assert spark.sql("SHOW PARTITIONS shop.items").count() > initial_range_count > 1
    expected_df = make_keyed_df(0, 4_000, "old").union(
        make_keyed_df(4_000, 16_001, "new")
    )
    assert_same_rows(spark.table("shop.items").drop(key_ranges.KEY_RANGE), expected_df)


def test_change_feed_counts_duplicate_rows(spark, warehouse):
    table = warehouse.target("shop.odd name%")
    table.append(rows(spark, 0, 3))
    table.append(rows(spark, 3, 6).union(rows(spark, 5, 6)))
    upsert_rows(table, rows(spark, 4, 5).union(rows(spark, 5, 7, "new")), ["id"])
    assert sorted(read_latest_changes(table).collect()) == [
        ("added", 1, 6, "new"),
        ("added", 2, 5, "new"),
        ("removed", 2, 5, "old"),
    ]


def test_change_feed_does_not_scan_unchanged_rows(spark, warehouse):
    table = warehouse.target("shop.items")
    table.append(rows(spark, 0, 1_000))
    upsert_rows(table, rows(spark, 999, 1_001, "new"), ["id"])
    changes_df = read_latest_changes(warehouse.target("shop.items"))
    assert (
        spark.read.parquet(*changes_df.inputFiles()).count() == changes_df.count() == 3
    )
    assert VersionPointer(spark, f"{table.path}/versions").state.keys() == {
        "schema",
        "folders",
        "range_key",
        "notes",
    }


def test_table_tolerates_unknown_version_pointer_fields(spark, warehouse):
    table = warehouse.target("shop.items")
    table.append(rows(spark, 0, 2))
    pointer = VersionPointer(spark, f"{table.path}/versions")
    pointer.move({**pointer.state, "before": [], "after": []})
    assert warehouse.target("shop.items").read().count() == 2


def test_table_is_readable_by_name_and_reregistered_in_catalog(spark, warehouse):
    warehouse.target("shop.items").append(rows(spark, 0, 1))
    warehouse.target("shop.items").append(rows(spark, 1, 2).withColumn("a b", F.lit(5)))
    assert sorted(spark.table("shop.items").collect()) == [
        (0, "old", None),
        (1, "old", 5),
    ]
    spark.sql("DROP DATABASE shop CASCADE")
    assert_same_rows(
        warehouse.target("shop.items").read(), spark.newSession().table("shop.items")
    )


@pytest.mark.parametrize("partition_by", [[], ["value"]])
def test_upsert_preserves_shared_table_name_partitioning_and_rows(
    spark, warehouse, stop_at_commit, partition_by
):
    spark.sql("CREATE DATABASE IF NOT EXISTS shop")
    existing_df = make_df(
        spark, "id long, value string", [(0, "gone"), (1, "it's a/b"), (2, None)]
    )
    existing_df.write.saveAsTable("shop.items", partitionBy=partition_by)

    stop_at_commit("/items/versions", stored=True)
    with pytest.raises(RuntimeError, match=STOP_MESSAGE):
        upsert_rows(
            warehouse.target("shop.items"),
            rows(spark, 0, 1, "new"),
            ["id"],
            {"done": 1},
        )
    assert_same_rows(spark.table("shop.items"), existing_df)
    assert warehouse.target("shop.items").notes["done"] == 1

    spark.sql("INSERT INTO shop.items VALUES (3, 'theirs')")
    upsert_rows(warehouse.target("shop.items"), rows(spark, 4, 5, "new"), ["id"])
    assert sorted(spark.table("shop.items").collect()) == list(
        enumerate(["new", "it's a/b", None, "theirs", "new"])
    )
    assert [
        column.name
        for column in spark.catalog.listColumns("shop.items")
        if column.isPartition
    ] == partition_by


def test_upsert_into_shared_table_rewrites_only_affected_partitions(spark, warehouse):
    def make_sales_df(*records):
        rows = [
            (key, value, day and date(2025, 3, day), shop)
            for key, value, day, shop in records
        ]
        return make_df(spark, "id long, value string, day date, shop string", rows)

    def get_files_by_id():
        return dict(
            spark.table("shop.sales").select("id", "_metadata.file_path").collect()
        )

    untouched = [(1, "old", 1, "a"), (2, "old", 1, None), (None, "old", 2, "a")]
    colocated = [(3, "old", 3, "50% a/b"), (4, "old", None, "a")]
    to_update = [(5, "old", 3, "50% a/b"), (6, "old", 4, "a")]
    # An in-place update, an update that empties one partition and creates another, and an insert into an existing one.
    incoming = [(5, "new", 3, "50% a/b"), (6, "new", 5, "a"), (7, "new", None, "a")]
    spark.sql("CREATE DATABASE IF NOT EXISTS shop")
    make_sales_df(*untouched, *colocated, *to_update).write.saveAsTable(
        "shop.sales", partitionBy=["day", "shop"]
    )
    files_before = get_files_by_id()

    upsert_rows(warehouse.target("shop.sales"), make_sales_df(*incoming), ["id"])
    assert_same_rows(
        spark.table("shop.sales"), make_sales_df(*untouched, *colocated, *incoming)
    )
    assert {key for key, _ in files_before.items() & get_files_by_id().items()} == {
        1,
        2,
        None,
    }
    expected_changes = [
        ("removed", 1, *row) for row in make_sales_df(*to_update).collect()
    ]
    expected_changes += [
        ("added", 1, *row) for row in make_sales_df(*incoming).collect()
    ]
    assert sorted(
        read_latest_changes(warehouse.target("shop.sales")).collect()
    ) == sorted(expected_changes)

    files_before, appended = get_files_by_id(), [(8, "new", 1, "a"), (9, "new", 4, "a")]
    warehouse.target("shop.sales").append(make_sales_df(*appended))
    upsert_rows(warehouse.target("shop.sales"), make_sales_df(), ["id"])
    assert_same_rows(
        spark.table("shop.sales"),
        make_sales_df(*untouched, *colocated, *incoming, *appended),
    )
    assert {key for key, _ in files_before.items() - get_files_by_id().items()} == {1}

    table = warehouse.target("shop.sales")
    table.replace(table.whole(), make_sales_df(*appended))
    assert_same_rows(spark.table("shop.sales"), make_sales_df(*appended))


def test_shared_table_location_may_contain_percent_sign(spark, warehouse, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS shop")
    rows(spark, 0, 2).write.saveAsTable("shop.items", path=str(tmp_path / "a%2Fb c"))
    upsert_rows(warehouse.target("shop.items"), rows(spark, 2, 3, "new"), ["id"])
    assert read_latest_changes(warehouse.target("shop.items")).collect() == [
        ("added", 1, 2, "new")
    ]


def test_temporary_or_second_warehouse_does_not_replace_permanent_catalog_table(
    spark, warehouse, tmp_path
):
    Warehouse.fresh(spark).target("shop.items").append(rows(spark, 0, 5))
    warehouse.target("shop.items").append(rows(spark, 0, 1))
    rows(spark, 0, 1).write.saveAsTable("shop.theirs")
    second_warehouse = Warehouse(spark, str(tmp_path / "second"))
    temp_warehouse = Warehouse.fresh(spark)
    for other, name in (
        (second_warehouse, "shop.items"),
        (temp_warehouse, "shop.items"),
        (temp_warehouse, "shop.theirs"),
    ):
        other.target(name).append(rows(spark, 0, 3))
        assert (other.target(name).read().count(), spark.table(name).count()) == (3, 1)


def test_small_files_are_compacted(spark, warehouse):
    table = warehouse.target("shop.items")
    for start in range(25):
        upsert_rows(table, rows(spark, start, start + 1), ["id"])
        assert Table(spark, table.path).version == start + 1
    assert table.read().count() == 25
    assert len(table.read().inputFiles()) < 15


def test_schema_evolution_allows_new_columns_but_rejects_drops_and_type_changes(
    spark, warehouse
):
    table = warehouse.target("shop.items")
    table.append(rows(spark, 0, 1))
    for incompatible_df in (
        rows(spark, 1, 2).drop("value"),
        rows(spark, 1, 2, value=5),
    ):
        with pytest.raises(ValueError, match="value:string"):
            table.append(incompatible_df)
    table.append(rows(spark, 1, 2).withColumn("extra", F.lit(5)))
    assert sorted(table.read().collect()) == [(0, "old", None), (1, "old", 5)]


def test_special_characters_in_table_name_do_not_allow_path_traversal(
    spark, warehouse, tmp_path
):
    name = "../ a[1]*.é%/../../b"
    warehouse.target(name).append(rows(spark, 0, 2))
    upsert_rows(warehouse.target(name), rows(spark, 1, 3, "new"), ["id"])
    assert warehouse.target(name).read().count() == 3
    assert len(list(tmp_path.glob("warehouse/tables/*/*/versions"))) == 1


def test_adopted_files_are_not_copied_or_modified(spark, warehouse, tmp_path):
    original_df = storage.store(spark, rows(spark, 0, 2), str(tmp_path / "old table"))
    table = warehouse.target("shop.items").adopt(original_df)
    assert table.read().inputFiles() == original_df.inputFiles()
    upsert_rows(table, rows(spark, 0, 1, "new"), ["id"])
    assert dict(original_df.collect()) == {0: "old", 1: "old"}
    assert dict(table.adopt(original_df).read().collect()) == {0: "new", 1: "old"}


def test_adopting_partitioned_directory_preserves_partition_values(
    spark, warehouse, tmp_path
):
    original_df = storage.store(
        spark, rows(spark, 0, 2), str(tmp_path / "old"), partition_by=["value"]
    )
    assert_same_rows(
        warehouse.target("shop.items").adopt(original_df).read(), original_df
    )


def test_archive_avoids_one_file_per_task_per_partition(spark, warehouse, tmp_path):
    (tmp_path / "file").write_bytes(b"")
    files_df = spark.range(400, numPartitions=8).selectExpr(
        "id",
        "'b' AS bucket",
        "'file' AS key_path",
        "'feed' || id % 10 AS name",
        "'202503' AS subfolder",
    )
    assert warehouse.archive(files_df, Buckets({"b": str(tmp_path)})).count() == 400
    assert (
        len(
            list(tmp_path.glob("warehouse/archive/*/name=*/subfolder=202503/*.parquet"))
        )
        < 10 + 8
    )


def test_large_payloads_are_flushed_in_multiple_row_groups(spark, tmp_path):
    payloads = [(random.Random(seed).randbytes(17 << 20),) for seed in range(6)]
    storage.store(
        spark,
        make_df(spark, "content binary", payloads).coalesce(1),
        str(tmp_path / "files"),
    )
    (file,) = tmp_path.glob("files/*.parquet")
    assert pq.ParquetFile(file).num_row_groups >= 3


def test_scratch_table_is_deleted_on_context_exit(spark):
    with storage.scratch_table(spark, rows(spark, 0, 2)) as scratch_df:
        (file,) = scratch_df.inputFiles()
        assert storage.exists(spark, file)
    assert not storage.exists(spark, file)
