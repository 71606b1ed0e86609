"""Check Spark query plans for regressions that would still produce correct results on small data."""

import re

import pytest
from pyspark.sql import functions as F

from lakedock import queries, skew
from lakedock.operators import scd1
from lakedock.operators.conflicts import LOAD_NO
from lakedock.operators.deliveries import merge_files
from lakedock.operators.routing import route
from lakedock.operators.unpack import extract_csvs
from lakedock.sources import key_ranges
from lakedock.sources.inputs import Inputs
from lakedock.sources.table import Table
from tests.helpers import explain_plan


@pytest.fixture
def plan(spark, small_data_dir, configure):
    """Return a function that explains a query by name, with auto-broadcast disabled to simulate large inputs."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return lambda name: explain_plan(
        queries.get_queries_by_name()[name](spark, small_data_dir)
    )


def get_shuffled_columns(plan_text):
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


def test_routing_reads_two_columns_without_join_or_shuffle(plan):
    plan_text = plan("route_conflicts")
    assert "ReadSchema: struct<id:bigint,file:string>" in plan_text
    assert "Join" not in plan_text and "Exchange" not in plan_text


def test_backlog_filter_is_pushed_down(plan):
    assert "EqualTo(state,Registered)" in plan("plan_loads")


@pytest.mark.parametrize(
    "name", ["parse_arrival_records", "csv_records", "csv_scan_reviews"]
)
def test_json_and_plain_csv_parsing_avoids_python_udfs(plan, name):
    assert not re.search("Python|Arrow|Pandas", plan(name))


@pytest.mark.parametrize(
    "name", ["column_profile", "reconcile_registry_with_store", "resent_objects"]
)
def test_object_store_reports_do_not_shuffle_file_content(plan, name):
    shuffled_cols = get_shuffled_columns(plan(name))
    assert shuffled_cols and "content" not in shuffled_cols


@pytest.mark.parametrize(
    "name",
    [
        "csv_scan_reviews",
        "csv_records",
        "column_profile",
        "preview_files",
        "header_drift",
    ],
)
def test_content_is_scanned_once_and_only_archives_or_large_files_use_python_udfs(
    plan, name
):
    plan_text = plan(name)
    assert (
        len(re.findall("ReadSchema: .*content:binary", plan_text)) == 1
        and "MapInArrow" not in plan_text
    )
    assert all(
        call.startswith("CASE WHEN")
        for call in re.findall(r"Arguments: \[run\((.*)", plan_text)
    )


@pytest.mark.parametrize(
    ("buckets", "most_shuffles"), [({"raw-landing": "/bucket"}, 0), (None, 1)]
)
def test_fetch_and_extract_shuffle_content_only_for_object_table_join(
    spark, small_data_dir, configure, tmp_path, buckets, most_shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inputs = Inputs(spark, small_data_dir, buckets)
    fetched_df = inputs.store().fetch(
        route(inputs.read("file_reg"), inputs.catalog()), str(tmp_path), ["table_id"]
    )
    plan_text = explain_plan(
        extract_csvs(fetched_df, inputs.catalog().entities, str(tmp_path))
    )
    assert len(re.findall(r"Exchange\nInput .*content#", plan_text)) == most_shuffles


@pytest.mark.parametrize(
    "name", ["drain_backlog_batches", "reviews_with_movie_version", "scd1_change_feed"]
)
def test_ordered_queries_avoid_single_partition_and_cross_joins(
    plan, tiny_slices, name
):
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan(name))


def test_small_upsert_does_not_shuffle_target_values(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    target_df = spark.range(1000).selectExpr("id % 999 AS key", "string(id) AS value")
    source_df = spark.range(10).selectExpr("id % 99 AS key", "'new' AS value")
    assert get_shuffled_columns(
        explain_plan(scd1.upsert(target_df, source_df, ["key"]))
    ) <= {"key"}


def test_full_extract_merge_does_not_shuffle_target_values(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 2_000)
    target_df = spark.range(1003).selectExpr(
        "nullif(id % 1000, 0) AS key", "concat('old', id) AS value"
    )
    extract_df = spark.range(2, 1001).selectExpr(
        "id AS key", "concat('new', id) AS value", f"1 AS {LOAD_NO}"
    )
    update_df = spark.range(3, 4).selectExpr(
        "id AS key", "'later' AS value", f"2 AS {LOAD_NO}"
    )
    merged_df, _ = merge_files(target_df, extract_df.union(update_df), ["key"])

    assert "value" not in get_shuffled_columns(
        explain_plan(scd1.upsert(target_df, extract_df, ["key"]))
    )
    unchanged_rows = [(None, "old0"), (None, "old1000"), (1, "old1"), (1, "old1001")]
    upserted_rows = [
        (3, "later"),
        *((key, f"new{key}") for key in [2, 2, *range(4, 1001)]),
    ]
    assert sorted(map(tuple, merged_df.collect()), key=str) == sorted(
        unchanged_rows + upserted_rows, key=str
    )


@pytest.mark.parametrize(
    ("wanted", "is_shuffled"), [(10, False), (500, True), (995, False)]
)
def test_split_by_keys_avoids_shuffle_if_either_side_has_few_keys(
    spark, configure, monkeypatch, wanted, is_shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 2_000)
    df = spark.range(1005).selectExpr(
        "nullif(id % 1000, 1) AS `a.b`", "nullif(id % 1000, 2) AS c", "id AS value"
    )
    keys = skew.prepare_join_side(df.where(F.col("value") < wanted).drop("value"))
    matched_df, unmatched_df = skew.split_by_keys(df, keys, ["a.b", "c"])

    expected = {
        value
        for value in range(1005)
        if value % 1000 < wanted and value % 1000 not in (1, 2)
    }
    for split_df, values in (matched_df, expected), (
        unmatched_df,
        set(range(1005)) - expected,
    ):
        assert ("value" in get_shuffled_columns(explain_plan(split_df))) == is_shuffled
        assert sorted(row.value for row in split_df.collect()) == sorted(values)


def test_upsert_distributes_skewed_target_key_across_partitions(spark):
    target_df = spark.range(30_501).selectExpr("least(id, 1) AS key", "'old' AS value")
    merged_df = scd1.upsert(
        target_df, spark.range(1, 3).selectExpr("id AS key", "'new' AS value"), ["key"]
    )
    counts_df = merged_df.groupBy("key", "value").count()
    assert sorted(counts_df.collect()) == [
        (0, "old", 1),
        (1, "new", 30_500),
        (2, "new", 1),
    ]
    assert (
        max(
            row_count
            for _, row_count in merged_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 10_000
    )


def test_existing_large_table_is_range_partitioned_in_single_write(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_ranges, "RANGE_BYTES", 10_000)
    spark.range(10_000).write.parquet(source_path := str(tmp_path / "given"))
    table = Table(spark, str(tmp_path / "table")).adopt(spark.read.parquet(source_path))
    affected = table.holding(new_df := spark.range(-1, 0))
    table.replace(affected, affected.rows.union(new_df))

    (output_dir,) = (tmp_path / "table" / "data").iterdir()
    assert len(list(output_dir.glob(f"{key_ranges.KEY_RANGE}=*"))) > 1
    assert sorted(row.id for row in table.read().collect()) == list(range(-1, 10_000))
