import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakedock import skew
from lakedock.skew import (
    KeyedOrder,
    broadcast_if_small,
    join_large_rows,
    skew_join,
    with_sequential_ids,
)
from tests.helpers import assert_same_rows, day, make_df, explain_plan


@pytest.fixture
def rows(spark):
    rng = random.Random(6)
    keys = ["hot", "hot", "hot", None, None, 'é"', *map(str, range(5))]
    timestamps = [None, day(0), day(0, 0.000001), day(1)]
    records = [
        (rng.choice(keys), rng.choice(timestamps), n, rng.choice([None, n]))
        for n in range(400)
    ]
    return make_df(
        spark, "`the.key` string, at timestamp_ntz, n int, value bigint", records
    )


def test_sliced_windows_match_native_windows(rows, tiny_slices):
    order = KeyedOrder(rows, ["the.key"], ["at", "n"])
    assert order.cut_count > 20
    value = F.col("value")
    actual_df = order.running_totals(order.numbered(rows, "place"), {"total": value})
    actual_df = order.previous(actual_df, "before", value)

    window = Window.partitionBy("`the.key`").orderBy("at", "n")
    expected_columns = {
        "place": F.row_number().over(window),
        "total": F.zeroifnull(F.sum(value).over(window)),
        "before": F.last(value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    assert_same_rows(actual_df, rows.withColumns(expected_columns))


@pytest.mark.parametrize("run_length", [1, 9, 150])
def test_detects_runs_across_slice_boundaries(rows, tiny_slices, run_length):
    rows = rows.withColumn("phase", F.expr(f"nullif(n div {run_length} % 3, 0)"))
    window = Window.partitionBy("`the.key`").orderBy("n")
    phase = F.struct("phase")
    expected_df = (
        rows.withColumns({"changed": ~phase.eqNullSafe(F.lag(phase).over(window))})
        .filter("changed")
        .withColumns(
            {
                "_is_first": F.row_number().over(window) == 1,
                "_next_start": F.lead("n").over(window),
            }
        )
    )
    assert_same_rows(
        KeyedOrder(rows, ["the.key"], ["n"]).runs(rows, ["phase"], "n"),
        expected_df.drop("changed"),
    )


@pytest.mark.parametrize("count", [0, 700])
def test_sequential_ids_are_contiguous_across_partitions(spark, count):
    df, last_id = with_sequential_ids(
        spark.range(1000, numPartitions=7).filter(F.col("id") < count),
        "serial",
        after=41,
    )
    assert sorted(row.serial for row in df.collect()) == list(range(42, 42 + count))
    assert last_id == 41 + count


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    numbered_df = (
        KeyedOrder(skewed_df, ["key"], ["id"])
        .numbered(skewed_df, "place")
        .withColumn("task", F.spark_partition_id())
    )
    hot_key_counts = (
        numbered_df.filter("key = -1 AND place = id / 3 + 1")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(count for _, count in hot_key_counts) == 300_000
    assert max(count for _, count in hot_key_counts) < 900_000 / 8


def test_slice_boundary_count_is_capped(spark, tiny_slices):
    order = KeyedOrder(
        spark.range(200_000).withColumn("key", F.lit(1)), ["key"], ["id"]
    )
    assert order.cut_count == 8 * skew.SLICES_PER_PARTITION


def test_skew_join_splits_hot_key_when_right_side_is_aggregated(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    counts_df = spark.range(90_000).groupBy(F.expr("id div 2 AS key")).count()
    baseline_df = skewed_df.join(counts_df, "key", "left")
    skew_join_df = skew_join(skewed_df, counts_df, ["key"], "left")
    assert sorted(baseline_df.collect()) == sorted(skew_join_df.collect())
    assert "skew=true" in explain_plan(skew_join_df)
    assert "skew=true" not in explain_plan(baseline_df)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_join_large_rows_distributes_hot_key_across_partitions(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    skewed_df = spark.range(90_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    payload_df = spark.range(1000).selectExpr(
        "id AS key", "concat('bytes of ', id) AS content"
    )
    joined_df = join_large_rows(skewed_df, payload_df, ["key"])
    assert_same_rows(joined_df, skewed_df.join(payload_df, "key"))
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 30_000 / 3


def test_skew_join_matches_int_and_bigint_keys_but_not_nulls(spark):
    left_df = make_df(spark, "key int", [(1,), (None,)])
    right_df = make_df(spark, "key bigint", [(1,), (None,), (2**40,)])
    assert skew_join(left_df, right_df, ["key"]).collect() == [(1,)]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1 << 20, True), (100, False)])
def test_broadcasts_only_below_size_limit(
    spark, configure, monkeypatch, limit, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    joined_df = spark.range(1000).join(broadcast_if_small(spark.range(100)), "id")
    assert joined_df.count() == 100
    assert ("BroadcastHashJoin" in explain_plan(joined_df)) == is_broadcast
