"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from lakedock.operators import sketches
from lakedock.queries import tables
from tests.brute_force import EXISTING_TABLES, Store, read


def test_file_size_quantiles(spark, data_dir):
    store = Store(data_dir)
    sizes_by_table = defaultdict(list)
    for file in read(data_dir, "file_reg"):
        if (entity := store.route(file["file"])) and file["file_size"] is not None:
            sizes_by_table[entity["table_id"]].append(file["file_size"])
    estimates = tables.approx_file_size_quantiles(spark, data_dir).collect()
    assert {row.table_id for row in estimates} == set(sizes_by_table)
    for row in estimates:
        sorted_sizes = sorted(sizes_by_table[row.table_id])
        assert (row.files, row.max_bytes) == (len(sorted_sizes), sorted_sizes[-1])
        for quantile, size in (
            (0.5, row.p50_bytes),
            (0.9, row.p90_bytes),
            (0.99, row.p99_bytes),
        ):
            ranks = range(
                bisect_left(sorted_sizes, size) + 1,
                bisect_right(sorted_sizes, size) + 1,
            )
            assert (
                min(abs(rank - quantile * row.files) for rank in ranks)
                <= 0.005 * row.files + 1
            )


def test_distinct_values(spark, data_dir):
    estimates = tables.approx_distinct_values(spark, data_dir).collect()
    assert len(estimates) == sum(
        len(read(data_dir, name)[0]) for name in EXISTING_TABLES
    )
    for table, column, non_null_count, estimate in estimates:
        values = [
            row[column] for row in read(data_dir, table) if row[column] is not None
        ]
        assert non_null_count == len(values) >= estimate
        assert abs(estimate - len(set(values))) <= max(2, 0.05 * len(set(values)))


def test_hot_keys(spark, data_dir):
    estimates = tables.approx_hot_keys(spark, data_dir).collect()
    for table in [*EXISTING_TABLES, "staged_movies", "staged_reviews"]:
        exact_counts = Counter(
            row["movie_id"]
            for row in read(data_dir, table)
            if row["movie_id"] is not None
        )
        estimates_by_key = {
            row.movie_id: row for row in estimates if row.table_nm == table
        }
        assert {
            key
            for key, count in exact_counts.items()
            if count >= 0.01 * exact_counts.total()
        } <= set(estimates_by_key)
        for key, row in estimates_by_key.items():
            assert row.table_rows == exact_counts.total()
            assert (
                exact_counts[key]
                >= 0.005 * exact_counts.total()
                >= abs(row.estimated_rows - exact_counts[key])
            )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 IN (1, 2, 4) THEN -2 WHEN id % 300 = 5 THEN -3 ELSE id END"
    df = spark.range(900_000).selectExpr(
        f"{key_expr} AS key", "'' AS blank", "string(NULL) AS nothing"
    )
    assert {row.key for row in sketches.find_frequent_values(df, "key").collect()} == {
        -1,
        -2,
    }
    estimates = {
        row.col_nm: row.distinct_estimate
        for row in sketches.distinct_values(df).collect()
    }
    assert abs(estimates.pop("key") / 588_003 - 1) < 0.05
    assert estimates == {"blank": 1, "nothing": 0}
