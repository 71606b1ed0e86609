"""Check that each query with reference SQL matches the result of running that SQL in DuckDB."""

from importlib.resources import files
from pathlib import Path

import duckdb
import pytest

from lakedock import queries
from lakedock.queries.sql import build_sql
from tests.helpers import assert_same_rows

SQL_QUERY_NAMES = sorted(
    path.name[:-4]
    for path in files("lakedock.queries.sql").iterdir()
    if path.name.endswith(".sql")
)
ORDERED_WITHIN_KEYS = [
    "drain_backlog_batches",
    "feed_freshness",
    "illegal_state_changes",
    "plan_loads",
    "resent_objects",
    "reviews_with_movie_version",
    "scd1_change_feed",
    "scd2_history_audit",
]


def assert_query_matches_sql(spark, data_dir, name):
    with duckdb.connect() as conn:
        for dataset in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(dataset)).create_view(dataset.stem)
        expected = conn.sql(build_sql(name)).to_arrow_table()
    actual = queries.get_queries_by_name()[name](spark, data_dir)
    assert actual.columns == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual, expected.to_pylist())


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_query_matches_sql(spark, data_dir, name)


@pytest.mark.parametrize("name", ORDERED_WITHIN_KEYS)
def test_key_slicing_does_not_affect_results(spark, data_dir, tiny_slices, name):
    assert_query_matches_sql(spark, data_dir, name)
