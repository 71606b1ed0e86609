"""Test that every query succeeds when all input tables except the catalogs are empty."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakedock import queries

# Queries that return one row per catalog entry, column or table, regardless of the input data.
NON_EMPTY_RESULT_QUERIES = {
    "approx_distinct_values",
    "column_profile",
    "feed_freshness",
    "ingest_continuously",
    "ingest_into_named_tables",
    "ingest_queue_to_tables",
    "pattern_coverage",
    "schema_from_attributes",
    "start_gate",
    "table_load_specs",
    "target_key_audit",
    "validate_catalog",
}


@pytest.fixture(scope="module")
def empty_dir(small_data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for dataset in Path(small_data_dir).glob("*.parquet"):
        table = pq.read_table(dataset)
        pq.write_table(
            table if "_catalog" in dataset.stem else table[:0],
            output_dir / dataset.name,
        )
    return str(output_dir)


@pytest.mark.parametrize("name", sorted(queries.get_queries_by_name()))
def test_query_on_empty_tables(spark, empty_dir, name):
    assert bool(queries.get_queries_by_name()[name](spark, empty_dir).collect()) == (
        name in NON_EMPTY_RESULT_QUERIES
    )
