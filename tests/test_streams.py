"""Test that streaming results are independent of row order, micro-batch boundaries and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lakedock.plans.arrivals import quarantine_table
from lakedock.plans.registry import Registry
from lakedock.queries import arrivals, files, registry
from lakedock.queries.film import KEYS, MOVIE_TRACKED_COLUMNS
from lakedock.sources import key_ranges
from lakedock.sources.inputs import Inputs
from lakedock.streaming import merges, queue
from lakedock.streaming.files import stage_feed, track_file_states
from tests import brute_force
from tests.helpers import STOP_MESSAGE, add_file, assert_same_rows


@pytest.fixture
def given(spark, small_data_dir):
    return Inputs(spark, small_data_dir)


@pytest.fixture
def in_pieces(spark, small_data_dir, tmp_path, stop_at_commit):
    """Return a runner that streams a dataset through a job in four random micro-batches, injecting two failures."""

    def run_with_restarts(dataset, table, job, repeats=0):
        arrow_table = pq.read_table(f"{small_data_dir}/{dataset}.parquet")
        row_indices = [*range(len(arrow_table)), *range(min(repeats, len(arrow_table)))]
        random.Random(8).shuffle(row_indices)
        for batch_index in range(4):
            add_file(tmp_path, dataset, arrow_table.take(row_indices[batch_index::4]))
        source = Inputs(spark, str(tmp_path), files_per_batch=1)
        for commit_number, fail_after_commit in ((2, True), (1, False)):
            stop_at_commit(f"{table}/versions", commit_number, fail_after_commit)
            with pytest.raises(StreamingQueryException, match=STOP_MESSAGE):
                job(source.stream(dataset))
        return job(source.stream(dataset))

    return run_with_restarts


def test_registration(spark, small_data_dir, warehouse, in_pieces):
    assert in_pieces(
        "queue_messages",
        "file_reg",
        lambda messages_df: queue.drain_queue(warehouse, messages_df, "job"),
    )
    registered_df = Registry(warehouse).read()
    assert_same_rows(
        registered_df.drop("id", "job_id"), brute_force.announced_files(small_data_dir)
    )
    assert sorted(row.id for row in registered_df.collect()) == list(
        range(1, registered_df.count() + 1)
    )
    assert_same_rows(
        quarantine_table(warehouse).read(),
        arrivals.quarantine_messages(spark, small_data_dir),
    )


def test_routing(spark, given, warehouse, in_pieces):
    def run_job(messages_df):
        return queue.route_arrivals(warehouse, messages_df, given.catalog())

    routed_table, discarded_table = in_pieces(
        "queue_messages", "routed_arrivals", run_job, repeats=30
    )
    expected_df = arrivals.stream_route_arrivals(spark, given.folder)
    assert_same_rows(routed_table.read(), expected_df.filter("table_id IS NOT NULL"))
    assert_same_rows(discarded_table.read(), expected_df.filter("table_id IS NULL"))


def test_arrival_volume(spark, given, warehouse, in_pieces):
    volume_table = in_pieces(
        "queue_messages",
        "arrival_volume",
        lambda df: queue.track_volume(warehouse, df),
        repeats=30,
    )
    assert_same_rows(
        volume_table.read(), arrivals.stream_arrival_volume(spark, given.folder)
    )


def test_file_states(spark, given, warehouse, in_pieces):
    states_table = in_pieces(
        "file_state_changes",
        "file_states",
        lambda df: track_file_states(warehouse, df),
        repeats=80,
    )
    assert_same_rows(
        states_table.read(), registry.stream_file_states(spark, given.folder)
    )


def test_feed_staging(spark, given, warehouse, in_pieces):
    def run_job(objects_df):
        return stage_feed(warehouse, objects_df, given.catalog(), "film.movies")

    staged_table = in_pieces("landed_objects", "movies", run_job)
    assert_same_rows(
        staged_table.read(), files.stream_stage_movies(spark, given.folder)
    )


@pytest.mark.parametrize(
    ("name", "tracked"), [("reviews", None), ("movies", MOVIE_TRACKED_COLUMNS)]
)
def test_merging_late_and_duplicate_records_matches_in_order_load(
    given, warehouse, in_pieces, tiny_slices, monkeypatch, name, tracked
):
    def run_job(staged_df):
        if tracked:
            return merges.track_history(
                warehouse, staged_df, f"film.{name}", KEYS[name], tracked
            )
        return merges.upsert_stream(warehouse, staged_df, f"film.{name}", KEYS[name])

    monkeypatch.setattr(key_ranges, "RANGE_BYTES", 6_000)
    warehouse.target(f"film.{name}").adopt(given.read(name))
    table = in_pieces(f"staged_{name}", f"film/{name}", run_job, repeats=1000)
    existing_rows = brute_force.read(given.folder, name)
    staged_rows = brute_force.read(given.folder, f"staged_{name}")
    expected = brute_force.load_lines(existing_rows, staged_rows, KEYS[name], tracked)
    assert_same_rows(table.read().drop(merges.WRITTEN_BY, merges.FROM_STREAM), expected)
    assert_same_rows(given.spark.table(f"film.{name}").select(*expected[0]), expected)
    assert given.spark.sql(f"SHOW PARTITIONS film.{name}").count() > 1
