"""Compare the load queries with a reference implementation that loads one file or line at a time."""

import json
from collections import Counter
from copy import deepcopy
from operator import itemgetter

import pytest

from lakedock.plans.ingest import ingest
from lakedock.plans.registry import Registry, Run
from lakedock.queries import arrivals, film, loads, merges
from lakedock.sources.inputs import Inputs
from tests import brute_force
from tests.brute_force import Store, files_in_load_order, read
from tests.helpers import assert_same_rows, to_multiset, collect_dicts


@pytest.fixture(scope="module")
def one_by_one(data_dir):
    return Store(data_dir).ingest(files_in_load_order(data_dir, "Registered"))


def compute_expected_reconciliation(store, outcomes, tables):
    counts = Counter((row["table_id"], row["outcome"] == "loaded") for row in outcomes)
    for entity in store.entities:
        rows = tables.get(brute_force.table_name(entity))
        loaded = counts[entity["table_id"], True]
        failed = counts[entity["table_id"], False]
        is_scd2_table = rows is not None and entity["scd_type"] == "2"
        yield {
            "table_id": entity["table_id"],
            "table_nm": entity["table_nm"],
            "files_routed": loaded + failed,
            "files_loaded": loaded,
            "files_failed": failed,
            "table_rows": None if rows is None else len(rows),
            "current_rows": (
                sum(row["is_current"] for row in rows) if is_scd2_table else None
            ),
        }


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (loads.load_reviews_scd1, "film.reviews"),
        (loads.load_movies_scd2, "film.movies"),
        (loads.load_zipped_cast_scd1, "film.cast_credits"),
        (loads.load_workbook_crew_scd2, "film.crew_credits"),
        (loads.first_load_scd1, "film.box_office"),
        (loads.first_load_scd2, "film.venues"),
        (loads.rebuild_cast_from_archive, "film.cast_credits"),
    ],
)
def test_single_table_load(spark, data_dir, one_by_one, query, table):
    _, tables = one_by_one
    catalog_names = {"venue_name": "venue name", "group_nm": "group"}
    assert_same_rows(
        query(spark, data_dir).withColumnsRenamed(catalog_names), tables[table]
    )


def test_ingest_run(spark, data_dir, one_by_one):
    outcomes, _ = one_by_one
    assert_same_rows(loads.ingest_run(spark, data_dir), outcomes)


def test_failed_file_notices_report_duplicate_key_for_conflicts(
    spark, data_dir, one_by_one
):
    outcomes, _ = one_by_one
    notices = {
        row["id"]: row
        for row in collect_dicts(loads.failed_file_notices(spark, data_dir))
    }
    assert {
        file_id: (row["outcome"], row["state"]) for file_id, row in notices.items()
    } == {
        row["id"]: (row["outcome"], row["final_state"])
        for row in outcomes
        if row["final_state"]
    }
    store = Store(data_dir)
    for notice in (row for row in notices.values() if row["outcome"] == "conflict"):
        key = json.loads(notice["clashing_key"])
        entity = store.route(notice["key_path"])
        csvs = store.csvs(
            entity, store.objects[notice["bucket"], notice["key_path"]]["content"]
        )
        rows = [
            store.typed(entity, fields)
            for fields in brute_force.data_records(entity, csvs)
        ]
        assert [{name: str(row[name]) for name in key} for row in rows].count(key) > 1


def test_load_changes_reviews(spark, data_dir, one_by_one):
    _, tables = one_by_one
    before = to_multiset(read(data_dir, "reviews"))
    after = to_multiset(tables["film.reviews"])
    changes = {"added": [], "removed": []}
    for row in collect_dicts(loads.load_changes_reviews(spark, data_dir)):
        changes[row.pop("row_change")] += [row] * row.pop("copies")
    assert (to_multiset(changes["added"]), to_multiset(changes["removed"])) == (
        after - before,
        before - after,
    )


def test_tables_and_registry_after_ingest_match_sequential_load(
    spark, data_dir, one_by_one, tiny_slices
):
    outcomes, tables = one_by_one
    inputs = Inputs(spark, data_dir)
    warehouse = film.create_seeded_warehouse(inputs, film.KEYS, registry=True)
    ingest(warehouse, inputs.catalog(), inputs.store(), Run())

    for name, rows in tables.items():
        assert_same_rows(warehouse.target(name).read(), rows)
    states = {row["id"]: row["state"] for row in read(data_dir, "file_reg")}
    states.update((row["id"], row["final_state"]) for row in outcomes)
    expected = [
        {"id": file_id, "state": state} for file_id, state in states.items() if state
    ]
    assert_same_rows(Registry(warehouse).read().select("id", "state"), expected)


def test_ingest_into_named_tables(spark, data_dir, one_by_one):
    _, tables = one_by_one
    expected = [
        {
            "target_table": name,
            "position": position,
            "col_nm": column,
            "table_rows": len(rows),
            "null_values": sum(row[column] is None for row in rows),
            "distinct_values": len(
                to_multiset([row[column] for row in rows if row[column] is not None])
            ),
        }
        for name, rows in tables.items()
        for position, column in enumerate(rows[0], 1)
    ]
    assert_same_rows(
        loads.ingest_into_named_tables(spark, data_dir).select(*expected[0]), expected
    )
    assert_same_rows(spark.newSession().table("film.movies"), tables["film.movies"])
    assert sorted(spark.sql("SHOW PARTITIONS film.movies").collect()) == [
        ("is_current=false",),
        ("is_current=true",),
    ]


def compute_expected_reload_outcomes(data_dir, files, tables=None):
    store = Store(data_dir, edition="_v2")
    outcomes, tables = store.ingest(
        [{**file, "created": film.NOW} for file in files], tables
    )
    table_names = {
        entity["table_id"]: brute_force.table_name(entity) for entity in store.entities
    }
    for file, outcome in zip(files, outcomes):
        rows = tables.get(table_names.get(outcome["table_id"]))
        yield {
            **file,
            **outcome,
            "previous_state": file["state"],
            "table_rows": None if rows is None else len(rows),
        }


def test_retry_failed_files(spark, data_dir, one_by_one):
    outcomes, tables = one_by_one
    final_states = {row["id"]: row["final_state"] for row in outcomes}
    files = files_in_load_order(data_dir, "Registered", "Failed", "Ready")
    files = [
        {**file, "state": final_states.get(file["id"], file["state"])} for file in files
    ]
    expected = compute_expected_reload_outcomes(
        data_dir, [file for file in files if file["state"]], deepcopy(tables)
    )
    retried_df = loads.retry_failed_files(spark, data_dir)
    assert_same_rows(
        retried_df,
        [{name: row[name] for name in retried_df.columns} for row in expected],
    )


def test_replay_discarded_files(spark, data_dir):
    store = Store(data_dir)
    get_location = itemgetter("bucket", "key_path")
    pending = (
        file
        for file in files_in_load_order(data_dir, "Registered")
        if get_location(file) in store.objects
    )
    expected = compute_expected_reload_outcomes(
        data_dir, [file for file in pending if not store.route(file["key_path"])]
    )
    replayed_df = loads.replay_discarded_files(spark, data_dir)
    assert_same_rows(
        replayed_df,
        [{name: row[name] for name in replayed_df.columns} for row in expected],
    )


def test_ingest_resume_after_stop(spark, data_dir):
    outcomes, _ = Store(data_dir).ingest(
        files_in_load_order(data_dir, "Registered", "Running", "Ready")
    )
    outcomes_by_id = {row["id"]: row for row in outcomes}
    expected = []
    for file in read(data_dir, "file_reg"):
        result = outcomes_by_id.get(
            file["id"], {"final_state": file["state"], "outcome": None}
        )
        if result["final_state"] not in (None, "Discarded"):
            states = {"previous_state": file["state"], "state": result["final_state"]}
            expected.append(
                {
                    "id": file["id"],
                    "file": file["file"],
                    **states,
                    "outcome": result["outcome"],
                }
            )
    assert_same_rows(loads.ingest_resume_after_stop(spark, data_dir), expected)


def test_ingest_queue_to_tables(spark, data_dir):
    store = Store(data_dir)
    files = sorted(
        brute_force.announced_files(data_dir),
        key=itemgetter("created", "bucket", "key_path"),
    )
    assert_same_rows(
        loads.ingest_queue_to_tables(spark, data_dir),
        list(compute_expected_reconciliation(store, *store.ingest(files))),
    )


def test_ingest_continuously_loads_backlog_abandoned_files_and_new_arrivals(
    spark, data_dir
):
    store = Store(data_dir)
    files = files_in_load_order(data_dir, "Registered", "Running", "Ready")
    files += collect_dicts(arrivals.register_arrivals_once(spark, data_dir))
    files.sort(key=itemgetter("created", "bucket", "key_path"))
    assert_same_rows(
        loads.ingest_continuously(spark, data_dir),
        list(compute_expected_reconciliation(store, *store.ingest(files))),
    )


def test_register_arrivals(spark, data_dir):
    registry = collect_dicts(arrivals.register_arrivals(spark, data_dir))
    existing_ids = {row["id"] for row in read(data_dir, "file_reg")}
    assert len({row["id"] for row in registry}) == len(registry)
    assert_same_rows(
        [row for row in registry if row["id"] in existing_ids],
        read(data_dir, "file_reg"),
    )
    new_rows = [row for row in registry if row["id"] not in existing_ids]
    assert all(row.pop("id") is not None and row.pop("job_id") for row in new_rows)
    assert_same_rows(new_rows, brute_force.announced_files(data_dir))


def test_stream_scd1_reviews(spark, data_dir):
    expected = brute_force.load_lines(
        read(data_dir, "reviews"), read(data_dir, "staged_reviews"), ["review_id"]
    )
    assert_same_rows(merges.stream_scd1_reviews(spark, data_dir), expected)


@pytest.mark.parametrize("query", [merges.scd2_backfill, merges.stream_scd2_movies])
def test_scd2_history_from_staged_rows(spark, data_dir, query):
    movies = read(data_dir, "movies")
    staged = read(data_dir, "staged_movies")
    assert_same_rows(
        query(spark, data_dir),
        brute_force.load_lines(
            movies, staged, ["movie_id"], film.MOVIE_TRACKED_COLUMNS
        ),
    )
