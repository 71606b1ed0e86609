"""Test reports against hand-computed results on small synthetic inputs with nulls, ties and duplicates."""

from hashlib import sha256

import pytest

from lakedock import model, queries
from lakedock.queries.film import NOW
from lakedock.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    attribute_rows,
    day,
    entity_row,
    object_row,
    registry_row,
    write_part,
)

DAY_MS = 86_400_000
LINEAGE_SCHEMA = "file_id bigint, line_no int, arrived_at timestamp_ntz"
AUDIT_SCHEMA = (
    "effective_date timestamp_ntz, end_date timestamp_ntz, is_current boolean"
)
REVIEW_SCHEMA = """
    review_id bigint, movie_id bigint, author string, score double, helpful_votes int, review_text string,
    posted_at timestamp_ntz
"""
MOVIE_SCHEMA = """
    movie_id bigint, title string, status string, release_date date, budget bigint, rating double, vote_count int,
    overview string
"""


def version(movie_id, title, effective_day, is_current=True, **extra_fields):
    return {
        "movie_id": movie_id,
        "title": title,
        "effective_date": day(effective_day),
        "is_current": is_current,
        **extra_fields,
    }


def make_staged_movie_row(
    file_id, line_no, arrival_day, movie_id, title, **extra_fields
):
    lineage = {"file_id": file_id, "line_no": line_no, "arrived_at": day(arrival_day)}
    return {**lineage, "movie_id": movie_id, "title": title, **extra_fields}


DATASETS = {
    ("entity_catalog", model.ENTITY_CATALOG_SCHEMA): [
        entity_row(1, "items", delim_cd="", file_encd="Latin1"),
        entity_row(
            2,
            "hidden",
            file_pattern="^items_[[:digit:]]",
            scd_type="2",
            header_row=None,
            delim_cd="|",
        ),
        entity_row(
            3,
            "broken",
            file_pattern="(",
            preproc=None,
            scd_type=None,
            file_encd="utf8 ",
        ),
    ],
    ("attribute_catalog", model.ATTRIBUTE_CATALOG_SCHEMA): [
        (1, "name", " long ", None, None, True, 7),
        (1, "id", "LONG", False, True, None, 3),
        *attribute_rows(2, {"a": "int", "A": "Date"}),
        *attribute_rows(9, {"orphan": "long"}),
    ],
    ("file_reg", model.FILE_REGISTRY_SCHEMA): [
        registry_row(5, "items_1", created=day(1), file_size=2),
        registry_row(4, "items_1", created=day(1), file_size=30),
        registry_row(6, "items_x", created=day(0)),
        registry_row(7, "items_y", created=day(3), file_size=7, state="registered"),
        registry_row(8, "ITEMS_12", created=day(2), file_size=100, owner_acc="a"),
        registry_row(9, "ITEMS_3", created=day(4), state="Failed"),
        registry_row(10, "", created=day(5), state="Ready"),
    ],
    ("landed_objects", model.LANDED_OBJECTS_SCHEMA): [
        object_row("items_1", b"ab", last_modified=day(1)),
        object_row("items_x", b"", last_modified=day(0)),
        object_row("items_y", b"ab", last_modified=day(3)),
        object_row("Z", b"ab", last_modified=day(1)),
        object_row("elsewhere", b"", bucket="other"),
    ],
    ("file_state_changes", model.STATE_CHANGES_SCHEMA): [
        (2, 4, "Ready", "a", day(1)),
        *[(1, 4, "Running", "a", day(1))] * 2,
        (3, 4, "Deleted", "a", day(2)),
        (4, 4, "Running", "b", day(3)),
        (5, 99, "Discarded", "a", day(0)),
        (6, 99, "Deleted", "a", day(1)),
        (7, 7, "Running", None, day(9)),
        (8, 9, "Failed", "b", day(4)),
        (9, 7, "Ready", "b", day(10)),
    ],
    ("reviews", REVIEW_SCHEMA): [
        (1, 1, "a"),
        (1, 1, "b"),
        (2, 3, None),
        (None, 9, "n"),
        (None, None, "n"),
    ],
    ("staged_reviews", f"{LINEAGE_SCHEMA}, {REVIEW_SCHEMA}"): [
        *[(2, 1, day(0), 1, 1, "a")] * 2,
        (1, 1, day(1), 1, 1, "a"),
        (1, 2, day(1), 1, None, "a "),
        (1, 3, day(1), 2, 3, None),
        (1, 4, day(1), None, 9, "n"),
        (1, 5, day(1), 7, 1, "new"),
    ],
    ("movies", f"{MOVIE_SCHEMA}, {AUDIT_SCHEMA}"): [
        *[version(1, "old", -9)] * 2,
        version(1, "New", -8, vote_count=5),
        version(2, None, -7),
        version(3, "gone", -6, is_current=False),
        version(None, "keyless", -5),
    ],
    ("staged_movies", f"{LINEAGE_SCHEMA}, {MOVIE_SCHEMA}"): [
        make_staged_movie_row(9, 1, 0, 1, "early"),
        make_staged_movie_row(1, 1, 1, 1, "tied"),
        make_staged_movie_row(2, 1, 1, 1, "New", overview="lost"),
        make_staged_movie_row(2, 2, 1, 2, None, budget=0),
        make_staged_movie_row(2, 3, 1, 3, "back"),
        make_staged_movie_row(2, 4, 1, 4, "first"),
        *[make_staged_movie_row(2, 5, 1, None, "keyless")] * 2,
        make_staged_movie_row(2, 6, 1, None, "keyless"),
    ],
    ("cast_credits", "movie_id bigint, person_id bigint"): [(9, 1), (9, 1), (1, None)],
    (
        "crew_credits",
        f"movie_id bigint, person_id bigint, job string, {AUDIT_SCHEMA}",
    ): [
        (1, 1, "Editor", day(0), None, True),
        (1, 1, "Editor", day(-1), day(0), False),
        (1, 1, "editor", day(0), None, False),
    ],
}

EXPECTED = {
    "illegal_state_changes": [
        (4, 4, "Deleted", "Running", "b", day(3)),
        (5, 99, None, "Discarded", "a", day(0)),
        (7, 7, "registered", "Running", None, day(9)),
        (8, 9, "Failed", "Failed", "b", day(4)),
    ],
    "run_report": [
        ("a", 2, 1, 1, 0, 0, 0, day(0), day(2)),
        ("b", 3, 0, 0, 1, 1, 1, day(3), day(10)),
    ],
    "reconcile_registry_with_store": [
        ("raw-landing", "land/items_1", 2, 2, 2, "registered_twice"),
        ("raw-landing", "land/items_x", 1, None, 0, "ok"),
        ("raw-landing", "land/items_y", 1, 7, 2, "size_differs"),
        ("raw-landing", "land/ITEMS_12", 1, 100, None, "missing_object"),
        ("raw-landing", "land/ITEMS_3", 1, None, None, "missing_object"),
        ("raw-landing", "land/", 1, None, None, "missing_object"),
        ("raw-landing", "land/Z", 0, None, 2, "unregistered"),
    ],
    "resent_objects": [
        ("raw-landing", "land/items_1", "raw-landing", "land/Z", 2, 1),
        ("raw-landing", "land/items_y", "raw-landing", "land/Z", 2, 2),
    ],
    "drain_backlog_batches": [(1, 4, 6, 8, 3, 1, 1, 132)],
    "plan_loads": [
        (6, 1, "shop.items", 1, 3, 0),
        (4, 1, "shop.items", 2, 3, 30),
        (5, 1, "shop.items", 3, 3, 32),
    ],
    "route_conflicts": [(4, "items_1", [1, 2], 1), (5, "items_1", [1, 2], 1)],
    "pattern_coverage": [
        (1, "items", 4, 4, 39, day(3), "active"),
        (2, "hidden", 2, 0, 0, None, "hidden"),
        (3, "broken", 0, 0, 0, None, "idle"),
    ],
    "unmatched_name_families": [
        ("ITEMS_#", 2, 100, 1, day(2), day(4)),
        ("", 1, 0, 0, day(5), day(5)),
    ],
    "feed_freshness": [
        (1, "items", 3, 3, 31 * DAY_MS, 28 * DAY_MS, 2 * DAY_MS, True),
        (2, "hidden", 0, 0, None, None, None, False),
        (3, "broken", 0, 0, None, None, None, False),
    ],
    "schema_from_attributes": [
        (1, 1, "id", "long", False, True, False),
        (1, 2, "name", "string", True, False, True),
        (2, 1, "a", "string", True, False, False),
        (2, 2, "A", "date", True, False, False),
        (2, 3, "effective_date", "timestamp", False, False, False),
        (2, 4, "end_date", "timestamp", True, False, False),
        (2, 5, "is_current", "boolean", False, False, False),
    ],
    "table_load_specs": [
        (1, "shop.items", "1", True, ",", "ISO-8859-1", ["id"], ["name"], ["name"]),
        (2, "shop.hidden", "2", False, "|", "UTF-8", [], ["a", "A"], []),
        (3, "shop.broken", None, True, ",", None, [], [], []),
    ],
    "validate_catalog": [
        *(
            (2, problem, 0)
            for problem in ("no_key", "no_tracked_column", "repeated_column")
        ),
        *(
            (3, problem, 0)
            for problem in (
                "no_pattern",
                "unknown_preproc",
                "unknown_scd_type",
                "unknown_encoding",
            )
        ),
        (3, "no_columns", 0),
        (9, "no_entity", 0),
    ],
    "scd1_change_feed": [
        (2, 1, 1, "update", ["author"]),
        (1, 1, 1, "unchanged", []),
        (1, 2, 1, "update", ["movie_id", "author"]),
        (1, 3, 2, "unchanged", []),
        (1, 4, None, "insert", []),
        (1, 5, 7, "insert", []),
    ],
    "scd2_changed_rows": [
        *[(1, day(-9), 2, 1, ["title"])] * 2,
        (2, day(-7), 2, 2, ["budget"]),
    ],
    "scd2_ignored_changes": [(1, day(-8), 5, None, None, "lost")],
    "dangling_movie_ids": [
        ("reviews", 3, 1, "expired"),
        ("reviews", 9, 1, "unknown"),
        ("cast_credits", 9, 2, "unknown"),
    ],
    "target_key_audit": [
        ("reviews", 5, 2, 2, 1, 0),
        ("cast_credits", 3, 1, 1, 1, 0),
        ("movies", 6, 1, 3, 1, 1),
        ("crew_credits", 3, 0, 2, 0, 1),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("by-hand")
    for (name, schema), rows in DATASETS.items():
        write_part(input_dir, name, schema, rows)
    return lambda name: queries.get_queries_by_name()[name](spark, str(input_dir))


@pytest.fixture
def written(warehouse, monkeypatch):
    """Redirect query writes to the test warehouse and return it."""
    monkeypatch.setattr(Warehouse, "fresh", lambda spark: warehouse)
    return warehouse


def assert_rows(actual_df, expected):
    assert_same_rows(
        actual_df, [dict(zip(actual_df.columns, row, strict=True)) for row in expected]
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(run, name):
    assert_rows(run(name), EXPECTED[name])


def test_stale_feed_is_overdue_even_with_empty_registry(spark, tmp_path):
    for (name, schema), rows in DATASETS.items():
        write_part(tmp_path, name, schema, [] if name == "file_reg" else rows)
    freshness_df = queries.get_queries_by_name()["feed_freshness"](
        spark, str(tmp_path)
    ).filter("table_id = 1")
    assert_rows(freshness_df, [(1, "items", 3, 0, None, 28 * DAY_MS, 2 * DAY_MS, True)])


def test_every_registered_file_is_archived_or_reported_missing(run, written):
    content_by_id = {4: b"ab", 5: b"ab", 6: b"", 7: b"ab"}
    archived_df = run("archive_raw_files").select(
        "id", "size_bytes", "sha256", "name", "subfolder"
    )
    assert_rows(
        archived_df,
        [
            (n, len(data), sha256(data).hexdigest(), "items", "202503")
            for n, data in content_by_id.items()
        ],
    )
    missing_df = written.control("missing_objects").read().select("id", "file")
    assert_rows(missing_df, [(8, "ITEMS_12"), (9, "ITEMS_3"), (10, "")])


def test_missing_scd2_versions_are_returned_and_appended(spark, run, written):
    inserted_df = run("scd2_insert_missing")
    expected = [
        (3, "back", "returning"),
        (4, "first", "new"),
        *[(None, "keyless", "null_key")] * 2,
    ]
    assert_rows(inserted_df.select("movie_id", "title", "kind"), expected)
    assert_rows(
        inserted_df.select("effective_date", "end_date", "is_current"),
        [(NOW, None, True)] * 4,
    )
    assert_same_rows(
        spark.table("film.movies"),
        written.target("film.movies").as_adopted().union(inserted_df.drop("kind")),
    )


def test_rejected_records_are_stored_with_their_raw_fields(spark, tmp_path, written):
    for (name, schema), rows in DATASETS.items():
        write_part(tmp_path, name, schema, rows)
    write_part(
        tmp_path,
        "landed_objects",
        model.LANDED_OBJECTS_SCHEMA,
        [object_row("items", b"id,name\n1,a\nx, b ,\n,c\n")],
    )
    queries.get_queries_by_name()["reject_bad_rows"](spark, str(tmp_path))
    rejected_df = (
        written.control("rejected_records")
        .read()
        .select("row_no", "field_surplus", "fields")
    )
    assert_rows(rejected_df, [(2, 1, ["x", " b ", None]), (3, 0, [None, "c"])])
