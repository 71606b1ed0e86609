"""Compare the file-parsing queries with a brute-force reference implementation."""

from hashlib import sha256
from itertools import zip_longest

import pytest

from lakedock.queries import files
from lakedock.sources import blobs
from tests import brute_force
from tests.brute_force import data_records
from tests.helpers import assert_same_rows, collect_dicts


@pytest.fixture(scope="module")
def store(data_dir):
    return brute_force.Store(data_dir)


def get_object_location(obj):
    return {"bucket": obj["bucket"], "key_path": obj["key_path"]}


def get_size_and_checksum(content):
    return {"size_bytes": len(content), "sha256": sha256(content).hexdigest()}


def find_objects_by_suffix(store, suffix):
    return [
        obj
        for obj in store.objects.values()
        if obj["key_path"].lower().endswith(suffix)
    ]


def iter_typed_rows(store, table):
    for obj, entity, csvs in store.readable():
        if brute_force.table_name(entity) == table:
            for row_no, fields in enumerate(data_records(entity, csvs), 1):
                yield obj, {
                    **get_object_location(obj),
                    "row_no": row_no,
                    **store.typed(entity, fields),
                }


def test_csv_records(spark, data_dir, store):
    expected = [
        {
            **get_object_location(obj),
            "record_no": record_no,
            "table_id": entity["table_id"],
            "is_header": bool(entity["header_row"]) and record_no == 1,
            "fields": fields,
        }
        for obj, entity, csvs in store.readable()
        if entity["preproc"] == "na"
        for record_no, fields in enumerate(csvs[0], 1)
    ]
    assert_same_rows(files.csv_records(spark, data_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "preview_files",
        "reject_bad_rows",
        "unzip_members",
        "unzip_nested_archives",
        "workbook_to_csv",
    ],
)
def test_chunk_size_does_not_affect_results(spark, small_data_dir, monkeypatch, name):
    query = getattr(files, name)
    expected = collect_dicts(query(spark, small_data_dir))
    monkeypatch.setattr(blobs, "PIECE_BYTES", 60)
    assert_same_rows(query(spark, small_data_dir), expected)


def test_csv_scan_reviews(spark, data_dir, store):
    assert_same_rows(
        files.csv_scan_reviews(spark, data_dir),
        [row for _, row in iter_typed_rows(store, "film.reviews")],
    )


def test_stream_stage_movies(spark, data_dir, store):
    expected = [
        {**row, **brute_force.audit_columns(obj["last_modified"])}
        for obj, row in iter_typed_rows(store, "film.movies")
    ]
    assert_same_rows(files.stream_stage_movies(spark, data_dir), expected)


def test_preview_files(spark, data_dir, store):
    expected = [
        {
            **get_object_location(obj),
            "row_no": row_no,
            "table_id": entity["table_id"],
            "fields": fields,
        }
        for obj, entity, csvs in store.readable()
        for row_no, fields in enumerate(data_records(entity, csvs)[:5], 1)
    ]
    assert_same_rows(files.preview_files(spark, data_dir), expected)


def test_header_drift(spark, data_dir, store):
    drifted = []
    for obj, entity, csvs in store.readable():
        expected = [
            column["col_nm"].lower().strip(" ")
            for column in store.columns[entity["table_id"]]
        ]
        header = next((records[0] for records in csvs if records), [])
        actual = [(name or "").lower().strip(" ") for name in header]
        if entity["header_row"] and expected and actual and expected != actual:
            position_matches = [
                left == right for left, right in zip_longest(expected, actual)
            ]
            drifted.append(
                {
                    **get_object_location(obj),
                    "table_id": entity["table_id"],
                    "missing_cols": [name for name in expected if name not in actual],
                    "unexpected_cols": [
                        name for name in actual if name not in expected
                    ],
                    "first_difference": position_matches.index(False) + 1,
                }
            )
    assert_same_rows(files.header_drift(spark, data_dir), drifted)


def test_reject_bad_rows(spark, data_dir, store):
    expected = []
    for obj, entity, csvs in store.readable():
        columns = store.columns[entity["table_id"]]
        required = [
            column["col_nm"]
            for column in columns
            if column["primary_key_ind"] or column["nullable"] is False
        ]
        for row_no, fields in enumerate(
            data_records(entity, csvs) if columns else [], 1
        ):
            row, surplus = store.typed(entity, fields), len(fields) - len(columns)
            populated_cols = [
                name for name, field in zip(row, fields) if field is not None
            ]
            errors = {
                "field_surplus": (
                    max(surplus, 0) if entity["preproc"] == "exceltocsv" else surplus
                ),
                "unparsable_cols": [
                    name for name in populated_cols if row[name] is None
                ],
                "null_cols": [name for name in required if row[name] is None],
            }
            if any(errors.values()):
                expected.append(
                    {
                        **get_object_location(obj),
                        "row_no": row_no,
                        "table_id": entity["table_id"],
                        **errors,
                    }
                )
    assert_same_rows(files.reject_bad_rows(spark, data_dir), expected)


def test_column_profile(spark, data_dir, store):
    records_by_table = {table_id: [] for table_id in store.columns}
    for _, entity, csvs in store.readable():
        records_by_table.get(entity["table_id"], []).extend(data_records(entity, csvs))
    expected = []
    for table_id, rows in records_by_table.items():
        for index, column in enumerate(store.columns[table_id]):
            values = [
                fields[index]
                for fields in rows
                if index < len(fields) and fields[index] is not None
            ]
            expected.append(
                {
                    **{
                        name: column[name]
                        for name in ("table_id", "ordinal_pos", "col_nm")
                    },
                    "rows_read": len(rows),
                    "empty_values": len(rows) - len(values),
                    "unparsable_values": sum(
                        brute_force.parse_value(value, column["data_type"]) is None
                        for value in values
                    ),
                    "max_length": max(map(len, values), default=None),
                }
            )
    assert_same_rows(files.column_profile(spark, data_dir), expected)


def test_unzip_members(spark, data_dir, store):
    damaged_row = {
        "member_no": 0,
        "member_name": None,
        "size_bytes": None,
        "sha256": None,
        "status": "damaged",
    }
    expected = []
    for obj in find_objects_by_suffix(store, ".zip"):
        members = brute_force.zip_members(obj["content"])
        if members is None:
            expected.append({**get_object_location(obj), **damaged_row})
        for member_no, (name, content) in enumerate(members or [], 1):
            expected.append(
                {
                    **get_object_location(obj),
                    "member_no": member_no,
                    "member_name": name,
                    **get_size_and_checksum(content),
                    "status": "ok",
                }
            )
    assert_same_rows(files.unzip_members(spark, data_dir), expected)


def test_unzip_nested_archives(spark, data_dir, store):
    def iter_leaf_members(members, parent_path):
        for name, content in members:
            path = [*parent_path, name]
            nested = brute_force.zip_members(content)
            status = (
                "ok"
                if not name.lower().endswith(".zip")
                else "damaged" if nested is None else "too_deep"
            )
            if status == "too_deep" and len(path) < 8:
                yield from iter_leaf_members(nested, path)
            else:
                yield {
                    "member_path": path,
                    "depth": len(path),
                    **get_size_and_checksum(content),
                    "status": status,
                }

    expected = [
        {**get_object_location(obj), **member}
        for obj in find_objects_by_suffix(store, ".zip")
        for member in iter_leaf_members(
            brute_force.zip_members(obj["content"]) or [], []
        )
    ]
    assert_same_rows(files.unzip_nested_archives(spark, data_dir), expected)


def test_workbook_to_csv(spark, data_dir, store):
    expected = []
    for obj in find_objects_by_suffix(store, ".xlsx"):
        rows = brute_force.sheet_rows(obj["content"])
        if rows is None:
            expected.append(
                {
                    **get_object_location(obj),
                    "row_no": 0,
                    "cells": None,
                    "status": "damaged",
                }
            )
        for row_no, cells in enumerate(rows or [], 1):
            expected.append(
                {
                    **get_object_location(obj),
                    "row_no": row_no,
                    "cells": cells,
                    "status": "ok",
                }
            )
    assert_same_rows(files.workbook_to_csv(spark, data_dir), expected)


def test_preprocess_files(spark, data_dir, store):
    entity_cols = ["table_id", "database_nm", "table_nm", "scd_type"]
    expected = []
    for file in brute_force.files_in_load_order(data_dir, "Registered"):
        if not (entity := store.route(file["key_path"])):
            continue
        row = {
            "id": file["id"],
            "bucket": file["bucket"],
            **dict.fromkeys(entity_cols),
            "staged_files": 0,
        }
        obj = store.objects.get((file["bucket"], file["key_path"]))
        if entity["preproc"] not in ("na", "unzip", "exceltocsv"):
            expected.append({**row, "state": "Running"})
        elif (csvs := obj and store.csvs(entity, obj["content"])) is None:
            expected.append({**row, "state": "Failed"})
        else:
            row.update((name, entity[name]) for name in entity_cols)
            expected.append({**row, "state": "Ready", "staged_files": len(csvs)})
    actual = collect_dicts(files.preprocess_files(spark, data_dir))
    assert all(
        (row.pop("staged_key") is not None) == (row["state"] == "Ready")
        for row in actual
    )
    assert_same_rows(actual, expected)
