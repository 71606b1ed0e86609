import random

import pytest

from lakedock.operators import history
from lakedock.queries import tables
from tests.brute_force import read
from tests.helpers import assert_same_rows, day, collect_dicts, make_df

HISTORY_SCHEMA = "k int, title string, effective_date timestamp_ntz, end_date timestamp_ntz, is_current boolean"


@pytest.mark.parametrize("seed", [1, 2])
def test_point_in_time_join_matches_brute_force(spark, tiny_slices, seed):
    rng = random.Random(seed)

    def random_key():
        return rng.choice([0, 0, 0, None, rng.randrange(30), rng.randrange(30)])

    def version_sort_key(start, title):
        return day(0) - start, title is None, title or ""

    versions = []
    for _ in range(300):
        start = rng.randrange(200)
        end = (
            None
            if rng.random() < 0.03
            else day(start + rng.choice([-1, 0, 1, 1, 2, 5, 40]))
        )
        versions.append(
            (random_key(), rng.choice(["a", "B", "é", None]), day(start), end, False)
        )
    facts = [
        (random_key(), rng.choice([None, *[day(rng.randrange(-5, 500) / 2)] * 20]))
        for _ in range(1500)
    ]

    expected = []
    for k, ts in facts:
        candidates = [
            version for version in versions if ts and k is not None and version[0] == k
        ]
        valid = [
            (start, title)
            for _, title, start, end, _ in candidates
            if start <= ts and (end is None or end > ts)
        ]
        start, title = min(
            valid, key=lambda version: version_sort_key(*version), default=(None, None)
        )
        expected.append({"k": k, "at": ts, "effective_date": start, "title": title})
    actual = history.point_in_time_join(
        make_df(spark, "k int, at timestamp_ntz", facts),
        make_df(spark, HISTORY_SCHEMA, versions),
        ["k"],
        "at",
        ["title"],
    )
    assert_same_rows(actual, expected)


def test_as_of_is_start_inclusive_and_end_exclusive(spark):
    versions = [(1, "ended", day(0), day(1), True), (1, "begun", day(1), None, False)]
    versions += [(None, "keyless", day(0), None, True)] * 2
    valid_df = history.as_of(make_df(spark, HISTORY_SCHEMA, versions), ["k"], day(1))
    assert sorted(valid_df.select("title", "valid_versions").collect()) == [
        ("begun", 1),
        ("keyless", 1),
        ("keyless", 1),
    ]


def test_audit_history_reports_each_violation_type(spark):
    intervals = {
        1: [(0, 1, False), (1, None, True)],
        2: [(0, 1, False), (2, None, True)],
        3: [(0, None, True), (0, None, True)],
        4: [(2, 1, True)],
        5: [(0, 1, False)] * 3 + [(2, 1, False)] * 2,
    }
    versions = [
        (k, "", day(start), end and day(end), is_current)
        for k in intervals
        for start, end, is_current in intervals[k]
    ]
    assert sorted(
        history.audit_history(make_df(spark, HISTORY_SCHEMA, versions), ["k"]).collect()
    ) == [
        (1, 2, 1, 0, 0, 0, 0, True),
        (2, 2, 1, 1, 0, 0, 0, False),
        (3, 2, 2, 0, 1, 0, 0, False),
        (4, 1, 1, 0, 0, 1, 1, False),
        (5, 5, 0, 2, 2, 2, 0, False),
    ]


def test_repair_history_fixes_gaps_and_overlaps_without_reopening_closed_keys(
    spark, tiny_slices
):
    def make_history_df(*versions):
        rows = [
            (k, title, day(start), end and day(end), is_current)
            for k, title, start, end, is_current in versions
        ]
        return make_df(spark, HISTORY_SCHEMA, rows)

    null_key_rows = [(None, "keyless", 3, 1, True)] * 2
    invalid_df = make_history_df(
        *[(1, "gap", 0, 1, False)] * 2,
        (1, "never closed", 2, None, True),
        (1, "current with an end", 3, 9, True),
        (2, "current", 1, None, True),
        (2, "begun together", 1, 5, False),
        (3, "backward", 2, 1, False),
        *null_key_rows,
    )
    expected_df = make_history_df(
        (1, "gap", 0, 2, False),
        (1, "never closed", 2, 3, False),
        (1, "current with an end", 3, None, True),
        (2, "current", 1, None, True),
        (2, "begun together", 1, 1, False),
        (3, "backward", 2, 2, False),
        *null_key_rows,
    )
    assert_same_rows(history.repair_history(invalid_df, ["k"]), expected_df)


def test_repaired_history_preserves_all_versions_and_passes_audit(
    spark, data_dir, tiny_slices
):
    def get_distinct_versions(rows):
        return {repr({**row, "end_date": None, "is_current": None}) for row in rows}

    repaired_df = tables.scd2_mend_history(spark, data_dir)
    assert get_distinct_versions(collect_dicts(repaired_df)) == get_distinct_versions(
        read(data_dir, "movies")
    )
    audit_df = history.audit_history(repaired_df, ["movie_id"])
    assert audit_df.filter(
        "current_rows > 1 OR gaps + overlap_count + backward_rows + flag_errors > 0"
    ).isEmpty()
