import random

import duckdb
import pytest

from lakedock.functions.times import timestamp_literal
from lakedock.operators import conflicts, scd1, scd2
from lakedock.operators.conflicts import LOAD_NO
from lakedock.operators.deliveries import merge_files
from lakedock.operators.staged import MergeConflictError
from lakedock.plans import merges
from tests.brute_force import Target, audit_columns, load_lines
from tests.helpers import arrow_table, assert_same_rows, day, collect_dicts, make_df

BASE_SCHEMA = "k int, tracked string, other double"
AUDIT_SCHEMA = (
    "effective_date timestamp_ntz, end_date timestamp_ntz, is_current boolean"
)
HISTORY_SCHEMA = f"{BASE_SCHEMA}, {AUDIT_SCHEMA}"
STAGED_SCHEMA = f"file_id bigint, line_no int, arrived_at timestamp_ntz, {BASE_SCHEMA}"

TARGET_ROWS = [
    (1, "a", 1.0),
    (2, "b", 2.0),
    (3, None, 3.0),
    (4, "d", 4.0),
    (4, "e", 4.5),
    (8, "h", 8.0),
    (None, "n", 0.0),
]
HISTORY_ROWS = [(*row, day(0), None, True) for row in TARGET_ROWS] + [
    (7, "g", 7.0, day(0), day(1), False)
]
SOURCE_ROWS = [(1, "a", 9.0), (2, "B", None), (3, "c", 3.0), (4, "e", 0.0)]
SOURCE_ROWS += [(6, "p", 1.0), (6, "q", 2.0), (7, "g", 7.0), (None, "n", 0.0)]


def run_in_duckdb(table, *statements):
    with duckdb.connect() as conn:
        conn.from_arrow(table).create("t")
        conn.from_arrow(arrow_table(BASE_SCHEMA, SOURCE_ROWS)).create("s")
        for statement in statements:
            conn.execute(statement)
        return conn.table("t").to_arrow_table().to_pylist()


def make_random_row(rng, num_keys):
    key = rng.choice([0, 0, None, *[rng.randrange(num_keys)] * 7])
    return {
        "k": key,
        "tracked": rng.choice(["a", "A", None]),
        "other": rng.choice([None, float("nan"), rng.random()]),
    }


def make_random_table(rng, keeps_history):
    rows = [make_random_row(rng, 40) for _ in range(30)]
    if keeps_history:
        for row in rows:
            row.update(
                effective_date=day(-2),
                end_date=rng.choice([None, day(-1)]),
                is_current=rng.random() < 0.7,
            )
    return rows


def test_upsert_matches_sql_merge(spark):
    expected = run_in_duckdb(
        arrow_table(BASE_SCHEMA, TARGET_ROWS),
        "MERGE INTO t USING s ON t.k = s.k WHEN MATCHED THEN UPDATE WHEN NOT MATCHED THEN INSERT",
    )
    assert_same_rows(
        scd1.upsert(
            make_df(spark, BASE_SCHEMA, TARGET_ROWS),
            make_df(spark, BASE_SCHEMA, SOURCE_ROWS),
            ["k"],
        ),
        expected,
    )


def test_scd2_merge_matches_sql_update_then_insert(spark):
    expected = run_in_duckdb(
        arrow_table(HISTORY_SCHEMA, HISTORY_ROWS),
        f"UPDATE t SET end_date = '{day(5)}', is_current = false FROM s "
        "WHERE t.k = s.k AND is_current AND t.tracked IS DISTINCT FROM s.tracked",
        f"INSERT INTO t SELECT *, '{day(5)}', NULL, true FROM s "
        "WHERE NOT EXISTS (FROM t WHERE t.k = s.k AND is_current)",
    )
    versions_df = scd2.open_versions(
        make_df(spark, BASE_SCHEMA, SOURCE_ROWS), timestamp_literal(day(5))
    )
    assert_same_rows(
        scd2.merge(
            make_df(spark, HISTORY_SCHEMA, HISTORY_ROWS),
            versions_df,
            ["k"],
            ["tracked"],
        ),
        expected,
    )


def test_merge_fails_on_multiple_source_matches_even_if_unchanged(spark):
    duplicates_df = make_df(spark, BASE_SCHEMA, [TARGET_ROWS[0], TARGET_ROWS[0]])
    with pytest.raises(MergeConflictError, match="match the key {'k': 1}"):
        scd1.upsert(make_df(spark, BASE_SCHEMA, TARGET_ROWS), duplicates_df, ["k"])
    with pytest.raises(MergeConflictError, match="match the key {'k': 1}"):
        scd2.merge(
            make_df(spark, HISTORY_SCHEMA, HISTORY_ROWS),
            scd2.open_versions(duplicates_df, timestamp_literal(day(5))),
            ["k"],
            ["tracked"],
        )


@pytest.mark.parametrize(("keys", "tracked"), [([], ["tracked"]), (["k"], [])])
def test_scd2_merge_without_key_or_tracked_columns_fails_before_writing(
    spark, warehouse, keys, tracked
):
    table = warehouse.target("shop.items")
    table.append(make_df(spark, HISTORY_SCHEMA, HISTORY_ROWS))
    with pytest.raises(ValueError, match="at least one"):
        merges.merge_staged(
            table, make_df(spark, STAGED_SCHEMA, []), keys, tracked, day(5)
        )
    assert warehouse.target("shop.items").version == 1


def test_merge_is_idempotent_except_for_null_keys(spark, warehouse):
    staged_df = make_df(
        spark,
        STAGED_SCHEMA,
        [(1, line_no, day(3), *row) for line_no, row in enumerate(SOURCE_ROWS)],
    )
    scd1_table = warehouse.target("shop.plain")
    scd2_table = warehouse.target("shop.history")
    scd1_table.append(make_df(spark, BASE_SCHEMA, TARGET_ROWS))
    scd2_table.append(make_df(spark, HISTORY_SCHEMA, HISTORY_ROWS))

    def merge_both():
        merges.upsert_staged(scd1_table, staged_df, ["k"])
        merges.merge_staged(scd2_table, staged_df, ["k"], ["tracked"], day(5))
        return collect_dicts(scd1_table.read()) + collect_dicts(scd2_table.read())

    first_result = merge_both()
    null_key_row = {"k": None, "tracked": "n", "other": 0.0}
    assert_same_rows(
        merge_both(),
        [*first_result, null_key_row, {**null_key_row, **audit_columns(day(5))}],
    )


@pytest.mark.parametrize("tracked", [None, ["tracked"]])
@pytest.mark.parametrize(("seed", "per_task"), [(1, 10_000), (2, 25), (3, 1)])
def test_batch_file_merge_matches_sequential_merge(
    spark, tiny_slices, monkeypatch, tracked, seed, per_task
):
    monkeypatch.setattr(conflicts, "CLAIMS_PER_TASK", per_task)
    rng = random.Random(seed)
    target_rows = make_random_table(rng, tracked)
    expected = Target(target_rows, ["k"], tracked)
    expected_failures = []
    source_rows = []
    for load_no in range(1, 200):
        file_rows = [make_random_row(rng, 250) for _ in range(rng.randint(0, 3))]
        file_rows += [
            {**make_random_row(rng, 1), "k": row["k"]}
            for row in file_rows
            if rng.random() < 0.5
        ]
        if not expected.load(file_rows, day(load_no // 3)):
            expected_failures.append({LOAD_NO: load_no})
        source_rows += [
            {**row, **audit_columns(day(load_no // 3)), LOAD_NO: load_no}
            for row in file_rows
        ]

    schema = HISTORY_SCHEMA if tracked else BASE_SCHEMA
    source_df = make_df(spark, f"{schema}, {LOAD_NO} bigint", source_rows)
    merged_df, failed_df = merge_files(
        make_df(spark, schema, target_rows), source_df, ["k"], tracked
    )
    assert_same_rows(failed_df.select(LOAD_NO), expected_failures)
    assert_same_rows(merged_df, expected.rows)


@pytest.mark.parametrize("per_task", [100_000, 5_000])
def test_conflict_detection_resolves_long_file_dependency_chain(
    spark, monkeypatch, per_task
):
    """File n has duplicates of keys n and n + 1, so it conflicts if and only if the previous file loaded."""
    monkeypatch.setattr(conflicts, "CLAIMS_PER_TASK", per_task)
    df = spark.range(1, 12_001).selectExpr(
        "explode(array(id, id, id + 1, id + 1)) AS k", f"id AS {LOAD_NO}"
    )
    failed_df = conflicts.find_conflicting_files(
        df, conflicts.find_duplicate_keys_per_file(df, ["k"]), df.limit(0), ["k"]
    )
    assert sorted(failed_df.collect()) == [
        (n, f'{{"k":"{n}"}}') for n in range(2, 12_001, 2)
    ]


@pytest.mark.parametrize("tracked", [["tracked"], ["tracked", "other"], ["k"]])
def test_backfill_matches_row_by_row_load(spark, warehouse, tiny_slices, tracked):
    rng = random.Random(7)
    target_rows = make_random_table(rng, keeps_history=True)
    staged_rows = [
        {
            "file_id": -n,
            "line_no": 1,
            "arrived_at": day(rng.randrange(30)),
            **make_random_row(rng, 60),
        }
        for n in range(400)
    ]
    table = warehouse.target("shop.items")
    table.append(make_df(spark, HISTORY_SCHEMA, target_rows))
    merges.backfill_staged(
        table,
        make_df(spark, STAGED_SCHEMA, staged_rows + staged_rows[:40]),
        ["k"],
        tracked,
    )
    assert_same_rows(table.read(), load_lines(target_rows, staged_rows, ["k"], tracked))


def test_duplicate_key_variants_are_compared_by_value(spark):
    values = [
        ("a", 0.0),
        ("a", -0.0),
        *[(None, float("nan"))] * 2,
        ("null", None),
        (None, None),
        ("a ", 0.0),
    ]
    staged_df = make_df(
        spark,
        STAGED_SCHEMA,
        [(1, line_no, day(0), 4, *row) for line_no, row in enumerate(values)],
    )
    (duplicate,) = scd1.find_duplicate_keys(
        make_df(spark, BASE_SCHEMA, TARGET_ROWS), staged_df, ["k"]
    ).collect()
    assert (
        duplicate.line_count,
        duplicate.variants,
        duplicate.target_rows,
        duplicate.fatal,
    ) == (7, 5, 2, True)


def test_duplicate_key_variants_use_microsecond_precision(spark):
    staged_rows = [(1, line_no, 4, day(0, line_no / 1e6)) for line_no in (1, 2)]
    staged_df = make_df(
        spark, "file_id bigint, line_no int, k int, at timestamp_ntz", staged_rows
    )
    assert (
        scd1.find_duplicate_keys(staged_df.select("k", "at"), staged_df, ["k"])
        .first()
        .variants
        == 2
    )
