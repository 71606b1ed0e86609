from collections import Counter

import pytest

from lakedock.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.helpers import assert_same_rows, collect_dicts, make_df, explain_plan
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, edge_case_rows

NAMES = [f"s{i}" for i in range(10)]


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    table = build_lookup_table(NAMES, 1009)
    assert set(Counter(table).values()) == {100, 101}
    assert table == build_lookup_table(NAMES[::-1], 1009)


def test_slot_counts_are_proportional_to_weights():
    slot_counts = Counter(build_lookup_table({"small": 1, "large": 3}, 1009))
    assert (slot_counts["small"], slot_counts["large"]) == (252, 757)


def test_removing_shard_reassigns_few_slots_between_remaining_shards():
    before = build_lookup_table(NAMES)
    after = build_lookup_table(NAMES[1:])
    assert sum(
        old != new and old != "s0" for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, slots",
    [([], 7), (NAMES, 1000), (NAMES, 7), ({"a": 0}, 7), (NAMES, 2**31 - 1)],
)
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_rows_are_written_unchanged_to_assigned_shards(spark, tmp_path):
    docs = documents(
        spark, [(doc_id, "text") for doc_id in range(200)] + edge_case_rows()
    )
    sharded_df = write_shards(docs, str(tmp_path / "shards"), NAMES, 101)
    assert_same_rows(sharded_df.drop("shard"), docs)
    table = build_lookup_table(NAMES, 101)
    assignments = collect_dicts(
        sharded_df.selectExpr(
            "shard", "if(doc_id IS NULL, xxhash64(text), xxhash64(doc_id)) AS hash"
        )
    )
    assert all(row["shard"] == table[row["hash"] % 101] for row in assignments)
    assert {path.name for path in (tmp_path / "shards").glob("shard=*")} == {
        f"shard={name}" for name in NAMES
    }


def test_assign_shards_avoids_shuffle_and_overwrites_existing_assignment(spark):
    sharded_df = assign_shards(
        assign_shards(make_df(spark, DOCUMENTS_SCHEMA, [(1, "text")]), NAMES, 101),
        ["only"],
        7,
    )
    assert "hashpartitioning" not in explain_plan(sharded_df)
    assert [row["shard"] for row in collect_dicts(sharded_df)] == [
        "only"
    ] and sharded_df.columns.count("shard") == 1


def test_write_shards_handles_empty_table(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"), NAMES, 101).count()
        == 0
    )
