"""Decontamination tests. The benchmark items and the edits that perturb them are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lakedock.llm.decontamination import (
    BenchmarkIndex,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from lakedock.llm.edit_lsh import substring_edit_distances, repetitions_for
from tests.helpers import assert_same_rows, collect_dicts, make_df
from tests.llm.corpora import documents, edge_case_rows, random_text, random_words

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    costs = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_costs, costs = costs, [i]
        for j, text_word in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (pattern_word != text_word),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs)


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[pos : pos + num_deleted] = random_words(rng.random(), num_inserted)
    return words


def test_substring_edit_distances_match_reference():
    rng = np.random.default_rng(0)
    patterns = rng.integers(1, 4, (200, 9))
    lengths = rng.integers(1, 10, 200)
    regions = rng.integers(1, 4, (200, 12))
    expected = [
        reference_edit_distance(pattern[:length], region)
        for pattern, length, region in zip(patterns, lengths, regions)
    ]
    assert substring_edit_distances(patterns, lengths, regions).tolist() == expected


def test_index_meets_target_recall_without_false_positives():
    rng = random.Random(0)
    items = [
        random_words(f"item {item_id}", rng.randint(5, 64)) for item_id in range(600)
    ]
    texts = [
        random_words(n, 20 * (n % 2))
        + apply_random_edits(item, len(item) // 5 + 3 * (n % 3 == 0), rng)
        + random_words(-n, n % 5 * 5)
        for n, item in enumerate(items)
    ]
    index = BenchmarkIndex(
        pa.array(range(600)),
        pa.array(map(" ".join, items)),
        0.2,
        repetitions_for(0.99, 0.2),
    )
    matches = index.matches(pa.array(map(" ".join, texts)))
    actual = {
        pair
        for rows, item_ids, _ in matches
        for pair in zip(rows.tolist(), item_ids.to_pylist())
    }
    expected = {
        (n, n)
        for n, item in enumerate(items)
        if reference_edit_distance(item, texts[n]) <= len(item) // 5
    }
    assert (
        actual <= expected
        and len(actual) >= 0.99 * len(expected)
        and 400 <= len(expected) < 600
    )


def test_repetitions_increase_with_recall_and_edit_rate():
    assert (
        repetitions_for(0.99, 0.0)
        < repetitions_for(0.8, 0.2)
        < repetitions_for(0.99, 0.2)
    )


@pytest.mark.parametrize("index_keys", [10**6, 3_000])
def test_only_contaminated_rows_are_flagged_or_dropped(spark, index_keys):
    item = random_text("item", 30, "fr")
    long_item = random_text("long item", 500)
    benchmark = [
        (5, item),
        (2, item),
        (2, item),
        (None, "Two words"),
        (7, long_item),
        (8, None),
        (9, ""),
        (10, "?!"),
    ]
    midpoint = len(item) // 2
    contaminated_rows = [
        (1, f"{random_text(1, 100_000)} {item.upper().replace(' ', ', ')}"),
        (2, " ".join(apply_random_edits(item.split(), 2, random.Random(0)))),
        (3, f"{long_item[1000:2500]} {random_text(3, 10)}"),
        (None, "just TWO words"),
        *[(1004, item)] * 2,
    ]
    clean_rows = edge_case_rows() + [
        (4, item[:midpoint]),
        (5, item[midpoint:]),
        (6, "words two"),
    ]
    docs = documents(spark, contaminated_rows + clean_rows, partitions=2)
    leaks = find_leaks(
        docs, make_df(spark, ITEMS_SCHEMA, benchmark), index_keys=index_keys
    )

    assert_same_rows(drop_leaks(docs, leaks), documents(spark, clean_rows))
    actual = collect_dicts(flag_leaks(docs, leaks))
    expected = [
        {"doc_id": row[0], "contaminated": row in contaminated_rows}
        for row in contaminated_rows + clean_rows
    ]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert {row["doc_id"]: row["edits"] for row in actual if row["contaminated"]} == {
        1: 0,
        2: 2,
        3: 0,
        None: 0,
        1004: 0,
    }


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, "item")]), ([(1, "item")], []), ([(1, None)], [(1, "item")])],
)
def test_empty_corpus_or_benchmark_returns_no_leaks(spark, rows, items):
    assert (
        find_leaks(documents(spark, rows), make_df(spark, ITEMS_SCHEMA, items)).count()
        == 0
    )
