import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakedock.llm.arrays import (
    to_binary_column,
    flatten_column,
    merge_spans,
    rebatch_by_key,
)
from lakedock.llm.texts import slice_by_bytes, hash_words

fast_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    merged = list(zip(*merge_spans(starts, starts + lengths)))
    covered_positions = {
        start + offset for start, length in spans for offset in range(length)
    }
    assert {
        pos for start, end in merged for pos in range(start, end)
    } == covered_positions
    assert all(prev[1] < curr[0] for prev, curr in zip(merged, merged[1:]))


@fast_settings
@given(st.lists(st.lists(st.integers(0, 1), min_size=1, max_size=4), max_size=8))
def test_rebatch_by_key_keeps_each_key_in_one_batch(key_increments):
    keys = iter(np.cumsum(sum(key_increments, [])).tolist())
    batches = [
        pa.record_batch({"key": [next(keys) for _ in increments]})
        for increments in key_increments
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == np.cumsum(sum(key_increments, [])).tolist()
    assert all(prev[-1] < curr[0] for prev, curr in zip(rebatched, rebatched[1:]))


@fast_settings
@given(st.lists(st.text("aAbÉé語1 ,\n“\xa0。", max_size=40), max_size=5))
def test_word_hashes_match_iff_words_are_equal_ignoring_case(texts):
    hashes, offsets = hash_words(pa.array(texts, pa.string()))
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_binary_column_round_trips_when_sliced():
    column = to_binary_column(np.arange(6, dtype=np.uint32), np.array([0, 1, 1, 4, 6]))
    values, offsets = flatten_column(column[1:3], np.uint32)
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])


def test_oversized_text_gets_its_own_slice():
    texts = pa.array(["aa", "bb", "c" * 9, "", "d"])
    assert list(slice_by_bytes(texts, 4)) == [slice(0, 2), slice(2, 3), slice(3, 5)]
