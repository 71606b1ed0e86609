import random

import numpy as np
import pytest

from lakedock.llm.repeats import remove_repeats
from lakedock.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.helpers import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import documents, edge_case_rows, random_text


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("bucket", [5, 10_000])
@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"a",
        b"a" * 700,
        bytes(300),
        b"ab" * 300 + b"\xff\0",
        bytes(random.Random(0).choices(b"\0a", k=150)) * 5,
    ],
    ids=["empty", "one", "constant", "zeros", "periodic", "long ties"],
)
def test_buckets_form_suffix_array_and_respect_size_limit(text, bucket):
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8), bucket).buckets(
            np.arange(len(text))
        )
    )
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )
    assert max(map(len, buckets)) <= bucket


def test_removes_only_repeats_of_at_least_200_bytes_at_any_offset(spark, spread_out):
    at_threshold = random_text(1, 99)[:200]
    below_threshold = random_text(2, 99)[:199]
    passage = random_text(3, 80, "fr")
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        "a" * 200,
        "b" * 201,
        "xyz" * 90,
        "q" * 100_000,
    ]
    texts += [
        f"{passage}|{random_text(4, 9)}{passage}",
        f"é{passage[40:300]}é",
        f"©{passage[40:300]}è",
    ]
    texts += [at_threshold[:120], at_threshold[120:]]
    rows = (
        list(enumerate(texts))
        + edge_case_rows()
        + [(99, edge_case_rows()[-1][1][90_000:190_000])]
    )
    assert_same_rows(
        remove_repeats(documents(spark, rows)), plain.remove_repeated_spans(rows, 200)
    )


@pytest.mark.parametrize("length, max_stretches", [(16, 10_000), (21, 1), (70, 2)])
def test_random_overlaps_match_brute_force_including_split_anchors(
    spark, spread_out, length, max_stretches
):
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("ab\0", k=rng.randint(1, length))) for _ in range(25)
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 9)))) for n in range(300)
    ]
    actual = remove_repeats(
        documents(spark, rows), length, sample=1.0, max_stretches=max_stretches
    )
    assert_same_rows(actual, plain.remove_repeated_spans(rows, length))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_when_no_text_reaches_window_length(spark, rows):
    assert_same_rows(
        remove_repeats(documents(spark, rows)), plain.remove_repeated_spans(rows, 200)
    )
