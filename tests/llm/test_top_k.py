import math
from operator import mul

import numpy as np
import pytest

from lakedock.llm import queries
from lakedock.llm.top_k import quantize_embeddings, top_k
from tests.helpers import assert_same_rows, make_df, write_part

EMBEDDINGS_SCHEMA = (
    "vec_id long, embedding array<double>, vector string, score string, serial string"
)
COLUMNS = ("query_id", "rank", "vec_id", "score")


def clamp_to_long(value, lowest=-(2**63)):
    return min(max(value, lowest), 2**63 - 1)


def dot_product_score(left, right):
    return clamp_to_long(sum(map(mul, left, right)), lowest=1 - 2**63)


def brute_force_top_k(rows, is_query, k):
    vectors = [
        (vec_id, [math.floor(clamp_to_long(256 * x)) for x in values])
        for vec_id, values in rows
    ]
    expected = []
    for query_id, query in vectors:
        if is_query(query_id):
            scores = [
                (-dot_product_score(query, candidate), vec_id)
                for vec_id, candidate in vectors
                if vec_id != query_id
            ]
            ranked = enumerate(sorted(scores)[:k], 1)
            expected += [
                dict(zip(COLUMNS, (query_id, rank, vec_id, -score)))
                for rank, (score, vec_id) in ranked
            ]
    return expected


def test_nearest_vectors_matches_brute_force_on_edge_cases(spark, tmp_path):
    rng = np.random.default_rng(0)
    rows = list(enumerate(rng.normal(size=(2_500, 7)).tolist(), -100))
    rows += [(3_000 + i, [4.0] * 7) for i in range(120)]
    rows += [
        (5_000, []),
        (5_050, [-9.0]),
        (5_100, [0.5] * 11),
        rows[0],
        (5_150, [0.0] * 7),
    ]
    invalid_rows = [
        (6_000 + 50 * n, values)
        for n, values in enumerate([None, [1.0, None], [math.nan], [math.inf]])
    ]
    invalid_rows += [(None, [9.0])]
    rows += [(7_000, [1e30])]
    for part in (rows[::2] + invalid_rows, rows[1::2]):
        write_part(tmp_path, "embeddings", EMBEDDINGS_SCHEMA, part)
    expected = brute_force_top_k(rows, lambda vec_id: vec_id % 50 == 0, 5)
    assert_same_rows(queries.nearest_vectors(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("lists, k, spread", [(1, 2, 0.01), (3, 4, 1e6), (5, 60, 1.0)])
def test_top_k_is_exact_across_query_blocks_list_counts_and_score_magnitudes(
    spark, spread_out, lists, k, spread
):
    rows = list(
        enumerate((np.random.default_rng(lists).normal(size=(40, 4)) * spread).tolist())
    )
    vectors = quantize_embeddings(
        make_df(spark, EMBEDDINGS_SCHEMA, rows).repartition(3)
    )
    assert_same_rows(
        top_k(vectors, vectors, k, lists, block_bytes=1_000),
        brute_force_top_k(rows, lambda _: True, k),
    )


@pytest.mark.parametrize("k", [2, 20])
def test_top_k_handles_vectors_of_any_finite_magnitude(spark, k):
    # The first two vectors have elementwise products that each overflow a long but cancel out in the sum.
    large_vectors = [
        [1e12, 1.0, 1e12],
        [1e12, 3.0, -1e12],
        [1e7],
        [-1e7, 2.0],
        [1e30, 1e30],
        [-1e308],
        [-1e9, -1e9, -1e9],
    ]
    rows = list(enumerate(large_vectors + [[0.5, -1.0, 2.0], [0.0], [-0.25, 1.0]]))
    vectors = quantize_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    assert_same_rows(
        top_k(vectors, vectors, k), brute_force_top_k(rows, lambda _: True, k)
    )


def test_top_k_handles_negative_scores(spark):
    rows = [(0, [1.0, 1.0])] + [(i, [-i / 7, -1 / i]) for i in range(1, 30)]
    vectors = quantize_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    assert_same_rows(
        top_k(vectors.filter("vec_id = 0"), vectors, 3),
        brute_force_top_k(rows, lambda vec_id: vec_id == 0, 3),
    )


def test_top_k_returns_no_rows_when_either_input_is_empty(spark):
    non_empty_df, empty_df = (
        quantize_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, rows))
        for rows in ([(1, [1.0])], [])
    )
    assert [
        top_k(*inputs, 5).count()
        for inputs in ((non_empty_df, empty_df), (empty_df, non_empty_df))
    ] == [0, 0]
