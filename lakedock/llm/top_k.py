"""Exact top-k inner product search using the three-phase uniform threshold algorithm (Cao and Wang, PODC 2004).

The dimensions are split into ``num_lists`` slices. Each slice produces one list of partial scores per query,
and a vector's total score is the sum of its partial scores across all lists.

1. Each task collects the top entries of its local lists. The k-th best total score among them is a safe cutoff.
2. The cutoff is broadcast. Any vector that reaches it scores at least ``cutoff / num_lists`` in some list, so
   only entries at or above that uniform threshold are needed.
3. The remaining partial scores of those candidates are looked up to compute their exact scores.

Partial scores can be negative, so an incomplete sum is not a lower bound and phase 1 must also compute exact
scores. All partial scores of a vector are local to one task, so lookups need no shuffle, and each task emits
at most k rows per query regardless of ties.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakedock.llm.arrays import list_parent_indices, concat_ranges, find_run_starts
from lakedock.llm.scratch import new_scratch_path, workspace

QUERY_BLOCK_BYTES = 32 << 20

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_INT64_MAX = 2**63 - 1
_NO_CUTOFF = -_INT64_MAX
_TILE_QUERIES, _TILE_VECTORS = 256, 2048

# Maps partial scores of shape [list, query, vector] and a slice of query indices to a [query, vector] mask.
_CandidateSelector = Callable[[np.ndarray, slice], np.ndarray]


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component x of ``embedding`` to floor(scale * x).

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Components outside
    the range of a long are clamped to it.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale)
    ).alias("vector")
    return embeddings.filter(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long"), vector
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    num_lists: int = 2,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return up to ``k`` highest-scoring vectors per query as query_id, rank (1-based), vec_id and score.

    Both inputs must have the schema returned by ``quantize_embeddings``; extra columns are ignored. Ties go to
    the smaller vec_id. Vectors with the same id as the query are excluded. Neither input is deduplicated.
    Shorter or empty vectors are zero-padded. Scores are clamped to +/-(2**63 - 1) and are otherwise exact.
    The result is empty if either input is empty.

    Queries are broadcast sequentially in blocks of about ``block_bytes``. Vectors are never shuffled.
    """
    spark = vectors.sparkSession
    output_path = new_scratch_path(vectors.sparkSession)
    with workspace(spark) as materialize:
        queries = materialize(
            queries.select(
                "vec_id", "vector", F.monotonically_increasing_id().alias("serial")
            )
        )
        vectors = materialize(vectors.select("vec_id", "vector"))
        num_queries, num_dims = queries.agg(
            F.count("*"), F.zeroifnull(F.max(F.size("vector")))
        ).first()
        num_dims = num_lists * max(1, math.ceil(num_dims / num_lists))
        num_blocks = max(1, math.ceil(8 * num_queries * num_dims / block_bytes))
        for block_idx in range(num_blocks):
            block = queries.filter(
                F.pmod(F.xxhash64("serial"), F.lit(num_blocks)) == block_idx
            ).toArrow()
            matrix = _to_matrix(block["vector"].combine_chunks(), num_dims, num_lists)
            _search_query_block(
                block["vec_id"].to_numpy(), matrix, vectors, k, output_path
            )
    return spark.read.schema(_RESULT_SCHEMA).parquet(output_path)


def _search_query_block(
    query_ids: np.ndarray, matrix: np.ndarray, vectors: DataFrame, k: int, path: str
) -> None:
    """Run all three phases for one block of queries and append the results to ``path``."""
    sc = vectors.sparkSession.sparkContext
    queries = sc.broadcast((query_ids, matrix))

    def select_top(partials: np.ndarray, _: slice) -> np.ndarray:
        # Take k + 1 entries, since one of them is likely to be the query's own vector.
        depth = min(k + 1, partials.shape[2])
        mask = np.zeros(partials.shape[1:], bool)
        for scores in partials:
            np.put_along_axis(
                mask, np.argpartition(scores, -depth)[:, -depth:], True, 1
            )
        return mask

    kth_best = (
        _top_k_candidates(vectors, queries, select_top, k)
        .filter(F.col("rank") == k)
        .select("query", "score")
        .toArrow()
    )
    cutoff_scores = np.full(len(query_ids), _NO_CUTOFF)
    cutoff_scores[kth_best["query"].to_numpy()] = kth_best["score"].to_numpy()
    cutoffs = sc.broadcast(cutoff_scores)

    def select_by_cutoff(partials: np.ndarray, query_slice: slice) -> np.ndarray:
        cutoff = cutoffs.value[query_slice]
        threshold = -(-cutoff // len(partials))
        mask = (partials >= threshold[:, None]).any(0)
        query_idx, vec_idx = np.nonzero(mask)
        mask[query_idx, vec_idx] = (
            partials[:, query_idx, vec_idx].sum(0) >= cutoff[query_idx]
        )
        return mask

    results = _top_k_candidates(vectors, queries, select_by_cutoff, k)
    results.select("query_id", "rank", "vec_id", "score").write.parquet(
        path, mode="append"
    )
    queries.destroy()
    cutoffs.destroy()


def _top_k_candidates(
    vectors: DataFrame, queries: Broadcast, selector: _CandidateSelector, k: int
) -> DataFrame:
    """Compute exact scores for the candidates chosen by ``selector`` and return the top k per query."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_matrix = queries.value
        num_lists, _, list_dims = query_matrix.shape
        tiles = [
            slice(start, start + _TILE_QUERIES)
            for start in range(0, len(query_ids), _TILE_QUERIES)
        ]
        top_per_tile = [np.zeros((3, 0), np.int64) for _ in tiles]
        for batch in batches:
            for start in range(0, len(batch), _TILE_VECTORS):
                rows = batch[start : start + _TILE_VECTORS]
                ids = rows["vec_id"].to_numpy()
                matrix = _to_matrix(rows["vector"], num_lists * list_dims, num_lists)
                for tile_idx, tile in enumerate(tiles):
                    partials = _partial_scores(query_matrix[:, tile], matrix)
                    query_idx, vec_idx = np.nonzero(
                        selector(partials, tile) & (query_ids[tile, None] != ids)
                    )
                    scored = np.stack(
                        [
                            query_idx + tile.start,
                            ids[vec_idx],
                            partials[:, query_idx, vec_idx].sum(0),
                        ]
                    )
                    top_per_tile[tile_idx] = _top_k_per_query(
                        np.hstack([top_per_tile[tile_idx], scored]), k
                    )
        for query_idx, vec_id, score in top_per_tile:
            yield pa.record_batch(
                {
                    "query": query_idx,
                    "query_id": query_ids[query_idx],
                    "vec_id": vec_id,
                    "score": score,
                }
            )

    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    local_top_k = vectors.mapInArrow(
        score_partition, "query long, query_id long, vec_id long, score long"
    )
    return local_top_k.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.ListArray, num_dims: int, num_lists: int) -> np.ndarray:
    """Build a [list, vector, dimension] array. Dimensions past ``num_dims`` are dropped, as queries are zero there."""
    lengths = vectors.value_lengths().to_numpy()
    row_idx = list_parent_indices(lengths)
    dim_idx = concat_ranges(0, lengths)
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    in_bounds = dim_idx < num_dims
    matrix[row_idx[in_bounds], dim_idx[in_bounds]] = values[in_bounds]
    return matrix.reshape(len(vectors), num_lists, num_dims // num_lists).transpose(
        1, 0, 2
    )


def _partial_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    # Matrix multiplication is much faster in float64 than in int64, and is exact below 2**53.
    query_norms = _norms(queries)
    vector_norms = _norms(vectors)
    dtype = np.float64 if query_norms.max() * vector_norms.max() < 2**52 else np.int64
    partials = (
        queries.astype(dtype, "C") @ vectors.astype(dtype, "C").transpose(0, 2, 1)
    ).astype(np.int64)
    # Rescore pairs that may overflow using arbitrary-precision integers. The thresholds hold regardless of how
    # a score is split across lists, so assign the whole score to the first list.
    for query_idx in np.flatnonzero(query_norms * vector_norms.max() >= 2**62):
        overflow_idx = np.flatnonzero(query_norms[query_idx] * vector_norms >= 2**62)
        scores = (
            vectors[:, overflow_idx].astype(object) * queries[:, query_idx, None]
        ).sum((0, 2))
        partials[:, query_idx, overflow_idx] = 0
        partials[0, query_idx, overflow_idx] = np.clip(scores, -_INT64_MAX, _INT64_MAX)
    return partials


def _norms(matrix: np.ndarray) -> np.ndarray:
    """Return each vector's L2 norm. The product of two norms bounds every partial sum of that pair's score."""
    values = matrix.astype(np.float64)
    return np.sqrt(np.einsum("lvd,lvd->v", values, values))


def _top_k_per_query(candidates: np.ndarray, k: int) -> np.ndarray:
    """Keep the top k candidates per query. Each column of ``candidates`` is (query index, vec_id, score)."""
    query_idx, vec_id, score = candidates
    order = np.lexsort((vec_id, -score, query_idx))
    ranks = concat_ranges(
        0, np.diff(find_run_starts(query_idx[order]), append=len(order))
    )
    return candidates[:, order[ranks < k]]
