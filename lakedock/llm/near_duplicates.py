"""Near-duplicate document clustering using weighted MinHash over TF-IDF shingles.

Two texts are connected by an edge if they share an LSH band and their exact weighted Jaccard similarity meets the
threshold. Clusters are the connected components. Candidate pairs are never materialized, and no bucket is capped:

1. Each bucket's leader is its text with the lowest fraction of unique weight. Buckets with the same leader form
   one candidate group.
2. Each group is split into task-sized tiles. Texts in a tile are compared with each other and with the leader,
   emitting only spanning edges. This resolves small groups, as well as large groups of true near-duplicates.
3. Texts in a large group that are not connected to the leader are compared with all of the group's other tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.llm.arrays import (
    flatten_column,
    lengths_to_offsets,
    find_run_starts,
    rebatch_by_key,
)
from lakedock.llm.components import connected_components
from lakedock.llm.scratch import Checkpointer, workspace
from lakedock.llm.shingles import TfIdf, compute_shingle_frequencies
from lakedock.llm.texts import (
    digest,
    digest_hashes,
    doc_id,
    is_same_document,
    slice_by_bytes,
    text_bytes,
)
from lakedock.llm.weighted_minhash import WeightedSets, band_keys, consistent_samples
from lakedock.session import checkpoint
from lakedock.skew import broadcast_if_small, skew_join

# Target number of features per tile. Each text counts as at least 500, which also bounds the texts per tile.
TILE_FEATURES = 500_000
_MIN_LOAD = 500
# Weights are single-precision, so a similarity this far below the threshold still counts as a match.
_ROUNDING_TOLERANCE = 1e-6


def find_duplicate_clusters(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    num_bands: int = 32,
    samples_per_band: int = 6,
    tile_features: int = TILE_FEATURES,
) -> DataFrame:
    """Return one row per input row: doc_id, digest, class_id (the cluster's minimum id) and is_representative.

    Comparison ignores case and punctuation, and a text with fewer than ``shingle_words`` words is a single shingle.
    With the default bands, a pair at exactly 0.8 has a false negative rate of 1 in 16,000; a pair below the threshold
    never matches directly.

    Identical texts always share a cluster. Null text is treated as empty, and a text without words matches only its
    exact duplicates. The representative is the first row by id (nulls last), then digest; duplicates of that row are
    also flagged. A cluster with only null ids has a null class_id. Other columns are ignored, and empty input returns
    no rows.
    """
    threshold -= _ROUNDING_TOLERANCE
    with workspace(docs.sparkSession) as materialize:
        rows = materialize(
            docs.select(doc_id(), digest(), F.octet_length(text_bytes()).alias("size"))
        )
        num_docs, corpus_bytes = rows.agg(
            F.count("*"), F.zeroifnull(F.sum("size"))
        ).first()
        # Similarity is bounded above by the fraction of either text's weight that is shared with any other text.
        tfidf = TfIdf(num_docs, least_shared=threshold)
        frequencies = compute_shingle_frequencies(
            docs, shingle_words, tfidf, corpus_bytes, materialize
        )
        sets = _build_banded_sets(frequencies, tfidf, num_bands, samples_per_band)
        sets = materialize(sets.withColumn("node", F.monotonically_increasing_id()))
        labels = connected_components(
            _find_duplicate_edges(sets, threshold, tile_features, materialize),
            materialize,
        )

        labelled = skew_join(
            rows,
            sets.join(labels, "node").select("digest", "label"),
            ["digest"],
            "left",
        )
        cluster_key = F.struct(
            "label", F.when(F.col("label").isNull(), F.col("digest")).alias("alone")
        )
        rows = materialize(
            labelled.select("doc_id", "digest", cluster_key.alias("group"))
        )
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest"
        )
        clusters = skew_join(
            rows, rows.groupBy("group").agg(F.min(sort_key).alias("first")), ["group"]
        )
        is_first = (sort_key == F.col("first")).alias("is_representative")
        return checkpoint(
            clusters.select(
                "doc_id", "digest", F.col("first.doc_id").alias("class_id"), is_first
            )
        )


def select_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return exactly one row, with all its columns, for each cluster from ``find_duplicate_clusters``.

    Among rows with the same id and text, the one whose JSON sorts first is kept. Only those rows are grouped; the
    rest are shuffled only if the keys of the dropped rows are too large to broadcast.
    """
    rows = docs.select(F.struct("*").alias("document"), doc_id(), digest())
    counts = clusters.groupBy("doc_id", "digest", "is_representative").agg(
        F.count("*").alias("rows")
    )
    duplicate_keys = broadcast_if_small(
        counts.filter("rows > 1 OR NOT is_representative"), reused=True
    )
    deduped = rows.join(
        duplicate_keys, is_same_document(rows, duplicate_keys), "left_anti"
    ).select("document")
    if not (tied_keys := duplicate_keys.filter("is_representative")).isEmpty():
        ties = rows.join(
            tied_keys, is_same_document(rows, tied_keys), "left_semi"
        ).groupBy("doc_id", "digest")
        deduped = deduped.union(
            ties.agg(F.min_by("document", F.to_json("document"))).drop(
                "doc_id", "digest"
            )
        )
    return deduped.select("document.*")


def _build_banded_sets(
    frequencies: DataFrame, tfidf: TfIdf, num_bands: int, samples_per_band: int
) -> DataFrame:
    def add_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets, is_candidate in map(tfidf.weigh, _split_batches(batches)):
            sets = sets.filter(is_candidate)
            (features, offsets), (weights, _) = flatten_column(
                sets["features"], np.uint64
            ), flatten_column(sets["weights"], np.float32)
            # Collapse shingles unique to a text into one feature with their total weight; similarities are unaffected.
            unique_weight = sets["total"].to_numpy() - sets["shared"].to_numpy()
            has_unique = unique_weight > 0
            features = np.insert(
                features, offsets[1:][has_unique], digest_hashes(sets)[has_unique]
            )
            weights = np.insert(
                weights, offsets[1:][has_unique], unique_weight[has_unique]
            )
            samples = consistent_samples(
                features,
                weights,
                offsets + lengths_to_offsets(has_unique),
                num_bands * samples_per_band,
            )
            keys = band_keys(samples, num_bands)
            yield sets.append_column(
                "bands",
                pa.ListArray.from_arrays(
                    np.arange(len(keys) + 1) * num_bands, keys.ravel()
                ),
            )

    schema = "digest binary, features binary, weights binary, shared double, total double, bands array<long>"
    return frequencies.mapInArrow(add_band_keys, schema)


def _find_duplicate_edges(
    sets: DataFrame, threshold: float, tile_features: int, materialize: Checkpointer
) -> DataFrame:
    """Return edges that produce the same connected components as the full set of verified pairs."""

    def assign_tiles(df: DataFrame, tile_col: str, count_col: str) -> DataFrame:
        counts = df.groupBy("leader").agg(
            F.ceil(F.sum("load") / tile_features).alias(count_col)
        )
        return materialize(
            skew_join(df, counts, ["leader"]).withColumn(
                tile_col, F.pmod(F.xxhash64("node"), count_col)
            )
        )

    def tile_range(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    def assign_blocks(df: DataFrame, tile_cols: list[str], is_probe: bool) -> DataFrame:
        block_key = F.xxhash64("leader", *tile_cols).alias("meeting")
        return df.select("node", block_key, F.lit(is_probe).alias("is_asking"))

    def compare_within_blocks(assignments: DataFrame) -> DataFrame:
        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_key(_split_batches(batches), "meeting"):
                yield _find_spanning_edges(batch, threshold)

        blocks = (
            assignments.join(sets, "node")
            .repartition("meeting")
            .sortWithinPartitions("meeting", precedence)
        )
        return materialize(blocks.mapInArrow(find_edges, "node long, leader long"))

    precedence = F.struct((-F.col("shared") / F.col("total")).alias("share"), "node")
    load = F.greatest(F.octet_length("weights") / 4, F.lit(_MIN_LOAD)).alias("load")
    buckets = sets.select(
        "node", load, precedence.alias("precedence"), F.explode("bands").alias("band")
    )
    leaders = buckets.groupBy("band").agg(
        F.min("precedence")["node"].alias("leader"), F.count("*").alias("texts")
    )
    members = (
        skew_join(buckets, leaders.filter("texts > 1"), ["band"])
        .select("leader", "node", "load")
        .distinct()
    )
    members = assign_tiles(materialize(members), "tile", "tiles")

    member_tiles = F.when(
        F.col("node") == F.col("leader"), tile_range("tiles")
    ).otherwise(F.array("tile"))
    edges = compare_within_blocks(
        assign_blocks(
            members.withColumn("tile", F.explode(member_tiles)), ["tile"], True
        )
    )

    unmatched = materialize(
        members.filter("tiles > 1 AND node != leader").join(
            edges, ["node", "leader"], "left_anti"
        )
    )
    if unmatched.isEmpty():
        return edges
    unmatched = assign_tiles(unmatched, "batch", "batches")
    candidates = skew_join(
        members, unmatched.select("leader", "batches").distinct(), ["leader"]
    )
    probes = assign_blocks(
        unmatched.withColumn("tile", F.explode(tile_range("tiles"))),
        ["tile", "batch"],
        True,
    )
    targets = assign_blocks(
        candidates.withColumn("batch", F.explode(tile_range("batches"))),
        ["tile", "batch"],
        False,
    )
    return edges.union(compare_within_blocks(probes.union(targets)))


def _find_spanning_edges(batch: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Link each text to the first node of its connected component within its comparison block (``meeting``)."""
    features, offsets = flatten_column(batch["features"], np.uint64)
    nodes, shared, totals = (
        batch[name].to_numpy() for name in ("node", "shared", "total")
    )
    sets = WeightedSets(
        features, flatten_column(batch["weights"], np.float32)[0], offsets, totals
    )
    bands = batch["bands"].flatten().to_numpy().reshape(len(batch), -1)
    is_probe = batch["is_asking"].to_numpy(zero_copy_only=False)
    roots = np.arange(len(batch))
    for start, end in pairwise(
        [*find_run_starts(batch["meeting"].to_numpy()), len(batch)]
    ):
        remaining = np.arange(start, end)
        block_roots = roots[start:end]
        for probe in remaining[is_probe[start:end]]:
            remaining = remaining[remaining != probe]
            candidates = remaining[roots[remaining] != roots[probe]]
            max_overlap = np.minimum(shared[probe], shared[candidates])
            candidates = candidates[
                max_overlap
                >= threshold * (totals[probe] + totals[candidates] - max_overlap)
            ]
            candidates = candidates[(bands[candidates] == bands[probe]).any(1)]
            if len(candidates):
                matched_roots = roots[
                    np.append(
                        candidates[sets.similarities(probe, candidates) >= threshold],
                        probe,
                    )
                ]
                block_roots[np.isin(block_roots, matched_roots)] = matched_roots.min()
    is_linked = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_linked], "leader": nodes[roots][is_linked]}
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["features"], 1 << 20)
    )
