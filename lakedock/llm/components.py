"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.llm.scratch import Checkpointer
from lakedock.skew import skew_join


def connected_components(edges: DataFrame, checkpoint: Checkpointer) -> DataFrame:
    """Return each ``node`` and its component ``label``, given materialized ``edges`` with two long columns.

    Two nodes share a label if and only if they are connected. Each iteration merges every node into the first node
    within two hops under a new random ordering. A star takes one iteration, and a path takes O(log n).
    """
    edges, mappings = edges.toDF("node", "other"), []
    while not edges.isEmpty():
        neighbors = edges.selectExpr(
            "stack(4, node, other, other, node, node, node, other, other) AS (node, other)"
        )
        one_hop_labels = neighbors.groupBy("other").agg(
            _min_hash_label("node", len(mappings))
        )
        mapping = checkpoint(
            skew_join(neighbors, one_hop_labels, ["other"])
            .groupBy("node")
            .agg(_min_hash_label("label", len(mappings)))
        )
        mappings.append(mapping)
        for _ in range(2):
            edges = (
                edges.join(mapping, "node")
                .select("other", "label")
                .toDF("node", "other")
            )
        edges = checkpoint(edges.filter("node != other").distinct())

    labels = edges.toDF("node", "label")
    for mapping in reversed(mappings):
        with_final_labels = mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = with_final_labels.select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return labels


def _min_hash_label(node_col: str, iteration: int) -> Column:
    return F.min_by(node_col, F.xxhash64(F.lit(iteration), node_col)).alias("label")
