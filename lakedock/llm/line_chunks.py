"""Deduplicate blocks of lines across a corpus using content-defined chunking.

A rolling hash is computed over each text's line hashes, and chunk boundaries fall at its local minima. A boundary
depends on only a few lines, so a passage is chunked identically wherever it appears, except at its edges.

Edge effects dominate short blocks, so most are retained. With the defaults, a boundary depends on four lines, and a
block duplicated in different contexts retains about four lines on average: 3-23% of lines are removed from a block of
2 to 5 lines, about 60% from a block of 10, and about 90% from a block of 50.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.functions.columns import evaluate_once
from lakedock.llm.scratch import workspace
from lakedock.llm.texts import digest, doc_id, is_same_document
from lakedock.session import checkpoint


def split_line_chunks(docs: DataFrame, window: int = 2, radius: int = 1) -> DataFrame:
    """Return doc_id, digest and ``chunks`` for each input row. Joining the chunks with newlines restores the text.

    The rolling hash covers ``window`` lines. Chunks average ``2 * radius + 1`` lines and are longer than ``radius``
    lines, unless the whole text is shorter. Null text produces null chunks.
    """

    def compute_rolling_hash(_: Column, line_idx: Column) -> Column:
        hashes = (
            _rotate_left(F.zeroifnull(F.get("hashes", line_idx - lag)), lag)
            for lag in range(window)
        )
        return reduce(lambda left, right: left.bitwiseXOR(right), hashes)

    def is_boundary(end: Column) -> Column:
        current = F.get("rolling", end - 1)
        is_local_min = end.between(radius + 1, F.size("lines") - radius - 1)
        for i in range(1, radius + 1):
            is_local_min &= (current < F.get("rolling", end - 1 - i)) & (
                current <= F.get("rolling", end - 1 + i)
            )
        return is_local_min | (end == F.size("lines"))

    def build_chunk(end: Column, chunk_idx: Column) -> Column:
        start = F.zeroifnull(F.get("ends", chunk_idx - 1))
        return F.array_join(
            F.transform(
                F.sequence(start, end - 1), lambda line_idx: F.get("lines", line_idx)
            ),
            "\n",
        )

    return (
        docs.select(
            doc_id(),
            digest(),
            evaluate_once(F.split(F.col("text").cast("string"), "\n")).alias("lines"),
        )
        .withColumn(
            "hashes", evaluate_once(F.transform("lines", lambda line: F.xxhash64(line)))
        )
        .withColumn(
            "rolling", evaluate_once(F.transform("hashes", compute_rolling_hash))
        )
        .withColumn(
            "ends",
            evaluate_once(
                F.filter(F.sequence(F.lit(1), F.array_size("lines")), is_boundary)
            ),
        )
        .select(
            "doc_id",
            "digest",
            evaluate_once(F.transform("ends", build_chunk)).alias("chunks"),
        )
    )


def remove_repeated_chunks(
    docs: DataFrame, keep_first: bool = True, window: int = 2, radius: int = 1
) -> DataFrame:
    """Return doc_id, deduplicated ``text``, n_chunks and the zero-based ``removed`` chunk indices for each input row.

    A multi-line chunk is removed if a byte-identical chunk exists anywhere, including in the same text. With
    ``keep_first``, the first occurrence is retained, ordered by doc_id (nulls last), digest and position. Whitespace-only
    chunks and single-line texts are always retained, so null and empty texts are unchanged. Duplicate blocks of up to
    five lines in different contexts are usually retained too, because their chunk boundaries rarely align.

    Duplicate rows get the same result and, with ``keep_first``, are not deduplicated against each other. Other columns
    are ignored, and empty input produces an empty result.
    """
    chunked = split_line_chunks(docs, window, radius)
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest", "number"
    )
    # Partial aggregation keeps only a chunk's first occurrence, so even a hot key shuffles just one row per task.
    # Hashes are compared first; bytes are compared only when the hashes match.
    retained = (
        chunked.select(
            "doc_id", "digest", F.posexplode("chunks").alias("number", "chunk")
        )
        .filter(_is_removable(F.col("chunk")))
        .groupBy(F.xxhash64("chunk"), "chunk")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("times"))
        .filter(F.lit(keep_first) | (F.col("times") == 1))
        .groupBy("first.doc_id", "first.digest")
        .agg(F.collect_list("first.number").alias("spared"))
    )
    with workspace(docs.sparkSession) as materialize:
        retained = checkpoint(materialize(retained))

    indices = F.transform("chunks", lambda _, idx: idx)
    removable = F.filter(indices, lambda idx: _is_removable(F.get("chunks", idx)))
    removed = F.coalesce(
        F.array_except(removable, "spared"), removable, F.array().cast("array<int>")
    )
    text = F.array_join(
        F.transform(
            F.array_except(indices, "removed"), lambda idx: F.get("chunks", idx)
        ),
        "\n",
    )
    return (
        chunked.join(retained, is_same_document(chunked, retained), "left")
        .select(chunked["doc_id"], "chunks", evaluate_once(removed).alias("removed"))
        .select(
            "doc_id",
            text.alias("text"),
            F.zeroifnull(F.array_size("chunks")).alias("n_chunks"),
            "removed",
        )
    )


def _is_removable(chunk: Column) -> Column:
    return chunk.contains("\n") & (F.btrim(chunk, F.lit(" \t\r\n")) != "")


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
