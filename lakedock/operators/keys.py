"""Infer a feed's primary key from the rows of all its files.

Two rows *conflict* if they match on a candidate key but differ in other columns, violating the functional dependency.
Later files update earlier ones by the very key being inferred, so only conflicts within a file count against a
candidate. A feed whose files are too short to reveal conflicts is evaluated as a single file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.session import checkpoint
from lakedock.skew import broadcast_if_small
from lakedock.sources.storage import scratch_table

# Real data is dirty, so this fraction of a feed's rows may conflict even under its true key.
DUPLICATE_TOLERANCE = 0.01
# A column is added to the key only if at most this fraction of the conflicting pairs remains.
KEY_COLUMN_THRESHOLD = 2 / 3


def infer_primary_keys(records: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each ``feed``'s ``key`` as 1-based column positions, with ``key_uniqueness`` and ``key_stability``.

    ``records`` has feed, file and values columns; ``candidates`` lists the ``positions`` eligible for each feed's key.
    The search greedily adds the leftmost qualifying column until conflicts are within tolerance, then prunes redundant
    columns, so any set of columns can result. Uniqueness is the fraction of rows that the key distinguishes within
    their file. Stability is the ratio of distinct keys to distinct rows across all files; updates lower it.
    """
    hashed = records.select(
        "feed",
        "file",
        F.transform("values", lambda value: F.xxhash64(value)).alias("values"),
    )
    with scratch_table(records.sparkSession, hashed.distinct()) as rows:
        feed_stats = rows.groupBy("feed").agg(
            F.count("*").alias("rows"),
            F.count_distinct("file").alias("files"),
            F.count_distinct("values").alias("variants"),
        )
        by_file = F.col("rows") >= 2 * F.col("files")
        feeds = feed_stats.join(candidates, "feed").select(
            "feed",
            "positions",
            "variants",
            by_file.alias("by_file"),
            F.when(by_file, F.col("rows")).otherwise(F.col("variants")).alias("rows"),
            F.array().cast("array<int>").alias("key"),
        )
        feeds = checkpoint(
            _score_candidate_keys(feeds.withColumn("tried", F.col("key")), rows)
        )
        feeds = feeds.drop("tried").withColumnRenamed("left", "clashing")

        max_conflicts = DUPLICATE_TOLERANCE * F.col("rows")
        addable_positions = F.when(
            (F.col("clashing.rows") > max_conflicts) | (F.size("key") == 0),
            F.array_except("positions", "key"),
        )
        feeds = _refine_keys(
            feeds,
            rows,
            addable_positions,
            F.col("left.pairs") <= KEY_COLUMN_THRESHOLD * F.col("clashing.pairs"),
        )
        removable_positions = F.when(F.size("key") > 1, F.reverse(F.sort_array("key")))
        feeds = _refine_keys(
            feeds,
            rows,
            removable_positions,
            F.col("left.rows") <= F.greatest("clashing.rows", max_conflicts),
        )

        keyed_feeds = broadcast_if_small(feeds.filter(F.size("key") > 0))
        return checkpoint(
            rows.join(keyed_feeds, "feed")
            .groupBy(
                "feed",
                "key",
                (1 - F.col("clashing.rows") / F.col("rows")).alias("key_uniqueness"),
            )
            .agg(
                (F.count_distinct(_hash_values_at("key")) / F.first("variants")).alias(
                    "key_stability"
                )
            )
        )


def _refine_keys(
    feeds: DataFrame, rows: DataFrame, positions: Column, is_accepted: Column
) -> DataFrame:
    """Add or remove the first accepted column of ``positions`` in each feed's key, repeating until no key changes."""
    position = F.col("position")
    reduced_key = F.when(
        F.array_contains("key", position), F.array_remove("key", position)
    )
    active_feeds = feeds
    while True:
        candidates = active_feeds.select(
            "*", F.posexplode(positions).alias("order", "position")
        )
        candidates = candidates.withColumn(
            "tried", reduced_key.otherwise(F.array_append("key", position))
        )
        active_feeds = checkpoint(
            _score_candidate_keys(candidates, rows)
            .filter(is_accepted)
            .groupBy(*feeds.drop("key", "clashing").columns)
            .agg(
                F.min_by("tried", "order").alias("key"),
                F.min_by("left", "order").alias("clashing"),
            )
        )
        if active_feeds.isEmpty():
            return feeds
        feeds = feeds.join(active_feeds, "feed", "left_anti").unionByName(active_feeds)


def _score_candidate_keys(candidates: DataFrame, rows: DataFrame) -> DataFrame:
    """Count the conflicts that remain under each candidate key in ``tried``.

    Adds a ``left`` struct with the number of ``rows`` that conflict with an earlier row and of conflicting ``pairs``.
    """
    size = F.col("size").cast("double")
    return (
        rows.join(broadcast_if_small(candidates), "feed")
        .groupBy(
            *candidates.columns,
            F.xxhash64(
                F.when(F.col("by_file"), F.col("file")), _hash_values_at("tried")
            ),
        )
        .agg(F.count_distinct(F.xxhash64("values")).alias("size"))
        .groupBy(*candidates.columns)
        .agg(
            F.struct(
                F.sum(size - 1).alias("rows"),
                F.sum(size * (size - 1) / 2).alias("pairs"),
            ).alias("left")
        )
    )


def _hash_values_at(positions_col: str) -> Column:
    return F.xxhash64(
        F.transform(positions_col, lambda position: F.get("values", position - 1))
    )
