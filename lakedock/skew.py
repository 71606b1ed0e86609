"""Skew-resistant windows, joins and deduplication that stay parallel in the presence of hot keys."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lakedock.functions.columns import (
    LOSSLESS_JSON_OPTIONS,
    columns,
    bisect_right,
    select_columns,
    row_struct,
)
from lakedock.session import checkpoint, shuffle_partitions

# Target rows per slice. Slices grow larger if there would otherwise be too many per shuffle partition.
ROWS_PER_SLICE_SETTING = "spark.lakedock.minRowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 5_000
SLICES_PER_PARTITION = 16

COPIES_PER_TASK = 1_000
MAX_BROADCAST_BYTES = 64 << 20
# Spark's estimates are based on file size. Assume the uncompressed rows are up to this many times larger.
_COMPRESSION_RATIO = 16

_SLICE = "_slice"
_GROUP = "_group"
_CARRY = "_carry"
_UNWANTED = "_unwanted"
_ALL_PARTITIONS = 2**31 - 1


class KeyedOrder:
    """Ordered window functions per key that spread hot keys across multiple tasks.

    A key that occurs more than once in a small sample is hot, and its sampled rows become the boundaries
    that split it into slices. The window is partitioned by key and slice. Hot keys are also aggregated to
    one row per slice, which is used to carry state across slice boundaries. The sample affects only the
    partitioning, never the result.

    The methods accept any DataFrame with the key and order columns, so the boundaries can be sampled from
    a cheap scan and applied to a derived DataFrame. Nulls sort first, and null keys compare equal.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)
        self._position = row_struct([*keys, *order])
        key_hash = F.xxhash64(*columns(keys))
        positions = rows.select(
            key_hash.alias("key_hash"), self._position.alias("position")
        )

        sample = _sample_slice_boundaries(positions)
        hot_hashes = {
            key
            for key, count in Counter(row.key_hash for row in sample).items()
            if count > 1
        }
        bounds = [row.position for row in sample if row.key_hash in hot_hashes]
        self.cut_count = len(bounds)
        if bounds:
            schema = ArrayType(positions.schema["position"].dataType)
            self._cuts = F.sort_array(
                F.from_json(
                    F.lit(f"[{','.join(bounds)}]"), schema, LOSSLESS_JSON_OPTIONS
                )
            )
            self._is_hot = key_hash.isin(hot_hashes)

    def numbered(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self.running_totals(rows, {name: F.lit(1)})

    def running_totals(
        self, rows: DataFrame, amounts: Mapping[str, Column]
    ) -> DataFrame:
        """Add the cumulative sum of each amount per key, including the current row. Nulls count as 0."""
        window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        result = self._sliced(rows).withColumns(
            {
                name: F.sum(F.zeroifnull(amount)).over(window)
                for name, amount in amounts.items()
            }
        )
        if not self.cut_count:
            return result.drop(_SLICE)
        sums = self._hot_slices(self._sliced(rows)).agg(
            *(F.sum(col).alias(name) for name, col in amounts.items())
        )
        carry = F.struct(
            *(F.sum(name).over(self._other_slices()).alias(name) for name in amounts)
        )
        totals = {
            name: F.col(name) + F.zeroifnull(F.col(_CARRY)[name]) for name in amounts
        }
        return (
            self._with_carry(result, sums.withColumn(_CARRY, carry))
            .withColumns(totals)
            .drop(_CARRY)
        )

    def previous(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the last non-null ``value`` from the preceding rows with the same key."""
        sliced = self._sliced(rows)
        preceding = self._within_slice().rowsBetween(Window.unboundedPreceding, -1)
        result = sliced.withColumn(
            name, F.last(value, ignorenulls=True).over(preceding)
        )
        if not self.cut_count:
            return result.drop(_SLICE)
        latest = self._hot_slices(sliced).agg(
            F.max_by(value, F.when(value.isNotNull(), self._position)).alias(name)
        )
        carry_df = latest.withColumn(
            _CARRY, F.last(name, ignorenulls=True).over(self._other_slices())
        )
        return (
            self._with_carry(result, carry_df)
            .withColumn(name, F.coalesce(name, _CARRY))
            .drop(_CARRY)
        )

    def runs(
        self, rows: DataFrame, compare_cols: Sequence[str], start: str
    ) -> DataFrame:
        """Return the first row of each run of consecutive rows with equal ``compare_cols``.

        ``_is_first`` flags a key's first run, and ``_next_start`` is the non-null ``start`` of the next run,
        if any. The input is read and shuffled once, eagerly.
        """
        value = row_struct(compare_cols)
        window = self._within_slice()
        run_starts = checkpoint(
            self._sliced(rows)
            .withColumn("_before", F.lag(value).over(window))
            .filter(~value.eqNullSafe(F.col("_before")))
            .withColumns(
                {
                    "_is_first": F.col("_before").isNull(),
                    "_next_start": F.lead(start).over(window),
                }
            )
            .drop("_before")
        )
        if not self.cut_count:
            return run_starts.drop(_SLICE)

        # Slices were processed independently, so a run that crosses a boundary has a start row on both sides.
        first_run = F.when(
            F.col("_is_first"),
            F.struct(value.alias("value"), F.col(start).alias("start"), "_next_start"),
        )
        continues_run = F.col("_before").eqNullSafe(F.col("_opening.value"))
        first_new_start = F.when(
            continues_run, F.col("_opening._next_start")
        ).otherwise(F.col("_opening.start"))
        carry = F.struct(
            F.col("_before").isNotNull().alias("follows"),
            continues_run.alias("continues"),
            F.last(first_new_start, ignorenulls=True)
            .over(self._other_slices(later=True))
            .alias("next_start"),
        )
        carry_df = checkpoint(
            self._hot_slices(run_starts)
            .agg(
                F.min(first_run).alias("_opening"),
                F.max_by(value, self._position).alias("_closing"),
            )
            .withColumn("_before", F.last("_closing").over(self._other_slices()))
            .select(_GROUP, _SLICE, carry.alias(_CARRY))
        )
        return (
            self._with_carry(run_starts, carry_df)
            .filter(f"NOT _is_first OR {_CARRY}.continues IS NOT TRUE")
            .withColumn(
                "_is_first", F.expr(f"_is_first AND {_CARRY}.follows IS NOT TRUE")
            )
            .withColumn(
                "_next_start", F.coalesce("_next_start", f"{_CARRY}.next_start")
            )
            .drop(_CARRY)
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add the slice index. For hot keys, a binary search counts the boundaries at or before the row."""
        if not self.cut_count:
            return rows.withColumn(_SLICE, F.lit(0))
        slice_index = bisect_right(self._cuts, self.cut_count, self._position)
        return rows.withColumn(_SLICE, F.when(self._is_hot, slice_index).otherwise(0))

    def _hot_slices(self, sliced: DataFrame) -> GroupedData:
        """Group hot-key rows by key and slice. This yields fewer than two groups per boundary."""
        return sliced.filter(self._is_hot).groupBy(
            row_struct(self.keys).alias(_GROUP), _SLICE
        )

    def _with_carry(self, sliced: DataFrame, carry_df: DataFrame) -> DataFrame:
        carry_df = broadcast_if_small(carry_df.select(_GROUP, _SLICE, _CARRY))
        return (
            sliced.withColumn(_GROUP, row_struct(self.keys))
            .join(carry_df, [_GROUP, _SLICE], "left")
            .drop(_GROUP, _SLICE)
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*columns(self.keys), _SLICE).orderBy(
            *columns(self.order)
        )

    @staticmethod
    def _other_slices(later: bool = False) -> WindowSpec:
        """Return a window over a key's earlier or later slices, ordered so that the nearest is last."""
        order = F.desc(_SLICE) if later else F.asc(_SLICE)
        return (
            Window.partitionBy(_GROUP)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )


def _sample_slice_boundaries(positions: DataFrame) -> list[Row]:
    """Collect a random sample with positions as JSON. Its size is capped by configuration, whatever the input size."""
    spark = positions.sparkSession
    rows_per_slice = int(
        spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE))
    )
    max_slices = SLICES_PER_PARTITION * shuffle_partitions(spark)
    return (
        positions.sample(1 / rows_per_slice, seed=0)
        .withColumn("draw", F.rand(seed=1 << 32) * max_slices)
        .groupBy(F.floor("draw"))
        .agg(F.min_by(F.struct("key_hash", "position"), "draw").alias("drawn"))
        .select(
            "drawn.key_hash",
            F.to_json("drawn.position", LOSSLESS_JSON_OPTIONS).alias("position"),
        )
        .collect()
    )


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a DataFrame with at most one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle.
    A side just aggregated by the join key is not reshuffled, which silently disables that optimization.
    A no-op coalesce makes Spark discard the known partitioning. Small sides are still broadcast.
    """
    return rows.join(lookup_df.coalesce(_ALL_PARTITIONS), list(keys), how)


def join_large_rows(
    rows: DataFrame, wide_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join narrow ``rows`` to a DataFrame with one large row per key, salting hot keys.

    AQE detects skew from a join's input size, so it misses the output skew that arises when many narrow
    rows share a key and a single task writes a copy of the large row for each.
    """
    keys = list(keys)
    num_salts = F.ceil(F.count("*") / COPIES_PER_TASK).alias("_salts")
    hot_keys = rows.groupBy(*columns(keys)).agg(num_salts).filter("_salts > 1")
    if hot_keys.isEmpty():
        return wide_df.join(rows, keys)
    salted = skew_join(rows, hot_keys, keys).withColumn(
        "_salt", F.pmod(F.xxhash64(*columns(rows.columns)), "_salts")
    )
    replicated = wide_df.join(hot_keys, keys).select(
        *columns(wide_df.columns), F.expr("explode(sequence(0, _salts - 1)) AS _salt")
    )
    replicated = replicated.repartition(
        shuffle_partitions(rows.sparkSession), *columns(keys), "_salt"
    )
    hot_joined = (
        replicated.hint("shuffle_hash")
        .join(salted, [*keys, "_salt"])
        .drop("_salt", "_salts")
    )
    return wide_df.join(skew_join(rows, hot_keys, keys, "left_anti"), keys).unionByName(
        hot_joined
    )


def repeated(rows: DataFrame, times: str, is_skewed: bool) -> DataFrame:
    """Repeat each row by its ``times`` column. If ``is_skewed``, spread counts above COPIES_PER_TASK across tasks."""

    def explode_range(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    count = F.col(times)
    if is_skewed:
        hot_rows = rows.filter(count > COPIES_PER_TASK).withColumn(
            "_part", explode_range(F.ceil(count / COPIES_PER_TASK))
        )
        parts = hot_rows.repartition(
            shuffle_partitions(rows.sparkSession), *columns(hot_rows.columns)
        )
        parts = parts.withColumn(
            times,
            F.least(F.lit(COPIES_PER_TASK), count - F.col("_part") * COPIES_PER_TASK),
        )
        rows = rows.filter(count <= COPIES_PER_TASK).unionByName(parts.drop("_part"))
    return rows.withColumn(times, explode_range(count)).drop(times)


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, however late duplicates arrive. Rows with equal ``key_cols`` must be identical.

    In streaming, Spark shuffles all duplicates of a row to one task, so each Arrow batch is deduplicated first.
    """
    key_cols = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "_place", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("_place", "min")])
            yield batch.take(first_indices["_place_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_cols
    )


class JoinSide(NamedTuple):
    rows: DataFrame
    is_broadcast: bool


def prepare_join_side(rows: DataFrame, *, reused: bool = False) -> JoinSide:
    """Add a broadcast hint to a join side if it is small enough; otherwise it is shuffled as usual.

    Spark overestimates the output of joins and aggregations, and would shuffle the large side before learning
    the actual size. So unless the estimate is already small, the rows are checkpointed and measured. Rows that
    are ``reused`` by several jobs are always checkpointed.
    """
    if is_broadcastable(rows):
        return JoinSide(F.broadcast(checkpoint(rows) if reused else rows), True)
    rows = checkpoint(rows)
    row_bytes = F.octet_length(row_struct(rows.columns).cast("string")) + 16 * len(
        rows.columns
    )
    (total_bytes,) = rows.agg(F.zeroifnull(F.sum(row_bytes))).first()
    return (
        JoinSide(F.broadcast(rows), True)
        if total_bytes <= MAX_BROADCAST_BYTES
        else JoinSide(rows, False)
    )


def broadcast_if_small(rows: DataFrame, *, reused: bool = False) -> DataFrame:
    """Return the DataFrame with a broadcast hint if it is small enough. See ``prepare_join_side``."""
    return prepare_join_side(rows, reused=reused).rows


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast, based only on Spark's size estimate."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes * _COMPRESSION_RATIO <= MAX_BROADCAST_BYTES


def split_by_keys(
    rows: DataFrame, wanted: JoinSide, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those matching the distinct keys in ``wanted`` and the rest. Keys with a null never match.

    If ``wanted`` is too large to broadcast, as with a full extract, the unmatched keys are computed from the key
    columns alone. Full rows are shuffled only if those keys are also too large to broadcast.
    """
    matched, unmatched = (
        skew_join(rows, wanted.rows, keys, how) for how in ("left_semi", "left_anti")
    )
    if not wanted.is_broadcast:
        excluded = prepare_join_side(
            select_columns(unmatched, keys)
            .distinct()
            .select(row_struct(keys).alias(_UNWANTED))
        )
        if excluded.is_broadcast:
            is_excluded = row_struct(keys) == F.col(_UNWANTED)
            matched, unmatched = (
                rows.join(excluded.rows, is_excluded, how)
                for how in ("left_anti", "left_semi")
            )
    return select_columns(matched, rows.columns), select_columns(
        unmatched, rows.columns
    )


def with_sequential_ids(
    rows: DataFrame, name: str, after: int
) -> tuple[DataFrame, int]:
    """Checkpoint and add consecutive IDs from ``after + 1`` without a shuffle. Return the rows and the last ID."""
    rows = checkpoint(
        rows.withColumns(
            {"_task": F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    # Collects only one row per task.
    tasks = (
        rows.groupBy("_task")
        .agg(F.min(name).alias("first"), F.count("*").alias("size"))
        .collect()
    )
    last_ids = list(accumulate((task.size for task in tasks), initial=after))
    offsets = {
        "_task": pa.array([task["_task"] for task in tasks], pa.int32()),
        "_shift": pa.array(
            [last_id + 1 - task.first for task, last_id in zip(tasks, last_ids)],
            pa.int64(),
        ),
    }
    with_offsets = rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(pa.table(offsets))), "_task"
    )
    return (
        with_offsets.withColumn(name, F.col(name) + F.col("_shift")).drop(*offsets),
        last_ids[-1],
    )
