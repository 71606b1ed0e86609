"""Detect which files would fail if merged sequentially into a target table.

As in a SQL MERGE, an entire file fails if it has duplicate rows for a key that already exists in the
target. A key either exists initially or is inserted by the first passing file that contains it, and is
never removed. One file's outcome can therefore depend on another's, but only through keys that are
duplicated within some file.

The algorithm operates on *claims*: one row per such key and file containing it. ``_repeats`` marks keys
duplicated in that file, and ``_passed`` marks files known to pass. Existing target keys belong to file 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakedock.functions.columns import (
    quoted_col,
    columns,
    has_non_null_key,
    select_columns,
)
from lakedock.session import checkpoint
from lakedock.skew import broadcast_if_small, skew_join
from lakedock.sources.storage import scratch_table

# A file's sequence number in the load order: positive, and higher for later files.
LOAD_NO = "_load_no"

CLAIMS_PER_TASK = 200_000

# Each file has either failed on a conflicting key, passed, or is still unresolved.
_VERDICT_SCHEMA = pa.schema(
    [(LOAD_NO, pa.int64()), ("clashing_key", pa.string()), ("_passes", pa.bool_())]
)


def find_duplicate_keys_per_file(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each fully non-null key that is duplicated within a file, with that file's LOAD_NO."""
    counts = (
        rows.where(has_non_null_key(keys))
        .groupBy(*columns(keys), LOAD_NO)
        .agg(F.count("*").alias("_rows"))
    )
    return counts.where("_rows > 1").drop("_rows")


def find_conflicting_files(
    rows: DataFrame, repeats: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the LOAD_NO and one ``clashing_key`` (as a string) for each file in ``rows`` that would fail.

    ``repeats`` contains each file's duplicate keys, and ``target`` contains the rows before the merge.

    Files without duplicate keys always pass, so joins determine which keys they and the target contribute.
    The other files are resolved iteratively, range-partitioned by load order. Each iteration resolves the whole
    first partition, plus any file that does not depend on an unresolved file in an earlier partition. Few claims
    carry over to the next iteration.
    """
    claims = _build_key_claims(rows, repeats, target, keys)
    failed = []
    with ExitStack() as stack:
        while True:
            # Use a scratch table: a checkpoint would retain Spark's size estimate, which each iteration's joins square.
            claims = stack.enter_context(scratch_table(rows.sparkSession, claims))
            num_partitions = (
                math.ceil(claims.where("NOT _passed").count() / CLAIMS_PER_TASK) or 1
            )
            outcomes = checkpoint(
                _resolve_sequentially(_get_pending_claims(claims, keys), num_partitions)
            )
            failed.append(outcomes.where("clashing_key IS NOT NULL").drop("_passes"))
            if num_partitions == 1:
                break
            claims = _filter_unresolved_claims(claims, outcomes, keys)
    # A single partition yields at most CLAIMS_PER_TASK small rows, so it is safe to broadcast.
    return (
        F.broadcast(failed[0])
        if len(failed) == 1
        else broadcast_if_small(reduce(DataFrame.unionByName, failed))
    )


def _build_key_claims(
    rows: DataFrame, repeats: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    all_keys = select_columns(rows, [*keys, LOAD_NO]).unionByName(
        select_columns(target, keys).withColumn(LOAD_NO, F.lit(0))
    )
    return (
        skew_join(all_keys, select_columns(repeats, keys).distinct(), keys, "left_semi")
        .groupBy(*columns(keys), LOAD_NO)
        .agg((F.count("*") > 1).alias("_repeats"))
        .join(
            repeats.select(LOAD_NO, F.lit(False).alias("_passed")).distinct(),
            LOAD_NO,
            "left",
        )
        .withColumn("_passed", F.col("_passed").isNull())
    )


def _get_pending_claims(claims: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the claims of unresolved files, with each key's first file and whether it is known to exist already.

    Only keys that create dependencies between unresolved files need their own row. A file's other claims are
    collapsed to one row per combination of flags, so a large file cannot overload a task.
    """
    load_no = F.col(LOAD_NO)
    key_stats = claims.groupBy(*columns(keys)).agg(
        F.count("*").alias("_files"),
        F.min(load_no).alias("_first"),
        F.min(F.when(F.col("_passed"), load_no)).alias("_first_passed"),
    )
    key_json = F.to_json(
        F.struct(*(quoted_col(key).cast("string").alias(key) for key in keys))
    )
    key_exists = (F.col("_first_passed") < load_no).eqNullSafe(True)
    shared_key = F.when(~key_exists & (F.col("_files") > 1), key_json)
    return (
        skew_join(claims.where("NOT _passed"), key_stats, keys)
        .groupBy(
            LOAD_NO,
            F.col("_repeats").alias("repeats"),
            key_exists.alias("is_held"),
            shared_key.alias("link"),
        )
        .agg(F.min(key_json).alias("key"), F.min("_first").alias("first_file"))
        .drop("link")
    )


def _resolve_sequentially(pending_claims: DataFrame, num_partitions: int) -> DataFrame:
    """Return one outcome per file. Files depend on earlier ones, so each partition is processed in load order."""

    def resolve_files(
        claims: Iterator[dict],
    ) -> Iterator[tuple[int, str | None, bool | None]]:
        inserted, unresolved, range_start = set(), set(), None
        for load_no, group in groupby(claims, itemgetter(LOAD_NO)):
            range_start, file_claims = range_start or load_no, list(group)
            duplicates = [claim for claim in file_claims if claim["repeats"]]
            if conflicts := [
                claim["key"]
                for claim in duplicates
                if claim["is_held"] or claim["key"] in inserted
            ]:
                yield load_no, min(conflicts), False
            elif any(
                claim["first_file"] < range_start or claim["key"] in unresolved
                for claim in duplicates
            ):
                unresolved.update(claim["key"] for claim in file_claims)
                yield load_no, None, None
            else:
                inserted.update(claim["key"] for claim in file_claims)
                yield load_no, None, True

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        outcomes = resolve_files(
            claim for batch in batches for claim in batch.to_pylist()
        )
        yield pa.RecordBatch.from_struct_array(
            pa.array(outcomes, pa.struct(_VERDICT_SCHEMA))
        )

    sorted_claims = pending_claims.repartitionByRange(
        num_partitions, LOAD_NO
    ).sortWithinPartitions(LOAD_NO)
    return sorted_claims.mapInArrow(
        resolve_partition, from_arrow_schema(_VERDICT_SCHEMA)
    )


def _filter_unresolved_claims(
    claims: DataFrame, outcomes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep claims on keys duplicated in unresolved files. Only the earliest passing file is needed for each key."""
    claims = (
        skew_join(claims, outcomes, [LOAD_NO], "left")
        .where("_passes IS NOT FALSE")
        .withColumn("_passed", F.expr("_passed OR _passes IS TRUE"))
    )
    unresolved_keys = select_columns(
        claims.where("_repeats AND NOT _passed"), keys
    ).distinct()
    return (
        skew_join(claims, unresolved_keys, keys, "left_semi")
        .groupBy(
            *columns(keys),
            "_passed",
            F.when(~F.col("_passed"), F.col(LOAD_NO)).alias("_file"),
        )
        .agg(F.min(LOAD_NO).alias(LOAD_NO), F.bool_or("_repeats").alias("_repeats"))
        .drop("_file")
    )
