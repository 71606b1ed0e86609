"""SCD Type 1 merges: an incoming row overwrites the target rows with its key, or is inserted if none match.

Key uniqueness is not enforced. Target rows with duplicate keys are all updated and retained, a key
containing a null never matches, and rows are never deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedock.functions.columns import (
    changed_columns,
    quoted_col,
    columns,
    has_non_null_key,
    matching_names,
    select_columns,
    row_digest,
    row_struct,
)
from lakedock.model import LINE_ID, LINE_ORDER
from lakedock.operators.staged import (
    INCOMING,
    check_single_matches,
    require_columns,
    with_incoming,
)
from lakedock.skew import (
    COPIES_PER_TASK,
    KeyedOrder,
    broadcast_if_small,
    skew_join,
    prepare_join_side,
    repeated,
    split_by_keys,
)


def upsert(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str], *, guard: bool = True
) -> DataFrame:
    """Upsert ``incoming`` into ``target`` and return the merged result.

    With ``guard``, raise if multiple incoming rows match one target row; disable it when keys are
    known to be unique.

    Matching target rows are first counted per key using only the key columns, and the incoming row is
    replicated that many times. Full target rows are shuffled only if the matched and unmatched key sets
    are both too large to broadcast.
    """
    require_columns(keys, "key")
    if guard:
        check_single_matches(target, incoming, keys)
    target_keys = select_columns(target, keys)
    incoming = select_columns(incoming, target.columns)
    matches_by_key = skew_join(
        target_keys, select_columns(incoming, keys).distinct(), keys, "left_semi"
    ).groupBy(*columns(keys))
    matched_keys = prepare_join_side(
        matches_by_key.agg(F.count("*").alias("_times")), reused=True
    )
    match_counts = (
        matched_keys.rows
        if matched_keys.is_broadcast
        else broadcast_if_small(matched_keys.rows.filter("_times > 1"))
    )

    _, unmatched_target = split_by_keys(target, matched_keys, keys)
    upserts = skew_join(incoming, match_counts, keys, "left").withColumn(
        "_times", F.coalesce("_times", F.lit(1))
    )
    has_hot_keys = not match_counts.filter(F.col("_times") > COPIES_PER_TASK).isEmpty()
    return unmatched_target.unionByName(repeated(upserts, "_times", has_hot_keys))


def build_change_feed(
    target: DataFrame, staged: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Classify each staged line as insert, update or unchanged, as if the lines were applied sequentially.

    Each line is compared with the previous line for the same key. A key's first line is compared with
    all target rows for that key.
    """
    value_cols = [name for name in target.columns if name not in keys]
    id_cols = [*LINE_ID, *columns(keys)]
    keyed_lines = staged.filter(has_non_null_key(keys))
    subsequent_lines = (
        KeyedOrder(keyed_lines, keys, LINE_ORDER)
        .previous(
            keyed_lines.dropDuplicates(LINE_ID), "_before", row_struct(target.columns)
        )
        .filter("_before IS NOT NULL")
        .select(*id_cols, changed_columns("_before", value_cols).alias("changed_cols"))
    )

    first_line_expr = F.min_by(
        row_struct(staged.columns), row_struct(LINE_ORDER)
    ).alias("_line")
    first_lines = (
        keyed_lines.groupBy(*columns(keys)).agg(first_line_expr).select("_line.*")
    )
    change_flags = {
        name: F.bool_or(~quoted_col(name).eqNullSafe(F.col(INCOMING)[name]))
        for name in value_cols
    }
    target_diffs = (
        with_incoming(target, first_lines, keys, "inner")
        .groupBy(*columns(keys))
        .agg(matching_names(change_flags).alias("changed_cols"))
    )
    first_lines = first_lines.select(*id_cols).join(target_diffs, list(keys), "left")
    null_key_lines = staged.filter(~has_non_null_key(keys)).select(*id_cols).distinct()

    changed_cols = F.col("changed_cols")
    action = (
        F.when(changed_cols.isNull(), "insert")
        .when(F.size(changed_cols) > 0, "update")
        .otherwise("unchanged")
    )
    return (
        subsequent_lines.unionByName(first_lines)
        .unionByName(null_key_lines, allowMissingColumns=True)
        .select(
            *id_cols,
            action.alias("action"),
            F.coalesce(changed_cols, F.array()).alias("changed_cols"),
        )
    )


def find_duplicate_keys(
    target: DataFrame, staged: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys duplicated within a single file. They are ``fatal`` if they also exist in the target."""
    duplicates = (
        staged.filter(has_non_null_key(keys))
        .select(*LINE_ID, *columns(keys), row_digest(target).alias("_variant"))
        .distinct()
        .groupBy("file_id", *columns(keys))
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_no").alias("first_line_no"),
            F.count_distinct("_variant").alias("variants"),
        )
        .filter("line_count > 1")
    )
    target_counts = target.groupBy(*columns(keys)).agg(
        F.count("*").alias("target_rows")
    )
    target_rows = F.zeroifnull(F.col(INCOMING)["target_rows"])
    return with_incoming(duplicates, target_counts, keys).select(
        *columns(duplicates.columns),
        target_rows.alias("target_rows"),
        (target_rows > 0).alias("fatal"),
    )
