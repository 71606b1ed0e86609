"""SCD Type 2 merges: a change in a tracked column expires the current row and inserts a new version.

Current rows are identified by ``is_current``, regardless of their dates. Multiple current rows for a
key are evaluated independently. Changes that affect only untracked columns are ignored, keys containing
a null never match, and keys absent from the source are left unchanged. Historical versions are never
joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.functions.columns import (
    changed_columns,
    quoted_col,
    columns,
    differs_from,
    has_non_null_key,
    select_columns,
    row_struct,
)
from lakedock.operators.staged import (
    INCOMING,
    check_single_matches,
    require_columns,
    find_unmatched_rows,
    with_incoming,
)
from lakedock.skew import KeyedOrder

AUDIT_COLUMNS = ["effective_date", "end_date", "is_current"]


def open_versions(df: DataFrame, effective_date: Column) -> DataFrame:
    """Add audit columns that mark each row as the current version from ``effective_date``."""
    return df.withColumns(
        {
            "effective_date": effective_date,
            "end_date": F.lit(None).cast("timestamp_ntz"),
            "is_current": F.lit(True),
        }
    )


def expire_changed_rows(
    target: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    *,
    guard: bool = True,
) -> DataFrame:
    """Return the target, expiring each current row that differs from the incoming version of its key.

    ``versions`` comes from ``open_versions``. An expired row's end date is its successor's effective date.
    With ``guard``, raise if multiple versions match one current row; disable it if keys are known to be unique.
    """
    require_columns(tracked_cols, "tracked")
    if guard:
        check_single_matches(target.filter("is_current"), versions, keys)
    versions = select_columns(versions, [*keys, *tracked_cols, "effective_date"])
    closed_at = F.when(
        differs_from(INCOMING, tracked_cols), F.col(INCOMING)["effective_date"]
    )
    return _close_current_rows(target, versions, keys, closed_at)


def merge(
    target: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    *,
    guard: bool = True,
) -> DataFrame:
    """Apply one load: run ``expire_changed_rows``, then insert versions whose key has no current row left."""
    expired = expire_changed_rows(target, versions, keys, tracked_cols, guard=guard)
    return expired.unionByName(
        _new_or_changed_versions(
            select_columns(versions, target.columns), target, keys, tracked_cols
        )
    )


def replay(
    target: DataFrame,
    versions: DataFrame,
    order: KeyedOrder,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Apply all ``versions`` in a single pass, equivalent to merging them one at a time in ``order``.

    After any merge, all current rows for a key have that merge's tracked values, so only the first
    version per key needs to be compared with the target. Each later version inserts a row and expires
    the current ones if and only if it differs from the previous version.
    """
    require_columns(tracked_cols, "tracked")
    keys = order.keys
    next_start = F.col("_next_start")
    changes = order.runs(
        versions.filter(has_non_null_key(keys)), tracked_cols, "effective_date"
    )
    changes = changes.withColumns(
        {"end_date": next_start, "is_current": next_start.isNull()}
    )
    first, later = (
        select_columns(changes.filter(condition), target.columns)
        for condition in ("_is_first", "NOT _is_first")
    )

    compared = select_columns(
        first, [*keys, *tracked_cols, "effective_date", "end_date"]
    )
    incoming = F.col(INCOMING)
    closed_at = F.when(
        differs_from(INCOMING, tracked_cols), incoming["effective_date"]
    ).otherwise(incoming["end_date"])
    return (
        _close_current_rows(target, compared, keys, closed_at)
        .unionByName(_new_or_changed_versions(first, target, keys, tracked_cols))
        .unionByName(later)
        .unionByName(
            select_columns(versions.filter(~has_non_null_key(keys)), target.columns)
        )
    )


def find_missing_versions(
    target: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return versions whose key has no current row, classified by ``kind``: null_key, returning or new."""
    target_keys = target.groupBy(*columns(keys)).agg(
        F.bool_or("is_current").alias("_has_current")
    )
    kind = (
        F.when(~has_non_null_key(keys), "null_key")
        .when(F.col(INCOMING).isNull(), "new")
        .otherwise("returning")
    )
    return (
        with_incoming(versions, target_keys, keys)
        .filter(f"{INCOMING}._has_current IS NOT TRUE")
        .select(*columns(target.columns), kind.alias("kind"))
    )


def find_late_versions(
    target: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return late-arriving versions that would expire a current row before its effective date."""
    value = row_struct(tracked_cols)
    key_stats = F.col(INCOMING)
    current = target.filter("is_current").groupBy(*columns(keys))
    bounds = F.min(value).alias("_low"), F.max(value).alias("_high")
    current = current.agg(F.max("effective_date").alias("_since"), *bounds)
    is_late = (F.col("effective_date") < key_stats["_since"]) & (
        (value != key_stats["_low"]) | (value != key_stats["_high"])
    )
    return (
        with_incoming(versions, current, keys, "inner").filter(is_late).drop(INCOMING)
    )


def find_changed_rows(
    target: DataFrame,
    staged: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the current rows that a load would expire, with the source line and changed columns.

    ``staged`` must have one line per key.
    """
    return (
        with_incoming(target.filter("is_current"), staged, keys, "inner")
        .filter(differs_from(INCOMING, tracked_cols))
        .select(
            *columns(keys),
            "effective_date",
            f"{INCOMING}.file_id",
            f"{INCOMING}.line_no",
            changed_columns(INCOMING, tracked_cols).alias("changed_cols"),
        )
    )


def find_untracked_changes(
    target: DataFrame,
    staged: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return current rows where only untracked columns changed, with the existing and ignored incoming values."""
    untracked_cols = [
        name
        for name in target.columns
        if name not in (*keys, *tracked_cols, *AUDIT_COLUMNS)
    ]
    value_cols = []
    for name in untracked_cols:
        value_cols += [
            quoted_col(name).alias(f"kept_{name}"),
            F.col(INCOMING)[name].alias(f"lost_{name}"),
        ]
    return (
        with_incoming(target.filter("is_current"), staged, keys, "inner")
        .filter(
            ~differs_from(INCOMING, tracked_cols)
            & differs_from(INCOMING, untracked_cols)
        )
        .select(*columns(keys), "effective_date", *value_cols)
    )


def _close_current_rows(
    target: DataFrame, versions: DataFrame, keys: Sequence[str], closed_at: Column
) -> DataFrame:
    """Expire the current rows for which ``closed_at``, an expression over the incoming version, is not null."""
    current = with_incoming(target.filter("is_current"), versions, keys).withColumns(
        {
            "end_date": F.coalesce(closed_at, "end_date"),
            "is_current": closed_at.isNull(),
        }
    )
    return target.filter("is_current IS NOT TRUE").unionByName(current.drop(INCOMING))


def _new_or_changed_versions(
    versions: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return versions for which no current row has the same key and tracked values."""
    matched = with_incoming(
        target.filter("is_current"),
        select_columns(versions, [*keys, *tracked_cols]),
        keys,
        "inner",
    )
    return find_unmatched_rows(
        versions, matched.filter(~differs_from(INCOMING, tracked_cols)), keys
    )
