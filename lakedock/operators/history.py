"""Query, audit and repair loaded tables. Loads do not enforce key or validity interval constraints."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedock.functions.columns import (
    quoted_col,
    columns,
    has_non_null_key,
    select_columns,
    row_digest,
    row_struct,
)
from lakedock.functions.times import timestamp_literal
from lakedock.session import checkpoint
from lakedock.skew import KeyedOrder, skew_join


def audit_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of key violations. In a history table, only current rows count as live."""
    is_live = F.col("is_current") if "is_current" in df.columns else F.lit(True)
    has_key = has_non_null_key(keys)
    return (
        df.groupBy(*columns(keys))
        .agg(F.count("*").alias("_rows"), F.count_if(is_live).alias("_live"))
        .agg(
            F.zeroifnull(F.sum("_rows")).alias("total_rows"),
            F.zeroifnull(F.sum(F.when(~has_key, F.col("_rows")))).alias(
                "null_key_rows"
            ),
            F.count_if(has_key).alias("distinct_keys"),
            F.count_if(has_key & (F.col("_live") > 1)).alias("repeated_keys"),
            F.count_if(has_key & (F.col("_live") == 0)).alias("keys_without_live_row"),
        )
    )


def audit_history(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the version history errors left by interrupted or concurrent loads, per key."""
    versions = history.filter(has_non_null_key(keys)).withColumn(
        "_is_open", F.col("end_date").isNull()
    )
    order_cols = ["effective_date", "_is_open", "end_date"]
    intervals = versions.groupBy(*columns(keys), *order_cols).agg(
        F.count("*").alias("_rows"), F.count_if("is_current").alias("_current")
    )
    # When rows share an interval, compare the first with the previous interval and the rest with each other.
    error_exprs = {
        "gaps": "if(_before.end_date < effective_date, 1, 0) + if(end_date < effective_date, _rows - 1, 0)",
        "overlap_count": """
            if(_before._is_open OR _before.end_date > effective_date, 1, 0)
            + if(_is_open OR end_date > effective_date, _rows - 1, 0)
        """,
        "backward_rows": "if(end_date < effective_date, _rows, 0)",
        "flag_errors": "if(_is_open, _rows - _current, _current)",
    }
    return (
        KeyedOrder(versions, keys, order_cols)
        .previous(intervals, "_before", F.struct("_is_open", "end_date"))
        .groupBy(*columns(keys))
        .agg(
            F.sum("_rows").alias("versions"),
            F.sum("_current").alias("current_rows"),
            *(F.sum(F.expr(expr)).alias(name) for name, expr in error_exprs.items()),
        )
        .withColumn(
            "sound", (F.col("current_rows") == 1) & (F.greatest(*error_exprs) == 0)
        )
    )


def repair_history(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate the history and fix gaps, overlaps, inverted intervals and incorrect ``is_current`` flags.

    Each version ends when the next one begins. A key's last version is current if it was already current
    or had no end date; otherwise it stays closed. Among versions with the same effective date, a current
    one sorts last. Rows with a null key belong to no version chain and are returned unchanged.
    """
    versions = history.filter(has_non_null_key(keys)).withColumn(
        "_digest", row_digest(history)
    )
    fallback_end = F.when(
        F.expr("NOT is_current AND end_date IS NOT NULL"),
        F.greatest("effective_date", "end_date"),
    )
    repaired = (
        KeyedOrder(versions, keys, ["effective_date", "is_current", "_digest"])
        .runs(versions.distinct(), ["_digest"], "effective_date")
        .withColumn("end_date", F.coalesce("_next_start", fallback_end))
        .withColumn("is_current", F.col("end_date").isNull())
    )
    return select_columns(repaired, history.columns).unionByName(
        history.filter(~has_non_null_key(keys))
    )


def find_orphan_keys(
    df: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys referenced by ``df`` that have no current row in ``history``.

    Each has a ``referring_rows`` count and a ``status``: 'expired' if it has past versions, else 'unknown'.
    """
    referenced_keys = (
        df.filter(has_non_null_key(keys))
        .groupBy(*columns(keys))
        .agg(F.count("*").alias("referring_rows"))
    )
    history_keys = history.groupBy(*columns(keys)).agg(
        F.count_if("is_current").alias("_current_rows")
    )
    return (
        referenced_keys.join(history_keys, list(keys), "left")
        .filter(F.zeroifnull("_current_rows") == 0)
        .withColumn(
            "status",
            F.when(F.col("_current_rows").isNull(), "unknown").otherwise("expired"),
        )
        .drop("_current_rows")
    )


def as_of(history: DataFrame, keys: Sequence[str], timestamp: datetime) -> DataFrame:
    """Return the rows valid at ``timestamp``. ``valid_versions`` above 1 marks a key with overlapping versions."""
    ts = timestamp_literal(timestamp)
    valid = history.filter(
        (F.col("effective_date") <= ts)
        & (F.col("end_date").isNull() | (F.col("end_date") > ts))
    )
    valid = valid.drop("end_date", "is_current")
    ambiguous = (
        valid.groupBy(*columns(keys))
        .agg(F.count("*").alias("valid_versions"))
        .filter("valid_versions > 1")
    )
    return skew_join(valid, ambiguous, keys, "left").select(
        *columns(valid.columns),
        F.coalesce("valid_versions", F.lit(1)).alias("valid_versions"),
    )


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Enrich each fact with the effective_date and ``value_cols`` of the version valid at its ``time_col``.

    If several versions are valid, the latest effective_date takes precedence, then the smallest values
    with nulls last. To avoid a range join, facts are sorted into the key's version timeline and
    forward-filled from the preceding timeline entry.
    """
    timeline = (
        _build_version_timeline(history, keys, value_cols)
        .withColumnRenamed("_from", time_col)
        .withColumn("_is_fact", F.lit(False))
    )
    is_joinable = has_non_null_key([*keys, time_col])
    # Facts supply no fill values, so those with the same key and time can be split by input partition.
    fact_events = facts.filter(is_joinable).withColumns(
        {"_is_fact": F.lit(True), "_task": F.spark_partition_id()}
    )
    events = fact_events.unionByName(checkpoint(timeline), allowMissingColumns=True)
    return (
        KeyedOrder(events, keys, [time_col, "_is_fact", "_task"])
        .previous(events, "_valid", F.when(~F.col("_is_fact"), F.struct("_version")))
        .filter("_is_fact")
        .select(*columns(facts.columns), "_valid._version.*")
        .unionByName(facts.filter(~is_joinable), allowMissingColumns=True)
    )


def _build_version_timeline(
    history: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each key's interval boundaries, with the ``_version`` in effect from each boundary.

    Boundaries are numbered, so a version covers a range of indices. Exploding that range would be
    quadratic for a key with many overlapping versions. As in a segment tree, each version instead covers
    a few aligned blocks of 1, 2, 4, ... indices, and each boundary looks up the blocks that contain it.
    """
    key_cols = columns(keys)
    versions = history.filter(has_non_null_key(keys)).filter(
        "end_date IS NULL OR end_date > effective_date"
    )
    timestamps = versions.select(
        *key_cols, F.explode(F.array("effective_date", "end_date")).alias("_from")
    ).dropna()
    boundaries = checkpoint(
        KeyedOrder(timestamps, keys, ["_from"]).numbered(timestamps.distinct(), "_no")
    )
    boundary_counts = boundaries.groupBy(*key_cols).agg(F.count("*").alias("_edges"))

    intervals = skew_join(
        select_columns(
            versions, [*keys, "effective_date", "end_date", *value_cols]
        ).distinct(),
        boundary_counts,
        keys,
    )
    for date_col, index_col in (("effective_date", "_low"), ("end_date", "_high")):
        intervals = skew_join(
            intervals,
            boundaries.withColumnsRenamed({"_from": date_col, "_no": index_col}),
            [*keys, date_col],
            "left",
        )
    precedence = F.struct(
        -F.col("_low"),
        *(
            part
            for name in value_cols
            for part in (quoted_col(name).isNull(), quoted_col(name))
        ),
    )
    blocks = (
        intervals.withColumn("_high", F.coalesce("_high", F.col("_edges") + 1))
        .withColumn(
            "_level", F.expr("explode(sequence(0, length(bin(_high - _low)) - 1))")
        )
        .selectExpr(
            "*",
            "shiftright(_low - 1, _level) + 1 AS _first",
            "shiftright(_high, _level) - 1 AS _last",
        )
        .filter("_first <= _last")
        .withColumn("_block", F.expr("explode(array_distinct(array(_first, _last)))"))
        .groupBy(*key_cols, "_level", "_block")
        .agg(
            F.min(
                F.struct(
                    precedence,
                    row_struct(["effective_date", *value_cols]).alias("version"),
                )
            ).alias("_best")
        )
    )
    lookups = (
        skew_join(boundaries, boundary_counts, keys)
        .withColumn("_level", F.expr("explode(sequence(0, length(bin(_edges)) - 1))"))
        .withColumn("_block", F.expr("shiftright(_no, _level)"))
    )
    return (
        skew_join(lookups, blocks, [*keys, "_level", "_block"], "left")
        .groupBy(*key_cols, "_from")
        .agg(F.min("_best")["version"].alias("_version"))
    )
