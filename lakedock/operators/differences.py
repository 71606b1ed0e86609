"""Compute row-level changes between two table snapshots for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedock.functions.columns import columns, row_digest
from lakedock.skew import broadcast_if_small, skew_join


def net_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with its change type (``row_change``) and net count (``copies``).

    An update appears as a 'removed' and an 'added' row. Only row digests are shuffled to detect changes.
    """
    signed_rows = before.withColumn("_sign", F.lit(-1)).unionByName(
        after.withColumn("_sign", F.lit(1)), allowMissingColumns=True
    )
    all_rows = signed_rows.drop("_sign")
    digest = row_digest(all_rows).alias("_digest")
    count_delta = F.col("_gain")
    changed_digests = (
        signed_rows.groupBy(digest)
        .agg(F.sum("_sign").alias("_gain"))
        .filter(count_delta != 0)
    )
    return (
        skew_join(
            all_rows.select("*", digest),
            broadcast_if_small(changed_digests),
            ["_digest"],
        )
        .select(
            F.when(count_delta > 0, "added").otherwise("removed").alias("row_change"),
            F.abs(count_delta).alias("copies"),
            *columns(all_rows.columns),
        )
        .distinct()
    )
