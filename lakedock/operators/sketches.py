"""Approximate statistics for sizing loads. Each takes a single scan and shuffles only fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedock.catalog import Catalog
from lakedock.functions.columns import quoted_col
from lakedock.operators.routing import route

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The error in a frequency estimate is less than 3.5 * row count / FREQUENT_VALUES_TRACKED.
FREQUENT_VALUES_TRACKED = 10_000


def file_size_quantiles(registry: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the registered file count, maximum size and approximate p50, p90 and p99 sizes per target table."""
    quantiles = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}
    estimates = F.percentile_approx(
        "file_size", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        route(registry, catalog)
        .dropna(subset=["table_id", "file_size"])
        .groupBy("table_id")
        .agg(
            F.count("*").alias("files"),
            F.max("file_size").alias("max_bytes"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def distinct_values(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    summaries = []
    for name in df.columns:
        value = quoted_col(name)
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_SKETCH_BITS
        )
        summaries.append(
            F.struct(
                F.lit(name).alias("col_nm"),
                F.count(value).alias("non_null_values"),
                F.least(F.hll_sketch_estimate(sketch), F.count(value)).alias(
                    "distinct_estimate"
                ),
            )
        )
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def find_frequent_values(
    df: DataFrame, key: str, min_frequency: float = 0.01
) -> DataFrame:
    """Return every value of ``key`` whose relative frequency among non-null values is at least ``min_frequency``.

    The result may include false positives, but none with a frequency below ``min_frequency / 2``.
    """
    threshold = min_frequency * 0.75
    max_results = math.ceil(1 / threshold)
    max_items_tracked = max(FREQUENT_VALUES_TRACKED, 20 * max_results)
    return (
        df.filter(quoted_col(key).isNotNull())
        .agg(
            F.count("*").alias("table_rows"),
            F.call_function(
                "approx_top_k",
                quoted_col(key),
                F.lit(2 * max_results),
                F.lit(max_items_tracked),
            ).alias("frequent"),
        )
        .select("table_rows", F.inline("frequent"))
        .filter(F.col("count") >= threshold * F.col("table_rows"))
        .select(
            F.col("item").alias(key),
            "table_rows",
            F.col("count").alias("estimated_rows"),
        )
    )
