"""Queries for reading, auditing and profiling the loaded tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.operators import history, sketches
from lakedock.queries.film import KEYS, create_seeded_warehouse
from lakedock.sources.inputs import Inputs


def scd2_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each movie's history for missing or duplicate current rows, gaps and overlaps.

    Interrupted and concurrent loads cause these issues, which make point-in-time lookups ambiguous.
    """
    return history.audit_history(Inputs(spark, data_dir).read("movies"), KEYS["movies"])


def scd2_mend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the movie history so that each version ends when the next begins, and return the table."""
    table = create_seeded_warehouse(Inputs(spark, data_dir), ["movies"]).target(
        "film.movies"
    )
    table.replace(table.whole(), history.repair_history(table.read(), KEYS["movies"]))
    return table.read()


def dangling_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie ids in reviews and credits with no current movie. Orphans occur because feeds load independently."""
    inputs = Inputs(spark, data_dir)
    movies = inputs.read("movies")
    child_tables = [name for name in KEYS if name != "movies"]
    return _union_table_reports(
        inputs,
        child_tables,
        lambda _, df: history.find_orphan_keys(df, movies, KEYS["movies"]),
    )


def target_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each loaded table's declared key.

    Loads do not enforce key constraints, so null and duplicate keys can accumulate unnoticed.
    """
    return _union_table_reports(
        Inputs(spark, data_dir),
        KEYS,
        lambda name, df: history.audit_keys(df, KEYS[name]),
    )


def scd2_as_of(
    spark: SparkSession, data_dir: str, time: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Return the crew credits as of ``time``.

    Overlapping versions are all kept and flagged by valid_versions, since the correct one cannot be determined.
    """
    return history.as_of(
        Inputs(spark, data_dir).read("crew_credits"), KEYS["crew_credits"], time
    )


def reviews_with_movie_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its movie's title and status as of the time the review was posted."""
    inputs = Inputs(spark, data_dir)
    reviews = inputs.read("reviews").select("review_id", "movie_id", "posted_at")
    return history.point_in_time_join(
        reviews, inputs.read("movies"), KEYS["movies"], "posted_at", ["title", "status"]
    )


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail file sizes per target table.

    Use these to tune the claim batch size and task memory.
    """
    inputs = Inputs(spark, data_dir)
    return sketches.file_size_quantiles(inputs.read("file_reg"), inputs.catalog())


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the loaded tables.

    A key's cardinality should be close to the row count, and low-cardinality columns are cheap to track.
    """
    return _union_table_reports(
        Inputs(spark, data_dir), KEYS, lambda _, df: sketches.distinct_values(df)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie ids that account for at least 1% of the rows in a staged or loaded table.

    These hot keys cause join skew, so it helps to identify them before a merge.
    """
    table_names = ["staged_movies", "staged_reviews", *KEYS]
    return _union_table_reports(
        Inputs(spark, data_dir),
        table_names,
        lambda _, df: sketches.find_frequent_values(df, "movie_id"),
    )


def _union_table_reports(
    inputs: Inputs,
    table_names: Iterable[str],
    build_report: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    reports = (
        build_report(name, inputs.read(name)).select(F.lit(name).alias("table_nm"), "*")
        for name in table_names
    )
    return reduce(DataFrame.unionByName, reports)
