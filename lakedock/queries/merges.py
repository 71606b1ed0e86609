"""Queries for merging staged rows into reviews (SCD1) and movies (SCD2), and previewing the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakedock.functions.times import timestamp_literal
from lakedock.operators import scd1, scd2
from lakedock.operators.staged import deduplicate_lines
from lakedock.plans import merges
from lakedock.queries.film import (
    KEYS,
    MOVIE_TRACKED_COLUMNS,
    NOW,
    create_seeded_warehouse,
)
from lakedock.sources.inputs import Inputs
from lakedock.streaming.merges import (
    FROM_STREAM,
    WRITTEN_BY,
    track_history,
    upsert_stream,
)

REVIEW_KEY = KEYS["reviews"]
MOVIE_KEY = KEYS["movies"]


def scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all staged reviews in a single merge and return the table.

    Only the latest staged row per review is applied, so any number of deliveries takes a single write.
    """
    inputs = Inputs(spark, data_dir)
    table = create_seeded_warehouse(inputs, ["reviews"]).target("film.reviews")
    merges.upsert_staged(table, inputs.read("staged_reviews"), REVIEW_KEY)
    return table.read()


def scd1_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each staged review as an insert, update or no-op.

    An upsert keeps no history, so this is the only record of which staged row changed which columns.
    """
    inputs = Inputs(spark, data_dir)
    return scd1.build_change_feed(
        inputs.read("reviews"), inputs.read("staged_reviews"), REVIEW_KEY
    )


def merge_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find review ids duplicated within a delivery, which would fail the merge or insert duplicate rows."""
    inputs = Inputs(spark, data_dir)
    return scd1.find_duplicate_keys(
        inputs.read("reviews"), inputs.read("staged_reviews"), REVIEW_KEY
    )


def stream_scd1_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of staged reviews and return the table.

    Each target row tracks its source line, so late-arriving data never overwrites newer values.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs, ["reviews"])
    table = upsert_stream(
        warehouse, inputs.stream("staged_reviews"), "film.reviews", REVIEW_KEY
    )
    return table.read().drop(WRITTEN_BY)


def scd2_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current movie rows changed by the latest staged rows, with the tracked columns that differ."""
    return scd2.find_changed_rows(
        *_read_movies_and_latest_lines(spark, data_dir),
        MOVIE_KEY,
        MOVIE_TRACKED_COLUMNS,
    )


def scd2_ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie updates that a load ignores because no tracked column changed.

    A high count suggests that the catalog should track another column.
    """
    return scd2.find_untracked_changes(
        *_read_movies_and_latest_lines(spark, data_dir),
        MOVIE_KEY,
        MOVIE_TRACKED_COLUMNS,
    )


def scd2_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies after the first step of an SCD2 load: changed rows are expired and nothing is inserted."""
    movies, latest_staged = _read_movies_and_latest_lines(spark, data_dir)
    return scd2.expire_changed_rows(
        movies,
        scd2.open_versions(latest_staged, timestamp_literal(NOW)),
        MOVIE_KEY,
        MOVIE_TRACKED_COLUMNS,
        guard=False,
    )


def scd2_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a current row for each staged movie that has none and return the inserted rows.

    This is the second step of an SCD2 load. It also repairs a load that was interrupted after the expire step.
    """
    inputs = Inputs(spark, data_dir)
    table = create_seeded_warehouse(inputs, ["movies"]).target("film.movies")
    return merges.insert_missing(table, inputs.read("staged_movies"), MOVIE_KEY, NOW)


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest staged row for each movie in a single load and return the table.

    Expired rows and their new versions are committed atomically, so readers never see a movie without a current row.
    """
    inputs = Inputs(spark, data_dir)
    table = create_seeded_warehouse(inputs, ["movies"]).target("film.movies")
    merges.merge_staged(
        table, inputs.read("staged_movies"), MOVIE_KEY, MOVIE_TRACKED_COLUMNS, NOW
    )
    return table.read()


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all staged movies, preserving intermediate versions, and return the table.

    A regular merge of the backlog would keep only each movie's latest state.
    """
    inputs = Inputs(spark, data_dir)
    table = create_seeded_warehouse(inputs, ["movies"]).target("film.movies")
    merges.backfill_staged(
        table, inputs.read("staged_movies"), MOVIE_KEY, MOVIE_TRACKED_COLUMNS
    )
    return table.read()


def stream_scd2_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stream of staged movies into the SCD2 table and return it.

    Late-arriving rows are inserted at the correct point in the history, so processing order does not matter.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs, ["movies"])
    table = track_history(
        warehouse,
        inputs.stream("staged_movies"),
        "film.movies",
        MOVIE_KEY,
        MOVIE_TRACKED_COLUMNS,
    )
    return table.read().drop(FROM_STREAM)


def _read_movies_and_latest_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.read("movies"), deduplicate_lines(
        inputs.read("staged_movies"), MOVIE_KEY
    )
