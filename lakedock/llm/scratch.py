"""Intermediate tables in shared storage that truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakedock.session import shared_root, unique_folder
from lakedock.sources.storage import scratch_table

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

Checkpointer = Callable[[DataFrame], DataFrame]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage for files that back a returned DataFrame."""
    return unique_folder(f"{shared_root(spark)}/lakedock-corpus")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Checkpointer]:
    """Yield a function that writes a DataFrame to a scratch table and reads it back. Tables are deleted on exit."""
    use_small_batches(spark)
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            with releasing_shuffles(spark):
                return stack.enter_context(scratch_table(spark, df))

        yield materialize


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_value)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to just under one text block, unless the session already sets a batch size.

    The executor and Python worker each hold several copies of a batch and never release the memory used by large
    ones. The setting is not restored, because Spark only reads it when a returned DataFrame is evaluated.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 3_900_000)
