"""Run streaming queries so that each micro-batch is applied to each table exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakedock.plans.merges import upsert_rows
from lakedock.sources.storage import scratch_table
from lakedock.sources.table import CommitMetadata, Table
from lakedock.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch. After a restart, Spark replays the unfinished batch with the same batch ID."""

    rows: DataFrame
    stream: str
    number: int

    @property
    def notes(self) -> CommitMetadata:
        """Commit metadata that marks this batch as applied to a table."""
        return {f"stream:{self.stream}": self.number}

    def is_new_to(self, table: Table) -> bool:
        return table.notes.get(f"stream:{self.stream}", -1) < self.number


@contextmanager
def running_batches(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    handle: Callable[[MicroBatch], None],
    every: str | None = None,
    output_mode: str = "append",
) -> Iterator[StreamingQuery]:
    """Pass each micro-batch to ``handle`` while the context is open. Offsets are committed after ``handle`` returns.

    The query resumes from the checkpoint for ``name``. It stops after processing all available input,
    unless ``every`` sets a trigger interval such as '1 minute'.

    Each batch is materialized first so that ``handle`` can read it repeatedly without recomputing it. It is read
    back through the warehouse's session because AQE is disabled in a stateful stream's session.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_table(warehouse.spark, batch_df) as materialized_df:
            handle(MicroBatch(materialized_df, name, batch_id))

    with _running_query(
        rows.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        warehouse,
        name,
        every,
    ) as query:
        yield query


def run_batches(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    handle: Callable[[MicroBatch], None],
    **options: str | None,
) -> None:
    """Start a query with ``running_batches`` and block until it terminates."""
    with running_batches(rows, warehouse, name, handle, **options) as query:
        query.awaitTermination()


def append_stream(
    warehouse: Warehouse, rows: DataFrame, name: str, every: str | None = None
) -> Table:
    """Append a stateless stream to a control table."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(batch_df, name, batch_id)
        table = warehouse.control(name)
        if batch.is_new_to(table):
            table.append(batch.rows, batch.notes)

    with _running_query(
        rows.writeStream.foreachBatch(append_batch), warehouse, name, every
    ) as query:
        query.awaitTermination()
    return warehouse.control(name, rows.schema)


def maintain_aggregate(
    warehouse: Warehouse,
    aggregate_df: DataFrame,
    name: str,
    keys: list[str],
    every: str | None = None,
) -> Table:
    """Keep a control table in sync with a streaming aggregate by upserting the groups that each batch updates."""

    def upsert_batch(batch: MicroBatch) -> None:
        table = warehouse.control(name)
        if batch.is_new_to(table):
            upsert_rows(table, batch.rows, keys, batch.notes, keep_changes=False)

    run_batches(
        aggregate_df, warehouse, name, upsert_batch, every=every, output_mode="update"
    )
    return warehouse.control(name, aggregate_df.schema)


@contextmanager
def _running_query(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None
) -> Iterator[StreamingQuery]:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", warehouse.stream_position(name)).start()
    try:
        yield query
    finally:
        query.stop()
