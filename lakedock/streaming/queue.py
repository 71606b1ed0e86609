"""Streaming jobs that consume the file arrival queue."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedock.catalog import Catalog
from lakedock.operators.arrivals import (
    extract_record_events,
    hourly_volume,
    parse_messages,
)
from lakedock.operators.routing import route, with_entity_settings
from lakedock.plans.arrivals import quarantine_table, write_to_quarantine
from lakedock.plans.registry import Registry
from lakedock.skew import deduplicate_stream
from lakedock.sources.table import Table
from lakedock.sources.warehouse import Warehouse
from lakedock.streaming.batches import MicroBatch, maintain_aggregate, run_batches

log = logging.getLogger(__name__)


def inspect_stream(messages: DataFrame) -> DataFrame:
    """Parse messages, keeping the raw body only for invalid ones so they can be quarantined."""
    return parse_messages(messages).withColumn(
        "body", F.when(F.col("reason").isNotNull(), F.col("body"))
    )


def quarantine_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
    table = quarantine_table(warehouse)
    if batch.is_new_to(table):
        write_to_quarantine(table, batch.rows, batch.notes)


def drain_queue(warehouse: Warehouse, messages: DataFrame, job_id: str) -> bool:
    """Register every object in each records message, including duplicates, until the queue is empty.

    Invalid messages are quarantined without blocking the stream. Returns whether a load run may start.
    """
    registry = Registry(warehouse)

    def register_batch(batch: MicroBatch) -> None:
        quarantine_batch(warehouse, batch)
        if batch.is_new_to(registry.table()):
            registry.register(
                lambda _: extract_record_events(batch.rows), job_id, batch.notes
            )

    run_batches(
        inspect_stream(messages).drop("event"),
        warehouse,
        "registration",
        register_batch,
    )
    may_start = registry.may_start()
    log.info(
        "the queue is empty; a load run may %s", "start" if may_start else "not start"
    )
    return may_start


def route_arrivals(
    warehouse: Warehouse,
    messages: DataFrame,
    catalog: Catalog,
    trigger_interval: str | None = None,
) -> list[Table]:
    """Route file arrivals to the routed_arrivals and discarded_arrivals tables, and return both tables."""
    output_tables = {"routed": "routed_arrivals", "discarded": "discarded_arrivals"}
    files_df = _deduplicated_arrivals(messages).select(
        "message_id", "record_no", "bucket", "key_path", "file"
    )
    routed_df = with_entity_settings(route(files_df, catalog), catalog, "preproc")
    decision_col = (
        F.when(F.col("table_id").isNull(), "discarded")
        .otherwise("routed")
        .alias("decision")
    )

    def append_batch(batch: MicroBatch) -> None:
        for decision, table_name in output_tables.items():
            table = warehouse.control(table_name)
            if batch.is_new_to(table):
                table.append(
                    batch.rows.filter(F.col("decision") == decision), batch.notes
                )

    output_df = routed_df.select(*files_df.columns, "table_id", "preproc", decision_col)
    run_batches(output_df, warehouse, "routing", append_batch, every=trigger_interval)
    return [
        warehouse.control(table_name, output_df.schema)
        for table_name in output_tables.values()
    ]


def track_volume(
    warehouse: Warehouse, messages: DataFrame, trigger_interval: str | None = None
) -> Table:
    """Maintain the arrival_volume table. There is no watermark, so late events are never dropped."""
    volume_df = hourly_volume(_deduplicated_arrivals(messages))
    return maintain_aggregate(
        warehouse,
        volume_df,
        "arrival_volume",
        ["bucket", "hour_start"],
        trigger_interval,
    )


def _deduplicated_arrivals(messages: DataFrame) -> DataFrame:
    """Return arrivals deduplicated by message ID. State never expires, as a redelivery may come at any time."""
    return extract_record_events(
        parse_messages(deduplicate_stream(messages, ["message_id"]))
    )
