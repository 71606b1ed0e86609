"""Register files from a stored backlog of queue messages and quarantine invalid messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedock.operators import arrivals
from lakedock.operators.arrivals import ARRIVAL_ID, LandingZone
from lakedock.plans.outcomes import outcome_log
from lakedock.plans.registry import Registry
from lakedock.sources.table import CommitMetadata, Table
from lakedock.sources.warehouse import Warehouse


def quarantine_table(warehouse: Warehouse) -> Table:
    return warehouse.control("quarantined_messages")


def write_to_quarantine(
    table: Table, messages: DataFrame, metadata: CommitMetadata | None = None
) -> None:
    """Upsert one row per invalid message, adding to the delivery count of messages already quarantined."""
    invalid_messages = arrivals.find_invalid_messages(messages)
    if not table.exists:
        table.append(invalid_messages, metadata)
        return
    partitions = table.holding(invalid_messages.select("message_id"))
    merged = (
        partitions.rows.unionByName(invalid_messages)
        .groupBy(*invalid_messages.drop("deliveries").columns)
        .agg(F.sum("deliveries").alias("deliveries"))
    )
    table.replace(partitions, merged, metadata)


def register_new_files(
    warehouse: Warehouse, messages: DataFrame, zone: LandingZone, job_id: str
) -> DataFrame:
    """Register and return the arrivals that are in neither the registry nor the outcome log."""
    events = arrivals.extract_object_events(messages)

    def find_new_files(registry: DataFrame) -> DataFrame:
        processed = outcome_log(warehouse).read().select(*ARRIVAL_ID)
        return arrivals.find_new_arrivals(
            events, registry.select(*ARRIVAL_ID).unionByName(processed), zone
        )

    return Registry(warehouse).register(find_new_files, job_id)
