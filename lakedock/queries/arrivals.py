"""Queries that parse queue messages and register file arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakedock.operators.arrivals import (
    ARRIVAL_ID,
    LandingZone,
    extract_record_events,
    parse_messages,
    filter_landing_events,
)
from lakedock.plans.arrivals import (
    quarantine_table,
    write_to_quarantine,
    register_new_files,
)
from lakedock.plans.registry import Registry
from lakedock.queries.film import JOB_ID, create_seeded_warehouse
from lakedock.sources.inputs import Inputs
from lakedock.sources.storage import scratch_table
from lakedock.sources.warehouse import Warehouse
from lakedock.streaming import queue


def parse_arrival_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per file in each valid records message, deduplicating redeliveries.

    message_id and record_no trace each file back to its source message.
    """
    parsed = parse_messages(Inputs(spark, data_dir).read("queue_messages").distinct())
    return extract_record_events(parsed).drop("sent_at")


def landing_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object-created events for the landing folder, one per message.

    The queue also contains deletions, test events and events for other folders, which must not trigger a load.
    """
    events = filter_landing_events(
        Inputs(spark, data_dir).read("queue_messages"), LandingZone()
    )
    return events.select("message_id", "key_path", "file_size", "created").distinct()


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages that cannot be registered to the quarantine table, and return its rows.

    They are stored with a rejection reason, so they do not block other messages and can be investigated later.
    """
    table = quarantine_table(Warehouse.fresh(spark))
    write_to_quarantine(
        table, parse_messages(Inputs(spark, data_dir).read("queue_messages"))
    )
    return table.read()


def register_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the queue into the registry, one row per file notification, and return the registry.

    A message counts as consumed only after its rows are committed, so a restart causes no data loss or duplicates.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs, registry=True)
    queue.drain_queue(warehouse, inputs.stream("queue_messages"), JOB_ID)
    return Registry(warehouse).read()


def register_arrivals_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate arrivals from both message formats, then register and return those not yet in the registry.

    Otherwise a duplicate notification would load the file twice and duplicate its null-key rows.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs, registry=True)
    with scratch_table(
        spark, queue.inspect_stream(inputs.read("queue_messages"))
    ) as parsed:
        write_to_quarantine(quarantine_table(warehouse), parsed)
        registered = register_new_files(warehouse, parsed, LandingZone(), JOB_ID)
    return registered.select(*ARRIVAL_ID, "file", "file_size", "announcements", "state")


def stream_route_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route files as their messages arrive, and return the union of routed and discarded files.

    This previews routing without waiting for a run. Redeliveries are ignored no matter how late they arrive.
    """
    inputs = Inputs(spark, data_dir)
    routed, discarded = queue.route_arrivals(
        Warehouse.fresh(spark), inputs.stream("queue_messages"), inputs.catalog()
    )
    return routed.read().unionByName(discarded.read())


def stream_arrival_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly file counts, bytes and queue delay per bucket, updated from the stream.

    Late events are counted by event time, so a slow queue shows up as delay rather than a drop in volume.
    """
    return queue.track_volume(
        Warehouse.fresh(spark), Inputs(spark, data_dir).stream("queue_messages")
    ).read()
