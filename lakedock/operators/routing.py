"""Route files to target tables by file name pattern, and report on pattern coverage."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.catalog import Catalog, Entity, target_table
from lakedock.functions.columns import evaluate_once, first_match
from lakedock.functions.names import file_name, file_name_template
from lakedock.functions.times import millis_between, timestamp_literal
from lakedock.model import ARRIVAL_ORDER, REGISTERED
from lakedock.skew import KeyedOrder


def route(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the lowest ``table_id`` whose pattern is found in ``file``, or null if none matches.

    The patterns form one CASE expression, so each is compiled once, and routing needs no join.
    """
    return files.withColumn(
        "table_id", evaluate_once(first_match(_pattern_conditions(catalog), "bigint"))
    )


def route_objects(objects: DataFrame, catalog: Catalog) -> DataFrame:
    """Route stored objects by the file name in their key, ignoring the directory prefix."""
    return route(objects.withColumn("file", file_name(F.col("key_path"))), catalog)


def matches_entities(entities: Iterable[Entity]) -> Column:
    """Return a predicate for files routed to any of the given entities."""
    return F.col("table_id").isin([entity.table_id for entity in entities])


def with_entity_settings(
    routed: DataFrame, catalog: Catalog, *settings: str
) -> DataFrame:
    """Add the named settings of each row's entity; null for rows without one."""
    return routed.join(
        catalog.broadcast(catalog.entity_rows.select("table_id", *settings)),
        "table_id",
        "left",
    )


def pending_files(registry: DataFrame) -> DataFrame:
    """Return the files waiting to be claimed."""
    return registry.filter(F.col("state") == REGISTERED)


def build_load_plan(registry: DataFrame, catalog: Catalog) -> DataFrame:
    """Route pending files and number them in load order within each target table."""
    files = route(pending_files(registry), catalog).filter(
        F.col("table_id").isNotNull()
    )
    tables = files.groupBy("table_id").agg(F.count("*").alias("table_files"))
    tables = with_entity_settings(tables, catalog, "database_nm", "table_nm")
    return (
        KeyedOrder(files, ["table_id"], ARRIVAL_ORDER)
        .running_totals(
            files, {"load_no": F.lit(1), "bytes_so_far": F.col("file_size")}
        )
        .join(catalog.broadcast(tables), "table_id")
        .select(
            "id", "table_id", target_table(), "load_no", "table_files", "bytes_so_far"
        )
    )


def build_claim_schedule(
    registry: DataFrame, catalog: Catalog, batch_size: int
) -> DataFrame:
    """Split the backlog into claim batches of ``batch_size`` files and return one summary row per batch."""
    pending = pending_files(registry)
    queue = KeyedOrder(pending, ["state"], ARRIVAL_ORDER).numbered(
        route(pending, catalog), "place"
    )
    return queue.groupBy(F.expr(f"(place - 1) div {batch_size:d} + 1 AS batch_no")).agg(
        F.count("*").alias("files"),
        F.min_by("id", "place").alias("first_id"),
        F.max_by("id", "place").alias("last_id"),
        F.count("table_id").alias("entries"),
        F.count_if(F.col("table_id").isNull()).alias("discarded"),
        F.size(F.collect_set("table_id")).cast("bigint").alias("target_tables"),
        F.zeroifnull(F.sum("file_size")).alias("total_bytes"),
    )


def compute_freshness(
    objects: DataFrame, registry: DataFrame, catalog: Catalog, now: datetime
) -> DataFrame:
    """Compute each entity's backlog age and the time since its last file arrived.

    A feed ``is_overdue`` if the time since its last file exceeds its longest gap between arrivals. Loaded
    files are removed from the registry, so arrival times come from ``objects``.
    """
    landed = route_objects(objects.select("key_path", "last_modified"), catalog).filter(
        F.col("table_id").isNotNull()
    )
    arrival_time = F.col("last_modified")
    arrival_stats = (
        KeyedOrder(landed, ["table_id"], ["last_modified", "key_path"])
        .previous(landed, "before", arrival_time)
        .groupBy("table_id")
        .agg(
            F.count("*").alias("files"),
            millis_between(F.max(arrival_time), timestamp_literal(now)).alias(
                "silent_ms"
            ),
            F.max(millis_between(F.col("before"), arrival_time)).alias(
                "longest_silence_ms"
            ),
        )
    )
    longest_wait = millis_between(F.min("created"), timestamp_literal(now)).alias(
        "longest_wait_ms"
    )
    backlog_stats = (
        route(pending_files(registry), catalog)
        .groupBy("table_id")
        .agg(F.count("*").alias("waiting_files"), longest_wait)
    )
    return (
        catalog.entity_rows.select("table_id", "table_nm")
        .join(arrival_stats, "table_id", "left")
        .join(backlog_stats, "table_id", "left")
        .select(
            "table_id",
            "table_nm",
            "files",
            "waiting_files",
            "longest_wait_ms",
            "silent_ms",
            "longest_silence_ms",
        )
        .fillna(0, ["files", "waiting_files"])
        .withColumn("is_overdue", F.expr("(silent_ms > longest_silence_ms) IS TRUE"))
    )


def find_ambiguous_files(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Return files that match multiple patterns, with all matching table ids and the one routing selects."""
    return (
        files.select(
            "id", "file", evaluate_once(_matching_table_ids(catalog)).alias("table_ids")
        )
        .filter(F.size("table_ids") > 1)
        .withColumn("chosen_table_id", F.get("table_ids", 0))
    )


def compute_pattern_coverage(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Count, per entity, the files that match its pattern and those routed to it rather than to a lower table_id."""
    is_first_match = F.col("rank") == 0
    counts = (
        files.select(
            "file_size",
            "created",
            F.posexplode(_matching_table_ids(catalog)).alias("rank", "table_id"),
        )
        .groupBy("table_id")
        .agg(
            F.count("*").alias("matched"),
            F.count_if(is_first_match).alias("won"),
            F.sum(F.when(is_first_match, F.col("file_size"))).alias("won_bytes"),
            F.max(F.when(is_first_match, F.col("created"))).alias("last_created"),
        )
    )
    status = (
        F.when(F.col("matched") == 0, "idle")
        .when(F.col("won") == 0, "hidden")
        .otherwise("active")
    )
    return (
        catalog.entity_rows.select("table_id", "table_nm")
        .join(counts, "table_id", "left")
        .fillna(0, ["matched", "won", "won_bytes"])
        .withColumn("status", status)
    )


def group_unmatched_files(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Summarise the files that match no pattern, grouped by file name template."""
    return (
        route(files, catalog)
        .filter(F.col("table_id").isNull())
        .groupBy(file_name_template(F.col("file")).alias("name_shape"))
        .agg(
            F.count("*").alias("files"),
            F.zeroifnull(F.sum("file_size")).alias("total_bytes"),
            F.count_distinct("owner_acc").alias("owners"),
            F.min("created").alias("first_created"),
            F.max("created").alias("last_created"),
        )
    )


def _pattern_conditions(catalog: Catalog) -> list[tuple[Column, Column]]:
    file = F.col("file")
    routable_entities = (
        entity for entity in catalog.entities if entity.pattern is not None
    )
    return [
        (file.rlike(entity.pattern), F.lit(entity.table_id))
        for entity in routable_entities
    ]


def _matching_table_ids(catalog: Catalog) -> Column:
    matches = (
        F.when(condition, table_id)
        for condition, table_id in _pattern_conditions(catalog)
    )
    return F.array_compact(F.array(*matches).cast("array<bigint>"))
