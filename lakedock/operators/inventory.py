"""Reconcile the object store with the registry and detect duplicate content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedock.model import ARRIVAL_ORDER, OBJECT_ID
from lakedock.operators.arrivals import LandingZone
from lakedock.session import checkpoint
from lakedock.skew import KeyedOrder, skew_join
from lakedock.sources import blobs

FINGERPRINT_COLUMNS = ["size_bytes", "sha256"]


def add_fingerprint(files: DataFrame) -> DataFrame:
    """Add each file's size and SHA-256, read from ``content`` or ``location``, to avoid shuffling raw bytes."""
    files = files.withColumns(
        {
            "size_bytes": F.length("content").cast("bigint"),
            "sha256": F.sha2("content", 256),
        }
    )
    if "location" not in files.columns:
        return files
    location = F.col("location")
    blob_fingerprint = blobs.apply_file_udf(
        blobs.size_and_sha256,
        "size_bytes bigint, sha256 string",
        location.isNotNull(),
        location,
    )
    fingerprint_exprs = {
        name: F.coalesce(name, f"_stored.{name}") for name in FINGERPRINT_COLUMNS
    }
    return (
        files.withColumn("_stored", blob_fingerprint)
        .withColumns(fingerprint_exprs)
        .drop("_stored")
    )


def reconcile(registry: DataFrame, objects: DataFrame, zone: LandingZone) -> DataFrame:
    """Return the reconciliation status of each object key in the registry or the landing zone."""
    registered = registry.groupBy(*OBJECT_ID).agg(
        F.count("*").alias("registrations"),
        F.max_by("file_size", F.struct(*ARRIVAL_ORDER)).alias("registered_size"),
    )
    stored = objects.select(
        *OBJECT_ID, F.length("content").cast("bigint").alias("actual_size")
    )
    status = (
        F.when(F.col("registrations") == 0, "unregistered")
        .when(F.col("actual_size").isNull(), "missing_object")
        .when(F.col("registered_size") != F.col("actual_size"), "size_differs")
        .when(F.col("registrations") > 1, "registered_twice")
        .otherwise("ok")
    )
    return (
        registered.join(stored, OBJECT_ID, "full")
        .filter(F.col("registrations").isNotNull() | zone.holds("key_path"))
        .fillna(0, ["registrations"])
        .withColumn("status", status)
    )


def find_duplicate_objects(objects: DataFrame) -> DataFrame:
    """Return non-empty objects that duplicate an earlier object's content, each with a reference to the original."""
    order_cols = ["last_modified", *OBJECT_ID]
    fingerprints = checkpoint(
        add_fingerprint(objects)
        .filter("size_bytes > 0")
        .select(*FINGERPRINT_COLUMNS, *order_cols)
    )
    originals = (
        fingerprints.groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.min(F.struct(*order_cols)).alias("original"),
            F.count("*").alias("objects"),
        )
        .filter("objects > 1")
    )
    return (
        KeyedOrder(fingerprints, FINGERPRINT_COLUMNS, order_cols)
        .numbered(skew_join(fingerprints, originals, FINGERPRINT_COLUMNS), "place")
        .filter("place > 1")
        .selectExpr(
            *OBJECT_ID,
            "original.bucket AS original_bucket",
            "original.key_path AS original_key_path",
            "size_bytes",
            "place - 1 AS copy_no",
        )
    )
