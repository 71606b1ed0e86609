"""Parse S3 event notifications for new files from queue messages.

Two formats are supported: a *records* message lists any number of objects under ``Records``, and a
*detail* message describes a single object event. Bodies are parsed as variants to preserve JSON
types, so a size sent as a string can be distinguished from a number.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.functions.columns import evaluate_once
from lakedock.functions.names import account, decode_key, extension, file_name
from lakedock.functions.times import millis_between, parse_event_time
from lakedock.model import OBJECT_ID

ARRIVAL_ID = [*OBJECT_ID, "created"]

# JSON paths to the object metadata in each message format.
_RECORD_PATHS = {
    "principal": "$.userIdentity.principalId",
    "bucket": "$.s3.bucket.name",
    "region": "$.awsRegion",
    "key": "$.s3.object.key",
    "file_size": "$.s3.object.size",
    "created": "$.eventTime",
}
_DETAIL_PATHS = {
    "principal": "$.detail.requester",
    "bucket": "$.detail.bucket.name",
    "region": "$.region",
    "key": "$.detail.object.key",
    "file_size": "$.detail.object.size",
    "created": "$.time",
}
# The source and detail-type that identify an object-created detail message.
_EVENT_SOURCE = "aws.s3"
_CREATED_EVENT = "Object Created"


@dataclass(frozen=True)
class LandingZone:
    """The bucket and key prefix where feeds deliver their files."""

    bucket: str = "raw-landing"
    prefix: str = "land/"

    def holds(self, key_col: str) -> Column:
        return (F.col("bucket") == self.bucket) & F.col(key_col).startswith(self.prefix)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate each message body. Supports streaming DataFrames.

    Adds ``reason`` (why the message cannot be registered, or null), ``records`` (the objects in a
    valid records message) and ``event`` (the object in an object-created detail message).
    """
    document = F.col("_document")
    records = F.col("records")
    raw_records = F.try_variant_get(document, "$.Records", "array<variant>")
    reason = (
        F.when(document.isNull(), "not_json")
        .when(
            F.forall(records, _is_complete)
            | _get_variant_field(document, "$.Records").isNull(),
            None,
        )
        .when(raw_records.isNull(), "records_not_list")
        .when(F.exists(raw_records, _has_missing_field), "missing_field")
        .otherwise("bad_value")
    )
    return (
        _with_parsed_body(messages)
        .withColumn(
            "records",
            evaluate_once(
                F.transform(
                    raw_records, lambda x: _extract_object_fields(x, _RECORD_PATHS)
                )
            ),
        )
        .withColumns({"reason": reason, "event": _parse_created_event(document)})
        .withColumn("records", F.when(F.col("reason").isNull(), records))
        .drop("_document")
    )


def extract_record_events(parsed_messages: DataFrame) -> DataFrame:
    """Return one row per object in each valid records message. Redeliveries are not deduplicated."""
    return _explode_objects(parsed_messages, F.col("records")).drop("key")


def extract_object_events(parsed_messages: DataFrame) -> DataFrame:
    """Like ``extract_record_events``, but also include object-created detail messages with a valid event time."""
    event = F.when(F.col("event.created").isNotNull(), F.array("event"))
    return _explode_objects(
        parsed_messages, F.flatten(F.array_compact(F.array("records", event)))
    ).drop("key")


def filter_landing_events(messages: DataFrame, zone: LandingZone) -> DataFrame:
    """Return the object-created detail events whose raw (undecoded) key is in the landing zone."""
    event = _parse_created_event(F.col("_document"))
    return (
        _explode_objects(_with_parsed_body(messages), F.array(event))
        .filter(zone.holds("key"))
        .drop("key")
    )


def find_invalid_messages(parsed_messages: DataFrame) -> DataFrame:
    """Return one row per message that cannot be registered, with the reason and delivery count."""
    return (
        parsed_messages.filter(F.col("reason").isNotNull())
        .groupBy("message_id", "reason", "sent_at", "body")
        .agg(F.count("*").alias("deliveries"))
        .select("message_id", "reason", "deliveries", "sent_at", "body")
    )


def find_new_arrivals(
    events: DataFrame, known_arrivals: DataFrame, zone: LandingZone
) -> DataFrame:
    """Return one row per landing zone arrival that is not already in ``known_arrivals``.

    Events are deduplicated by bucket, key and event time, keeping the largest reported file size.
    """
    return (
        events.filter(zone.holds("key_path"))
        .groupBy(*ARRIVAL_ID)
        .agg(
            F.max("file_size").alias("file_size"),
            F.count("*").alias("announcements"),
            *(
                F.min(name).alias(name)
                for name in ("owner_acc", "region", "file", "file_ext")
            ),
        )
        .join(known_arrivals.select(*ARRIVAL_ID).distinct(), ARRIVAL_ID, "left_anti")
    )


def hourly_volume(
    events: DataFrame, late_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Aggregate event counts, bytes and queue delay by bucket and event hour. Supports streaming DataFrames."""
    is_late = F.col("sent_at") - F.col("created") > F.make_dt_interval(
        secs=F.lit(late_after.total_seconds())
    )
    return (
        events.groupBy("bucket", F.window("created", "1 hour"))
        .agg(
            F.count("*").alias("announcements"),
            F.sum("file_size").alias("total_bytes"),
            F.count_if(is_late).alias("late_announcements"),
            F.max(millis_between(F.col("created"), F.col("sent_at"))).alias(
                "max_delay_ms"
            ),
        )
        .withColumn("window", F.col("window.start"))
        .withColumnRenamed("window", "hour_start")
    )


def _explode_objects(messages: DataFrame, objects: Column) -> DataFrame:
    file = file_name(F.col("key_path"))
    return (
        messages.select(
            "message_id", "sent_at", F.posexplode(objects).alias("index", "object")
        )
        .select(
            "message_id",
            "sent_at",
            "index",
            "object.*",
            decode_key(F.col("object.key")).alias("key_path"),
        )
        .select(
            "message_id",
            (F.col("index") + 1).alias("record_no"),
            account(F.col("principal")).alias("owner_acc"),
            "bucket",
            "region",
            "key_path",
            file.alias("file"),
            "file_size",
            extension(file).alias("file_ext"),
            "created",
            "sent_at",
            "key",
        )
    )


def _with_parsed_body(messages: DataFrame) -> DataFrame:
    """Add ``_document``: the body as a variant if it is exactly one JSON object, otherwise null.

    Spark's parser ignores trailing content after the first value. To detect it, the body is wrapped in
    an array with its hash as a sentinel, and is accepted only if the sentinel parses as the second element.
    """
    body = F.col("body")
    sentinel = F.xxhash64(body)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    validated = F.filter(
        F.array(parsed),
        lambda items: F.try_variant_get(items, "$[1]", "bigint") == sentinel,
    )
    document = F.when(
        body.rlike(r"^\s*\{"), _get_variant_field(F.get(validated, 0), "$[0]")
    )
    return messages.withColumn("_document", evaluate_once(document))


def _parse_created_event(document: Column) -> Column:
    source = _text(document, "$.source")
    event_type = _text(document, "$['detail-type']")
    return F.when(
        (source == _EVENT_SOURCE) & (event_type == _CREATED_EVENT),
        _extract_object_fields(document, _DETAIL_PATHS),
    )


def _extract_object_fields(source: Column, paths: dict[str, str]) -> Column:
    """Extract object metadata into a struct. Fields that are missing or have the wrong type are null."""
    fields = {name: _text(source, path) for name, path in paths.items()}
    fields["file_size"] = _get_integer_field(source, paths["file_size"])
    fields["created"] = parse_event_time(fields["created"])
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _is_complete(facts: Column) -> Column:
    return ~F.greatest(*(facts[name].isNull() for name in _RECORD_PATHS))


def _has_missing_field(record: Column) -> Column:
    fields = F.array(
        *(_get_variant_field(record, path) for path in _RECORD_PATHS.values())
    )
    return F.exists(fields, lambda field: field.isNull() | F.is_variant_null(field))


def _get_variant_field(source: Column, path: str) -> Column:
    return F.try_variant_get(source, path, "variant")


def _text(source: Column, path: str) -> Column:
    """Extract a JSON string, or null. Any JSON value casts to string, but only strings cast to binary."""
    return F.try_variant_get(source, path, "binary").cast("string")


def _get_integer_field(source: Column, path: str) -> Column:
    return F.when(
        F.schema_of_variant(_get_variant_field(source, path)) == "BIGINT",
        F.try_variant_get(source, path, "bigint"),
    )
