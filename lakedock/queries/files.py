"""Queries for archiving, extracting, reading and validating landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.functions.delimited import split_records, split_values
from lakedock.functions.encodings import decode_text
from lakedock.model import OBJECT_ID, PLAIN, READY
from lakedock.operators import quality, records
from lakedock.operators.inventory import FINGERPRINT_COLUMNS, add_fingerprint
from lakedock.operators.routing import with_entity_settings
from lakedock.plans import preparation, unpacking
from lakedock.plans.registry import Run
from lakedock.queries.film import create_seeded_warehouse
from lakedock.sources.inputs import Inputs
from lakedock.sources.warehouse import Warehouse
from lakedock.streaming.files import stage_feed

PREVIEW_RECORDS = 5


def archive_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every registered file and return the metadata and fingerprints of the archived copies.

    Feeds overwrite and delete their objects, so the archive is the only durable record of what was delivered.
    """
    inputs = Inputs(spark, data_dir)
    archived = preparation.archive_registry(
        create_seeded_warehouse(inputs, registry=True), inputs.store(), Run()
    )
    return add_fingerprint(archived).select(
        "id", *OBJECT_ID, "file", *FINGERPRINT_COLUMNS, "name", "subfolder"
    )


def preprocess_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each routed file as CSV and mark it Ready or Failed. Table metadata is null unless the file is Ready."""
    inputs = Inputs(spark, data_dir)
    catalog = inputs.catalog()
    files = preparation.preprocess(
        create_seeded_warehouse(inputs, registry=True), catalog, inputs.store(), Run()
    )
    files = files.withColumn(
        "table_id", F.when(F.col("state") == READY, F.col("table_id"))
    )
    setting_columns = ["database_nm", "table_nm", "scd_type"]
    return with_entity_settings(files, catalog, *setting_columns).select(
        "id",
        "bucket",
        "state",
        "table_id",
        *setting_columns,
        "staged_files",
        "staged_key",
    )


def unzip_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and list the members of all landed zip files. A corrupt zip yields one row with an error status."""
    staged = unpacking.stage_zip_members(
        Warehouse.fresh(spark), Inputs(spark, data_dir).objects()
    )
    return add_fingerprint(staged).select(
        *OBJECT_ID, "member_no", "member_name", *FINGERPRINT_COLUMNS, "status"
    )


def unzip_nested_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively extract nested zip files, then stage and list the resulting members."""
    staged = unpacking.stage_nested_members(
        Warehouse.fresh(spark), Inputs(spark, data_dir).objects()
    )
    depth = F.size("member_path").alias("depth")
    return add_fingerprint(staged).select(
        *OBJECT_ID, "member_path", depth, *FINGERPRINT_COLUMNS, "status"
    )


def workbook_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each workbook's first sheet as CSV and return the rows parsed from the staged files."""
    staged = unpacking.stage_sheets(
        Warehouse.fresh(spark), Inputs(spark, data_dir).objects()
    )
    exploded_records = F.posexplode_outer(
        split_records(decode_text(F.col("content"), "UTF-8"), ",")
    )
    return (
        staged.select(
            *OBJECT_ID,
            "rows_before",
            exploded_records.alias("index", "record"),
            "status",
        )
        .filter("record IS NOT NULL OR status = 'damaged'")
        .select(
            *OBJECT_ID,
            F.zeroifnull(F.col("rows_before") + F.col("index") + 1).alias("row_no"),
            split_values(F.col("record"), ",").alias("cells"),
            "status",
        )
    )


def csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of every plain landed file, parsed with its entity's CSV dialect.

    No casting or filtering is applied, so the result shows exactly what the feed delivered.
    """
    inputs = Inputs(spark, data_dir)
    catalog = inputs.catalog()
    entities = [entity for entity in catalog.entities if entity.preproc == PLAIN]
    has_header = F.col("table_id").isin(
        [entity.table_id for entity in entities if entity.has_header]
    )
    return records.read_records(
        records.route_files(inputs.objects(), catalog), entities, headers=True
    ).select(
        *OBJECT_ID,
        F.col("row_no").alias("record_no"),
        "table_id",
        (has_header & (F.col("row_no") == 1)).alias("is_header"),
        "fields",
    )


def csv_scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed review files as typed rows.

    The schema and CSV dialect come from the catalogs. Line breaks in quoted fields are preserved.
    """
    inputs = Inputs(spark, data_dir)
    return records.read_typed_rows(inputs.objects(), inputs.catalog(), "film.reviews")


def stream_stage_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream typed rows from landed movie files into a staging table and return it."""
    inputs = Inputs(spark, data_dir)
    return stage_feed(
        Warehouse.fresh(spark),
        inputs.stream("landed_objects"),
        inputs.catalog(),
        "film.movies",
    ).read()


def preview_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five data records of every readable CSV, zip or workbook file."""
    inputs = Inputs(spark, data_dir)
    catalog = inputs.catalog()
    files = records.route_files(inputs.objects(), catalog)
    preview = records.read_leading_records(files, catalog.entities, PREVIEW_RECORDS)
    return preview.select(*OBJECT_ID, "row_no", "table_id", "fields")


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose header has drifted from the catalog schema.

    Loads map columns by position, so a reordered or added column would silently misalign values.
    """
    inputs = Inputs(spark, data_dir)
    return quality.detect_header_drift(inputs.objects(), inputs.catalog())


def reject_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records with their raw fields and return the rejection reasons."""
    inputs = Inputs(spark, data_dir)
    quarantine_table = Warehouse.fresh(spark).control("rejected_records")
    quarantine_table.append(
        quality.find_invalid_records(inputs.objects(), inputs.catalog())
    )
    return quarantine_table.read().drop("fields")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each catalog column in the landed files: empty count, unparsable count and maximum length."""
    inputs = Inputs(spark, data_dir)
    return quality.profile_columns(inputs.objects(), inputs.catalog())
