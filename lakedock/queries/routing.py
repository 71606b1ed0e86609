"""Queries for routing registered files to tables and validating the catalogs that drive routing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.functions.times import compact_time
from lakedock.operators import routing, specs
from lakedock.plans.preparation import route_files
from lakedock.plans.registry import CLAIM_BATCH_SIZE, Run
from lakedock.queries.film import NOW, create_seeded_warehouse
from lakedock.sources.inputs import Inputs


def route_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim and route all pending files; archive and discard those that match no pattern."""
    inputs = Inputs(spark, data_dir)
    catalog = inputs.catalog()
    files = route_files(
        create_seeded_warehouse(inputs, registry=True), catalog, inputs.store(), Run()
    )
    file_columns = ["id", "bucket", "key_path", "file", "file_size"]
    setting_columns = ["database_nm", "table_nm", "preproc"]
    return (
        routing.with_entity_settings(files, catalog, *setting_columns)
        .withColumn("time_text", compact_time(F.col("created")))
        .select(
            *file_columns,
            "time_text",
            "state",
            "table_id",
            *setting_columns,
            "name",
            "subfolder",
        )
    )


def drain_backlog_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the backlog into claim batches of 100 files and summarise each batch.

    This shows in advance how many runs are needed to drain the backlog and how much data each will process.
    """
    inputs = Inputs(spark, data_dir)
    return routing.build_claim_schedule(
        inputs.read("file_reg"), inputs.catalog(), CLAIM_BATCH_SIZE
    )


def plan_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog per target table, in load order.

    Files for the same table must be merged in order by a single writer; different tables can load in parallel.
    """
    inputs = Inputs(spark, data_dir)
    return routing.build_load_plan(inputs.read("file_reg"), inputs.catalog())


def feed_freshness(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report each feed's backlog age and whether it has gone unusually long without a delivery."""
    inputs = Inputs(spark, data_dir)
    return routing.compute_freshness(
        inputs.objects(), inputs.read("file_reg"), inputs.catalog(), now
    )


def route_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered files whose name matches multiple entities.

    Routing picks the lowest table_id, so these files may be loaded into the wrong table.
    """
    inputs = Inputs(spark, data_dir)
    return routing.find_ambiguous_files(inputs.read("file_reg"), inputs.catalog())


def pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files matched and routed by each pattern to identify unused and shadowed patterns."""
    inputs = Inputs(spark, data_dir)
    return routing.compute_pattern_coverage(inputs.read("file_reg"), inputs.catalog())


def unmatched_name_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the unmatched files that routing would discard by file name pattern.

    A large group indicates a feed that is misnamed or missing from the catalog.
    """
    inputs = Inputs(spark, data_dir)
    return routing.group_unmatched_files(inputs.read("file_reg"), inputs.catalog())


def schema_from_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns and data types of each target table.

    Unknown type names silently default to string, so use this to check a table's resolved schema.
    """
    return specs.table_columns(Inputs(spark, data_dir).catalog())


def table_load_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's file options and column roles.

    Defaults are applied and encodings normalised exactly as they are during a load.
    """
    return specs.load_settings(Inputs(spark, data_dir).catalog())


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog entries that cannot be loaded and the number of pending files each one blocks."""
    inputs = Inputs(spark, data_dir)
    return specs.count_blocked_files(inputs.read("file_reg"), inputs.catalog())
