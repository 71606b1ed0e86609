"""Suggest entities and catalog entries for unmatched files that routing would discard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakedock.operators.drafting import draft_catalog
from lakedock.operators.suggestions import suggest_entities
from lakedock.sources.inputs import Inputs


def suggest_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a target table for each file from its content, using successfully routed files as training data."""
    inputs = Inputs(spark, data_dir)
    return suggest_entities(inputs.objects(), inputs.catalog())


def draft_catalog_for_new_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft catalog rows for the feeds without an entity: pattern, dialect, columns, types and key.

    The drafts are a starting point for onboarding a feed; nothing is written to the catalogs.
    """
    inputs = Inputs(spark, data_dir)
    return draft_catalog(inputs.objects(), inputs.catalog())
