"""Catalog-driven ingestion of incoming files into analytic tables with Spark."""

from lakedock.catalog import Catalog
from lakedock.plans.ingest import ingest, resume
from lakedock.plans.registry import Registry, Run
from lakedock.session import build_session
from lakedock.sources.inputs import Inputs
from lakedock.sources.warehouse import Warehouse

__all__ = [
    "Catalog",
    "Inputs",
    "Registry",
    "Run",
    "Warehouse",
    "build_session",
    "ingest",
    "resume",
]
