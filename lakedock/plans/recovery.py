"""Reprocess files after the catalogs have been corrected.

The target tables have changed since these files arrived, so their SCD2 rows use the run time as the effective date.
Restarting an interrupted job with the same job id resumes the files it had claimed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedock.catalog import Catalog
from lakedock.model import ARCHIVED_COLUMNS, FAILED, READY, RUNNING
from lakedock.operators.deliveries import assign_load_order
from lakedock.operators.routing import route
from lakedock.operators.staged import latest_per_key
from lakedock.plans import outcomes
from lakedock.plans.ingest import ingest, load_claimed
from lakedock.plans.loading import EffectiveDatePolicy
from lakedock.plans.preparation import latest_copies
from lakedock.plans.registry import Registry, Run
from lakedock.sources.objects import ObjectStore
from lakedock.sources.warehouse import Warehouse


def retry_failed(
    warehouse: Warehouse, catalog: Catalog, objects: ObjectStore, run: Run
) -> DataFrame:
    """Reroute and reload files that are Failed, Ready or marked unsupported. No other run may be active.

    Returns the files with their outcomes and ``previous_state``.
    """

    def select_retryable(registry: DataFrame) -> DataFrame:
        is_retryable = (
            F.col("state").isin(FAILED, READY)
            | (F.col("failure") == outcomes.UNSUPPORTED)
            | run.holds(RUNNING)
        )
        return (
            outcomes.with_failure(warehouse, registry)
            .filter(is_retryable)
            .withColumn("previous_state", F.col("state"))
        )

    catalog.validate()
    return ingest(
        warehouse,
        catalog,
        objects,
        run,
        wanted=select_retryable,
        rule=EffectiveDatePolicy(load_time=run.now),
    )


def replay_discarded(warehouse: Warehouse, catalog: Catalog, run: Run) -> DataFrame:
    """Reroute and load discarded files using only their archived copies, and return them with their outcomes.

    Files are restored to the registry with their original ids and load order. The archive is not modified.
    Later replays skip files that loaded successfully and retry those that failed or are still unmatched.
    """
    catalog.validate()
    registry = Registry(warehouse)
    archived = warehouse.archived(None)
    loaded = (
        outcomes.outcome_log(warehouse)
        .read()
        .filter(F.col("outcome") == outcomes.LOADED)
    )
    discarded = latest_per_key(
        archived.select(*ARCHIVED_COLUMNS), ["id"], ["last_updated"]
    )

    def select_replayable(files: DataFrame) -> DataFrame:
        is_claimable = run.holds(RUNNING) | F.col("failure").isNotNull()
        files = outcomes.with_failure(
            warehouse, files.join(discarded, "id", "left_semi")
        ).filter(is_claimable)
        return assign_load_order(route(files, catalog))

    registry.restore(lambda _: discarded.join(loaded, "id", "left_anti"), run)
    claimed = registry.claim(select_replayable, run)
    fetch_content = partial(latest_copies, archived)
    return load_claimed(
        warehouse,
        catalog,
        catalog.entities,
        claimed,
        fetch_content,
        run,
        EffectiveDatePolicy(load_time=run.now),
    )
