"""Queue-driven ingestion, run either once or continuously.

Both jobs use a job ID that is stable across restarts. This lets them resume the files they claimed
before a restart and distinguish those from files claimed by another active run.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.model import OBJECT_ID, READY, RUNNING
from lakedock.operators import lifecycle
from lakedock.operators.arrivals import LandingZone
from lakedock.plans.arrivals import register_new_files
from lakedock.plans.ingest import ingest
from lakedock.plans.loading import EffectiveDatePolicy
from lakedock.plans.outcomes import with_failure
from lakedock.plans.registry import Registry, Run
from lakedock.sources.inputs import Inputs
from lakedock.sources.warehouse import Warehouse
from lakedock.streaming.batches import MicroBatch, running_batches
from lakedock.streaming.queue import drain_queue, inspect_stream, quarantine_batch

log = logging.getLogger(__name__)

# IDs depend on message read order, so they are only a tiebreaker for otherwise identical notifications.
_EVENT_ORDER = ["created", *OBJECT_ID, "id"]


def ingest_queue(warehouse: Warehouse, inputs: Inputs, run: Run) -> None:
    """Drain the queue, registering every file it references, then load those files."""
    drain_queue(warehouse, inputs.stream("queue_messages"), run.job_id)
    _ingest_if_idle(
        warehouse, inputs, run, abandoned=F.lit(False), rule=EffectiveDatePolicy()
    )


def follow_queue(
    warehouse: Warehouse,
    inputs: Inputs,
    job_id: str,
    *,
    zone: LandingZone = LandingZone(),
    timeout: timedelta = timedelta(hours=1),
    every: str | None = None,
    poll_interval: timedelta = timedelta(seconds=15),
) -> None:
    """Register new files as their notifications arrive, and load pending files whenever no other run is active.

    If ``every`` is set, the registry is polled each ``poll_interval``, even if no message arrived. Otherwise the
    job loads once, after catching up with the queue. Catalogs and objects are re-read for each load.

    Each file arrival is loaded once, regardless of duplicate notifications or their format. A run with no
    heartbeat for ``timeout`` is considered dead, and its Running and Ready files are reclaimed, except those
    it reported as failed. A file older than a history row it would close gets the outcome 'late' and stays
    Ready. A rebuild merges it in chronological order, while ``retry_failed`` merges it as of the retry time.
    """

    def register_batch(batch: MicroBatch) -> None:
        quarantine_batch(warehouse, batch)
        register_new_files(warehouse, batch.rows, zone, job_id)

    messages_df = inspect_stream(inputs.stream("queue_messages"))
    with running_batches(
        messages_df, warehouse, "continuous_ingest", register_batch, every
    ) as query:
        is_active = True
        while is_active:
            query.awaitTermination(poll_interval.total_seconds() if every else None)
            is_active, run = query.isActive, Run(job_id)
            _ingest_if_idle(
                warehouse,
                inputs,
                run,
                lifecycle.is_stuck(run.now, timeout),
                EffectiveDatePolicy(hold_late=True),
            )


def _ingest_if_idle(
    warehouse: Warehouse,
    inputs: Inputs,
    run: Run,
    abandoned: Column,
    rule: EffectiveDatePolicy,
) -> None:
    is_claimable = run.may_take(RUNNING, READY) | abandoned
    is_locked = (F.col("state") == RUNNING) & ~is_claimable

    def exclude_failed(registry_df: DataFrame) -> DataFrame:
        return with_failure(warehouse, registry_df).filter(F.col("failure").isNull())

    def filter_claimable(registry_df: DataFrame) -> DataFrame:
        return exclude_failed(registry_df).filter(is_claimable)

    pending_count, locked_count = (
        exclude_failed(Registry(warehouse).read())
        .agg(F.count_if(is_claimable), F.count_if(is_locked))
        .first()
    )
    if pending_count and locked_count:
        log.info(
            "not loading: %d files are waiting, %d belong to another run",
            pending_count,
            locked_count,
        )
    elif pending_count:
        ingest(
            warehouse,
            inputs.catalog(),
            inputs.store(),
            run,
            wanted=filter_claimable,
            order=_EVENT_ORDER,
            rule=rule,
        )
