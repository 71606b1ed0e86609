"""Operations on the file registry. Each update is one atomic commit, regardless of how many files it affects."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime, timedelta
from threading import Event, Thread

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.functions.times import timestamp_literal
from lakedock.model import (
    ARRIVAL_ORDER,
    DISCARDED,
    FILE_REGISTRY_SCHEMA,
    REGISTERED,
    RUNNING,
)
from lakedock.operators import lifecycle
from lakedock.operators.routing import pending_files
from lakedock.session import checkpoint
from lakedock.skew import broadcast_if_small, with_sequential_ids
from lakedock.sources.pointer import ConcurrentWriteError, retry_on_conflict
from lakedock.sources.table import CommitMetadata, Table
from lakedock.sources.warehouse import Warehouse

CLAIM_BATCH_SIZE = 100

# Selects or derives rows from the current registry snapshot. It is called again after a write conflict.
FileSelector = Callable[[DataFrame], DataFrame]


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A pipeline run's job id, the UTC timestamp for its registry updates, and its heartbeat interval."""

    job_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    now: datetime = field(default_factory=_utc_now)
    heartbeat: timedelta = timedelta(minutes=5)

    def stamp(self, state: Column) -> dict[str, Column]:
        """Return the registry columns to set when this run moves a file to ``state``."""
        return {
            "state": state,
            "job_id": F.lit(self.job_id),
            "last_updated": timestamp_literal(self.now),
        }

    def may_take(self, *own_states: str) -> Column:
        """Return a predicate matching pending files and files claimed by this run in one of ``own_states``."""
        return (F.col("state") == REGISTERED) | self.holds(*own_states)

    def holds(self, *states: str) -> Column:
        """Return a predicate matching files that an earlier step or attempt of this run left in one of ``states``."""
        return F.col("state").isin(*states) & F.col("job_id").eqNullSafe(self.job_id)


class Registry:
    """Tracks the files that have been reported to the warehouse but not yet loaded."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def adopt(self, existing: DataFrame) -> Registry:
        """Seed the registry from existing rows, unless the warehouse already has a registry."""
        self.table().adopt(existing)
        return self

    def table(self) -> Table:
        return self.warehouse.control("file_reg", FILE_REGISTRY_SCHEMA)

    def read(self) -> DataFrame:
        return self.table().read()

    def may_start(self) -> bool:
        """Return whether files are pending and no run is active."""
        return lifecycle.check_run_readiness(self.read()).first().may_start

    @retry_on_conflict
    def register(
        self,
        selector: FileSelector,
        job_id: str,
        metadata: CommitMetadata | None = None,
    ) -> DataFrame:
        """Add files as Registered and return them with their new ids. Ids are never reused."""
        table = self.table()
        registry = table.read()
        files = selector(registry).withColumns(
            {
                "state": F.lit(REGISTERED),
                "job_id": F.lit(job_id),
                "last_updated": F.lit(None).cast("timestamp_ntz"),
            }
        )
        files, last_id = with_sequential_ids(files, "id", after=self._last_id(table))
        table.append(
            files.select(*registry.columns), {**(metadata or {}), "last_id": last_id}
        )
        return files

    @retry_on_conflict
    def claim(self, selector: FileSelector, run: Run) -> DataFrame:
        """Mark the selected files Running for ``run`` and return them. No two runs can claim the same file.

        Discarded files keep their state; otherwise an interrupted run would leave them eligible for loading.
        """
        table = self.table()
        state = F.when(F.col("state") == DISCARDED, DISCARDED).otherwise(RUNNING)
        files = checkpoint(selector(table.read()).withColumns(run.stamp(state)))
        self._apply(table, files, {"claimed_by": run.job_id})
        return files

    @retry_on_conflict
    def restore(self, selector: FileSelector, run: Run) -> None:
        """Reinsert removed files into the registry with their original ids, claimed by ``run``."""
        table = self.table()
        restored = (
            selector(table.read())
            .join(table.read(), "id", "left_anti")
            .withColumns(run.stamp(F.lit(RUNNING)))
        )
        table.append(restored.select(*table.schema.names))

    def still_held(self, files: DataFrame, run: Run) -> DataFrame:
        """Filter ``files`` to those still claimed by ``run``, dropping lost claims regardless of their outcome."""
        return self._held(self.table(), files, run)

    @contextmanager
    def kept_alive(self, claimed: DataFrame, run: Run) -> Iterator[None]:
        """Renew the claim on every heartbeat while the block runs, so a slow run is not treated as crashed."""
        stop_event = Event()

        def send_heartbeats() -> None:
            while not stop_event.wait(run.heartbeat.total_seconds()):
                with suppress(ConcurrentWriteError):
                    self.update(
                        claimed.withColumns(
                            replace(run, now=_utc_now()).stamp(F.col("state"))
                        ),
                        holder=run,
                    )

        heartbeat_thread = Thread(target=send_heartbeats, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()

    def claim_next(self, run: Run, size: int = CLAIM_BATCH_SIZE) -> DataFrame:
        """Claim up to ``size`` of the oldest pending files."""
        return self.claim(
            lambda registry: pending_files(registry)
            .orderBy(*ARRIVAL_ORDER)
            .limit(size),
            run,
        )

    @retry_on_conflict
    def update(
        self,
        updates: DataFrame,
        metadata: CommitMetadata | None = None,
        holder: Run | None = None,
    ) -> None:
        """Set state, job_id and last_updated from one row per ``id``. The Deleted state removes a file.

        If ``holder`` is given, only files still claimed by that run are updated.
        """
        table = self.table()
        self._apply(
            table, self._held(table, updates, holder) if holder else updates, metadata
        )

    @retry_on_conflict
    def requeue(self, selector: FileSelector, now: datetime) -> None:
        """Reset the selected files to Registered so they can be claimed again."""
        table = self.table()
        requeued = selector(table.read()).withColumns(
            {"state": F.lit(REGISTERED), "last_updated": timestamp_literal(now)}
        )
        self._apply(table, requeued, {"claimed_by": None})

    def requeue_stuck(self, now: datetime, timeout: timedelta) -> None:
        """Requeue the files that a crashed run left Running or Ready."""
        self.requeue(
            lambda registry: registry.filter(lifecycle.is_stuck(now, timeout)), now
        )

    @staticmethod
    def _held(table: Table, files: DataFrame, run: Run) -> DataFrame:
        if table.notes.get("claimed_by") == run.job_id:
            return files
        claimed = table.read().filter(
            (F.col("job_id") == run.job_id) & (F.col("state") != REGISTERED)
        )
        return files.join(broadcast_if_small(claimed.select("id")), "id", "left_semi")

    @staticmethod
    def _apply(
        table: Table, updates: DataFrame, metadata: CommitMetadata | None = None
    ) -> None:
        partitions = table.holding(updates.select("id"))
        table.replace(
            partitions, lifecycle.apply_updates(partitions.rows, updates), metadata
        )

    @staticmethod
    def _last_id(table: Table) -> int:
        """Return the highest id ever assigned. Rows get deleted, so it cannot be derived from the current ones."""
        if "last_id" in table.notes or not table.exists:
            return table.notes.get("last_id", 0)
        return table.as_adopted().agg(F.max("id")).first()[0] or 0
