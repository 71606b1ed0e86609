"""The command line: ``python -m lakedock COMMAND --inputs FOLDER --warehouse FOLDER``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from lakedock import queries
from lakedock.model import HISTORY, OVERWRITE
from lakedock.operators.arrivals import LandingZone
from lakedock.plans import ingest, loading, outcomes, preparation, recovery
from lakedock.plans.merges import read_latest_changes
from lakedock.plans.rebuild import rebuild_table
from lakedock.plans.registry import Registry, Run
from lakedock.session import build_session
from lakedock.sources.inputs import CATALOGS, Inputs
from lakedock.sources.warehouse import Warehouse
from lakedock.streaming.ingest import follow_queue, ingest_queue
from lakedock.streaming.queue import drain_queue

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Job:
    """One invocation. Each public method is a command, and its docstring is the help text."""

    inputs: Inputs
    warehouse: Warehouse
    this_run: Run

    def init(self, tables: Sequence[str]) -> None:
        """Start the warehouse from the registry and the named tables of the inputs, without copying them."""
        if self.inputs.has("file_reg"):
            Registry(self.warehouse).adopt(self.inputs.read("file_reg"))
        for name in tables:
            self.warehouse.target(name).adopt(self.inputs.read(name.partition(".")[2]))

    def register(self) -> None:
        """Drain the queue into the registry."""
        drain_queue(
            self.warehouse, self.inputs.stream("queue_messages"), self.this_run.job_id
        )

    def route(self) -> None:
        """Claim and route the backlog; archive and discard the files that match no pattern."""
        preparation.route_files(
            self.warehouse, self.inputs.catalog(), self.inputs.store(), self.this_run
        )

    def preprocess(self) -> None:
        """Stage the CSVs of routed files, and mark each file Ready or Failed."""
        preparation.preprocess(
            self.warehouse, self.inputs.catalog(), self.inputs.store(), self.this_run
        )

    def merge(self) -> None:
        """Load the CSVs that preprocess staged under the same job id."""
        ingest.merge_preprocessed(self.warehouse, self.inputs.catalog(), self.this_run)

    def load(
        self, table: str | None, limit: int | None, default_scd_type: str | None
    ) -> None:
        """Take the backlog all the way to its tables."""
        catalog = self.inputs.catalog(default_scd_type)
        store = self.inputs.store()
        ingest.ingest(
            self.warehouse, catalog, store, self.this_run, table=table, limit=limit
        )

    def load_keys(self, bucket_name: str, keys: Sequence[str]) -> None:
        """Register and load files of any size that lie in a bucket but that no message announces."""
        ingest.ingest_keys(
            self.warehouse,
            self.inputs.catalog(),
            self.inputs.store(),
            self.this_run,
            bucket_name,
            keys,
        )

    def load_csv(self, table: str, path: str, single_line: bool) -> None:
        """Merge the CSV at a path into a table, without the registry."""
        loading.load_csv(
            self.warehouse,
            self.inputs.catalog(),
            table,
            path,
            self.this_run.now,
            not single_line,
        )

    def resume(self) -> None:
        """Finish what a stopped run left behind, along with the backlog."""
        ingest.resume(
            self.warehouse, self.inputs.catalog(), self.inputs.store(), self.this_run
        )

    def requeue(self, timeout: timedelta) -> None:
        """Put the files that a crashed run left Running or Ready back in line."""
        Registry(self.warehouse).requeue_stuck(self.this_run.now, timeout)

    def retry(self, table: str | None) -> None:
        """Put failed files back in line, once their objects or the catalog have been put right."""
        entity = self.inputs.catalog().entity(table) if table else None
        outcomes.requeue_failed(self.warehouse, self.this_run.now, entity)

    def reload(self) -> None:
        """Route and load all failed files anew, under catalogs that have been corrected."""
        recovery.retry_failed(
            self.warehouse, self.inputs.catalog(), self.inputs.store(), self.this_run
        )

    def replay(self) -> None:
        """Load discarded files from the archive, now that the catalogs know their feeds."""
        recovery.replay_discarded(self.warehouse, self.inputs.catalog(), self.this_run)

    def rebuild(self, table: str, into: str) -> None:
        """Build a new table from another's archived files, read by the catalog as it is now."""
        rebuild_table(self.warehouse, self.inputs.catalog(), table, into)

    def drain(self) -> None:
        """Register all that the queue announces, then load it."""
        ingest_queue(self.warehouse, self.inputs, self.this_run)

    def follow(
        self,
        every: str | None,
        timeout: timedelta,
        landing_bucket: str,
        landing_prefix: str,
    ) -> None:
        """Register and load new landings as their messages arrive."""
        zone = LandingZone(landing_bucket, landing_prefix)
        follow_queue(
            self.warehouse,
            self.inputs,
            self.this_run.job_id,
            zone=zone,
            timeout=timeout,
            every=every,
        )

    def status(self) -> None:
        """Show each table's loaded and failed files and its rows."""
        catalog = self.inputs.catalog()
        tables = outcomes.reconcile_tables(self.warehouse, catalog)
        tables.orderBy("table_id").show(len(catalog.entities), truncate=False)

    def failures(self, output: str | None) -> None:
        """List the files that failed and still wait for a retry, each with its sender and error."""
        _write_or_show(outcomes.get_unresolved_failures(self.warehouse), output)

    def changes(self, table: str, output: str | None) -> None:
        """List the rows that a table gained and lost in its latest merge."""
        _write_or_show(read_latest_changes(self.warehouse.target(table)), output)

    def query(self, name: str, output: str | None) -> None:
        """Run one of the ready-made queries on the inputs."""
        _write_or_show(
            queries.get_queries_by_name()[name](self.inputs.spark, self.inputs.folder),
            output,
        )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakedock").setLevel(logging.INFO)

    spark = build_session()
    buckets = dict(options.pop("bucket", []))
    catalogs = options.pop("catalogs", CATALOGS)
    inputs = Inputs(
        spark,
        options.pop("inputs"),
        buckets,
        options.pop("files_per_batch", None),
        catalogs,
    )
    root = options.pop("warehouse", None)
    job_id = options.pop("job_id", None)
    job = Job(
        inputs,
        Warehouse(spark, root) if root else Warehouse.fresh(spark),
        Run(job_id) if job_id else Run(),
    )
    options.pop("command")(job, **options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakedock", description="Load arriving files into analytic tables."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(method: Callable, job_id: str | None = None) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            method.__name__.replace("_", "-"),
            help=method.__doc__,
            description=method.__doc__,
        )
        sub.set_defaults(command=method)
        sub.add_argument("--inputs", required=True, help="the folder of input datasets")
        if method is not Job.query:
            sub.add_argument(
                "--warehouse", required=True, help="the folder that the jobs write to"
            )
            sub.add_argument(
                "--job-id",
                default=job_id,
                help="give an earlier run's id to go on with its files",
            )
            sub.add_argument(
                "--files-per-batch",
                type=int,
                help="the most input files in one batch of a stream",
            )
            sub.add_argument(
                "--catalogs",
                nargs=2,
                default=CATALOGS,
                metavar=("ENTITIES", "ATTRIBUTES"),
                help="the input datasets to use as the two catalogs",
            )
            sub.add_argument(
                "--bucket",
                action="append",
                default=[],
                type=_bucket,
                metavar="NAME=URI",
                help="read this bucket's objects from here, and none from the dataset landed_objects",
            )
        return sub

    command(Job.init).add_argument("tables", nargs="*", metavar="DATABASE.TABLE")
    for method in (Job.register, Job.route, Job.preprocess, Job.merge):
        command(method)

    load = command(Job.load)
    load.add_argument(
        "--table", metavar="DATABASE.TABLE", help="only the files of this table"
    )
    load.add_argument("--limit", type=int, help="only so many files, the oldest first")
    load.add_argument(
        "--default-scd-type",
        choices=[OVERWRITE, HISTORY],
        help="for entities whose scd_type is null",
    )

    load_keys = command(Job.load_keys)
    load_keys.add_argument("bucket_name", metavar="BUCKET")
    load_keys.add_argument("keys", nargs="+", metavar="KEY")

    load_csv = command(Job.load_csv)
    load_csv.add_argument("table", metavar="DATABASE.TABLE")
    load_csv.add_argument("path")
    load_csv.add_argument(
        "--single-line",
        action="store_true",
        help="no field holds a line break, so split the file",
    )

    command(Job.resume)
    requeue = command(Job.requeue)
    command(Job.retry).add_argument(
        "--table", metavar="DATABASE.TABLE", help="only the files of this table"
    )
    command(Job.reload, job_id="reload")
    command(Job.replay, job_id="replay")

    rebuild = command(Job.rebuild)
    rebuild.add_argument("table", metavar="DATABASE.TABLE")
    rebuild.add_argument(
        "--into",
        required=True,
        metavar="DATABASE.TABLE",
        help="the name of the new table",
    )

    command(Job.drain, job_id="drain")
    follow = command(Job.follow, job_id="follow")
    follow.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it, stop when caught up",
    )
    follow.add_argument("--landing-bucket", default=LandingZone.bucket)
    follow.add_argument("--landing-prefix", default=LandingZone.prefix)
    for sub in (requeue, follow):
        sub.add_argument(
            "--timeout",
            type=_minutes,
            default="60",
            help="minutes after which a silent run is dead",
        )

    command(Job.status)
    failures = command(Job.failures)
    changes = command(Job.changes)
    changes.add_argument("table", metavar="DATABASE.TABLE")
    query = command(Job.query)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}"
        for name, job in queries.get_queries_by_name().items()
    )
    query.add_argument(
        "name", choices=sorted(queries.get_queries_by_name()), metavar="NAME"
    )
    for sub in (failures, changes, query):
        sub.add_argument(
            "--output",
            help="a new Parquet folder for all rows; without it, the first are shown",
        )
    return parser


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=80)


def _bucket(text: str) -> tuple[str, str]:
    name, uri = text.split("=", 1)
    return name, uri


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))
