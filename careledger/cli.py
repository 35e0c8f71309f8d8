"""The command line: ``python -m careledger COMMAND``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from careledger.jobs import JOBS
from careledger.plans.classification.adoption import apply_rule_updates
from careledger.plans.loading.creation import create_warehouse
from careledger.plans.loading.loader import FilesRefused, LoadPolicy
from careledger.plans.loading.loads import load_deliveries
from careledger.plans.loading.refresh import (
    InputTurnedAway,
    MonthlyRun,
    close_month,
    refresh,
)
from careledger.plans.publishing.classified_table import (
    get_classified_output,
    update_classified,
)
from careledger.plans.publishing.database_sync import control_totals, sync
from careledger.plans.publishing.sql_tables import register
from careledger.plans.publishing.sql_views import publish_views
from careledger.plans.quality.unchecked import IS_REJECTED_SQL, ingest_unchecked_rows
from careledger.schema import UNCHECKED_ROWS
from careledger.session import build_session
from careledger.sources.database import Database
from careledger.sources.tables import DataFolder, read_table
from careledger.sources.warehouse import Warehouse
from careledger.streaming.claims import CareLevelTotals, ClaimLoader, OrphanClaimBuffer
from careledger.streaming.directory import StreamingFacilityDirectory
from careledger.streaming.report_batches import BatchStatus, ReportArrivals

MAX_DISPLAY_ROWS = 40

# Each streaming job, given the warehouse that it serves and the folder that it may use.
STREAMING_JOBS = {
    "load_claims": lambda store, folder: ClaimLoader(store, folder),
    "care_level_totals": lambda store, folder: CareLevelTotals(
        store.spark, store.location, folder
    ),
    "facility_directory": lambda store, folder: StreamingFacilityDirectory(
        store.spark, store.location, folder
    ),
    "orphan_hold": lambda store, folder: OrphanClaimBuffer(store.spark, folder),
    "batch_status": lambda store, folder: BatchStatus(store.spark, folder),
    "report_arrivals": lambda store, folder: ReportArrivals(store.spark, folder),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if files, extracts, batches or rows were left out."""
    options = vars(_build_parser().parse_args(arguments))
    command = options.pop("command")
    if command is _jobs:
        return _jobs()
    try:
        command(build_session(), **options)
    except FilesRefused as refusal:
        refusal.report.offences.show(MAX_DISPLAY_ROWS)
        print(refusal, file=sys.stderr)
        return 1
    except InputTurnedAway as refusal:
        refusal.details.show(MAX_DISPLAY_ROWS)
        print(refusal, file=sys.stderr)
        return 1
    return 0


def _create(spark: SparkSession, history: str, warehouse: str) -> None:
    """Create a warehouse from a folder of stored tables."""
    create_warehouse(spark, history, warehouse).show(MAX_DISPLAY_ROWS)


def _load(spark: SparkSession, deliveries: str, warehouse: str, as_of: bool) -> None:
    """Check delivered files and append them to a warehouse."""
    policy = LoadPolicy(accept_earlier_snapshot=as_of)
    report = load_deliveries(spark, deliveries, warehouse, policy)
    report.files.groupBy("target").sum("n_submitted", "n_inserted", "n_skipped").show()


def _refresh(spark: SparkSession, raw_input: str, warehouse: str) -> None:
    """Clean and load a month's extracts and reports, and publish the totals."""
    _show_run_summary(refresh(Warehouse.existing(spark, warehouse), raw_input))


def _month_end(spark: SparkSession, raw_input: str, warehouse: str) -> None:
    """Like refresh, but load short names and staff too, and set staff beside claims."""
    _show_run_summary(close_month(Warehouse.existing(spark, warehouse), raw_input))


def _show_run_summary(run: MonthlyRun) -> None:
    run.figures.show(MAX_DISPLAY_ROWS)
    run.raise_if_incomplete()


def _adopt(spark: SparkSession, raw_input: str, warehouse: str) -> None:
    """Put the rule draft and the team sheets into force."""
    decisions = apply_rule_updates(Warehouse.existing(spark, warehouse), raw_input)
    decisions.groupBy("table_name", "action").count().show()


def _admit(spark: SparkSession, raw_input: str, warehouse: str) -> None:
    """Check rows that bypassed the loader, and append the sound ones."""
    unchecked = read_table(spark, raw_input, UNCHECKED_ROWS)
    outcomes = ingest_unchecked_rows(Warehouse.existing(spark, warehouse), unchecked)
    outcomes.groupBy("table_name", "outcome").count().show(MAX_DISPLAY_ROWS)
    if count := outcomes.filter(IS_REJECTED_SQL).count():
        sys.exit(f"{count} row(s) were set aside")


def _store_classified(spark: SparkSession, warehouse: str) -> None:
    """Create or update the stored copy of the classified claims."""
    store = Warehouse.existing(spark, warehouse)
    update_classified(store.tables(), get_classified_output(store)).groupBy(
        "change"
    ).count().show()


def _register(spark: SparkSession, warehouse: str, database: str) -> None:
    """Name the eight tables, money included, in a database apart from the public views."""
    register(spark, warehouse, database)


def _publish(spark: SparkSession, warehouse: str, database: str) -> None:
    """Create or replace the public views in a database of the Spark catalogue."""
    publish_views(spark, warehouse, database).show(MAX_DISPLAY_ROWS)


def _sync(spark: SparkSession, warehouse: str) -> None:
    """Copy missing facilities and claims to the configured relational database."""
    database = Database.configured(spark)
    sync(DataFolder(spark, warehouse), database)
    control_totals(database).show(MAX_DISPLAY_ROWS)


def _stream(
    spark: SparkSession, landing: str, warehouse: str, job: str, every: str | None
) -> None:
    """Run a streaming job on the files that arrive in a landing folder."""
    store = Warehouse.existing(spark, warehouse)
    STREAMING_JOBS[job](store, f"{warehouse}/streams/{job}").start(
        landing, every
    ).awaitTermination()


def _run(
    spark: SparkSession, job: str, data: str, output: str | None, result: str | None
) -> None:
    """Run a job on a data folder, and show or save its result."""
    if output and "output_dir" not in inspect.signature(JOBS[job]).parameters:
        sys.exit(
            f"{job} writes no files of its own; use --result to save what it returns"
        )
    rows = (
        JOBS[job](spark, data, output_dir=output) if output else JOBS[job](spark, data)
    )
    if result:
        rows.write.parquet(result)
    else:
        rows.show(MAX_DISPLAY_ROWS)


def _jobs() -> int:
    """List the jobs that `run` accepts."""
    for name, job in JOBS.items():
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="careledger")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, *arguments: str) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=command.__doc__)
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    add(_create, "history", "warehouse")
    load = add(_load, "deliveries", "warehouse")
    load.add_argument(
        "--as-of", action="store_true", help="accept a facility's earlier snapshot"
    )
    add(_refresh, "raw_input", "warehouse")
    add(_month_end, "raw_input", "warehouse")
    add(_adopt, "raw_input", "warehouse")
    add(_admit, "raw_input", "warehouse")
    add(_store_classified, "warehouse")
    add(_register, "warehouse", "database")
    add(_publish, "warehouse", "database")
    add(_sync, "warehouse")
    stream = add(_stream, "landing", "warehouse")
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--every", help="keep running, and look for files this often: '1 minute'"
    )
    add(_jobs)
    run = add(_run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data", help="a warehouse, or any folder of NAME.parquet tables")
    run.add_argument("--output", help="where a job that writes keeps its files")
    run.add_argument("--result", help="a new folder to save the result in, as Parquet")
    return parser
