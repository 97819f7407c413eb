"""Run the jobs from a shell, a scheduler or spark-submit."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgepulse.analytics import queries as report_queries
from forgepulse.functions.times import resolve_utc_time
from forgepulse.models import queries as model_queries
from forgepulse.operators import queries as chart_queries
from forgepulse.operators.charts import LOOKBACK
from forgepulse.plans import dashboard, erasure, export, ingest, store, upkeep
from forgepulse.schemas import EVENT_SCHEMA, FLAT_BATCH_SCHEMA
from forgepulse.session import build_session
from forgepulse.sources import landing
from forgepulse.sources.exports import Export
from forgepulse.sources.tables import Table
from forgepulse.streaming.activity import (
    BoundedLiveMinutes,
    BusyRepos,
    FeedErrors,
    LiveMinutes,
)
from forgepulse.streaming.dashboard import LiveDashboard
from forgepulse.streaming.ingest import FeedIngest
from forgepulse.streaming.job import REFRESH_INTERVAL, LiveJob
from forgepulse.streaming.state import FirstCopies, RefState

LIVE_JOBS = {
    "dashboard": partial(LiveDashboard, lookback=LOOKBACK),
    "minutes": LiveMinutes,
    "bounded-minutes": BoundedLiveMinutes,
    "busy-repos": BusyRepos,
    "refs": RefState,
    "first-copies": FirstCopies,
}

REPORTS = {
    name: query
    for module in (chart_queries, report_queries, model_queries)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_ARGUMENTS = {
    "--landing": dict(required=True, help="folder of landed pages"),
    "--format": dict(
        choices=landing.FORMATS, default="parquet", help="format of landed files"
    ),
    "--store": dict(required=True, help="location of the event store"),
    "--export": dict(required=True, help="location of the export"),
    "--then-export": dict(metavar="EXPORT", help="export to refresh after new rows"),
    "--state": dict(required=True, help="location of the job's progress and result"),
    "--data": dict(
        required=True, help="folder with repo_events.parquet and the other inputs"
    ),
    "--max-pages": dict(type=int, default=ingest.DEFAULT_RULES.max_pages),
    "--budget": dict(
        type=int, default=ingest.DEFAULT_RULES.budget, help="rows per run; 0 for all"
    ),
    "--on-invalid": dict(
        choices=ingest.INVALID_POLICIES, default=ingest.DEFAULT_RULES.on_invalid
    ),
    "--clock": dict(type=datetime.fromisoformat, help="ISO time to take as now"),
    "--refresh": dict(
        type=float,
        default=REFRESH_INTERVAL.total_seconds(),
        help="seconds between looks",
    ),
    "--once": dict(action="store_true", help="take what has arrived, then stop"),
    "--by-day": dict(
        action="store_true", help="lay the export out in one folder per event day"
    ),
    "--raw": dict(
        action="store_true", help="the files hold raw JSON events, for the raw archive"
    ),
    "--file-mb": dict(type=int, default=upkeep.TARGET_FILE_BYTES // 1024**2),
    "--days": dict(
        type=int, default=upkeep.RETENTION.days, help="age at which events expire"
    ),
    "--tag": dict(help="name of this delivery, so that a retry adds nothing twice"),
    "--save": dict(
        help="new folder to write the result to as Parquet, instead of showing it"
    ),
    "files": dict(help="Parquet file or folder"),
    "requests": dict(help="Parquet file or folder with the logins in a column `actor`"),
    "table": dict(help="location of a table or an export"),
    "query": dict(help="a query over the table `events`"),
    "job": dict(choices=LIVE_JOBS),
    "name": dict(choices=REPORTS, metavar="NAME", help=", ".join(sorted(REPORTS))),
}


def _build_ingest_rules(args: Namespace) -> ingest.IngestRules:
    return ingest.IngestRules(args.max_pages, args.budget or None, args.on_invalid)


def _run_streaming_job(job: LiveJob, stream: DataFrame, args: Namespace) -> DataFrame:
    job.start(
        stream, None if args.once else timedelta(seconds=args.refresh)
    ).awaitTermination()
    return job.read()


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the poller runs that have landed since the last invocation."""
    return ingest.ingest_feed(
        spark,
        args.landing,
        args.store,
        args.then_export,
        _build_ingest_rules(args),
        args.clock,
        args.format,
    )


def _stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest poller runs continuously as they land."""
    job = FeedIngest(
        spark, args.store, args.then_export, _build_ingest_rules(args), args.clock
    )
    _run_streaming_job(
        job, landing.stream_landed_files(spark, args.landing, args.format), args
    )


def _append(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append flat batches and list those that were rejected."""
    batches = spark.read.schema(FLAT_BATCH_SCHEMA).parquet(args.files)
    event_store = store.EventStore(spark, args.store)
    return store.append_and_export(batches, event_store, args.then_export, args.tag)


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Register existing event files in the store without copying them."""
    event_store = store.EventStore(spark, args.store)
    (event_store.raw_events if args.raw else event_store.events).adopt(args.files)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Refresh the export from the event table."""
    export.refresh_export(
        store.EventStore(spark, args.store).events, args.export, args.by_day
    )


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the rows that differ between the export and the event table."""
    return export.audit_snapshot(
        store.EventStore(spark, args.store).events.read(), args.export
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the event table's small files by event day."""
    upkeep.compact_events(
        store.EventStore(spark, args.store).events, args.file_mb * 1024**2
    )


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Move events older than the retention period to the archive."""
    event_store = store.EventStore(spark, args.store)
    upkeep.expire_old_events(
        event_store.events, event_store.archive, args.clock, timedelta(days=args.days)
    )


def _erase(spark: SparkSession, args: Namespace) -> DataFrame:
    """Erase the requested accounts' events and list the obsolete files that must be deleted."""
    event_store = store.EventStore(spark, args.store)
    report = erasure.erase_accounts(
        spark.read.parquet(args.requests), event_store, args.then_export
    )
    for path in erasure.find_obsolete_paths(event_store, args.then_export):
        print(path)
    return report


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a table or an export no longer needs."""
    for dataset in (Table(spark, args.table, EVENT_SCHEMA), Export(spark, args.table)):
        if dataset.exists():
            for folder in dataset.unused_folders():
                print(dataset.root.uri(folder))


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute all panels of the dashboard."""
    return dashboard.refresh_dashboard(spark, args.export, args.clock)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a read-only query over the export."""
    return export.query_snapshot(spark, args.export, args.query)


def _live(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job over the full event table, updating its result as rows are appended."""
    job = LIVE_JOBS[args.job](spark, args.state)
    return _run_streaming_job(
        job, job.follow(store.EventStore(spark, args.store).events), args
    )


def _monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Continuously update the poller's hourly error counts."""
    landing_stream = landing.stream_landed_files(spark, args.landing, args.format)
    return _run_streaming_job(FeedErrors(spark, args.state), landing_stream, args)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one chart, report or model on a dataset."""
    query = REPORTS[args.name]
    accepts_clock = "clock" in inspect.signature(query).parameters
    return query(
        spark,
        args.data,
        **({"clock": resolve_utc_time(args.clock)} if accepts_clock else {}),
    )


_INGEST = (
    "--landing --format --store --then-export --max-pages --budget --on-invalid --clock"
)

_COMMANDS: dict[str, tuple[Callable, str]] = {
    "ingest": (_ingest, f"{_INGEST} --save"),
    "stream-ingest": (_stream_ingest, f"{_INGEST} --refresh --once"),
    "append": (_append, "files --store --then-export --tag --save"),
    "adopt": (_adopt, "files --store --raw"),
    "export": (_export, "--store --export --by-day"),
    "audit": (_audit, "--store --export --save"),
    "compact": (_compact, "--store --file-mb"),
    "expire": (_expire, "--store --days --clock"),
    "erase": (_erase, "requests --store --then-export --save"),
    "unused": (_unused, "table"),
    "dashboard": (_dashboard, "--export --clock --save"),
    "sql": (_sql, "query --export --save"),
    "live": (_live, "job --store --state --refresh --once --save"),
    "monitor": (_monitor, "--landing --format --state --refresh --once --save"),
    "report": (_report, "name --data --clock --save"),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = ArgumentParser(prog="forgepulse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or save its result, if any."""
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("forgepulse").setLevel(logging.INFO)

    result = args.run(build_session(f"forgepulse {args.command}"), args)
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(100, truncate=False)
