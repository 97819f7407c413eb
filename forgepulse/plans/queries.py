"""End-to-end batch jobs that run on the dataset in `data_dir`.

Tables are written under `output`, or to a scratch directory if no output path is given.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.analytics import payloads
from forgepulse.operators import copies, normalize
from forgepulse.plans import dashboard, export, ingest, merges, store, upkeep
from forgepulse.schemas import (
    EVENT_COLUMNS,
    FETCH_KEY,
    NESTED_EVENT_SCHEMA,
    POSITION_KEY,
    STRING,
    schema,
)
from forgepulse.sources import exports
from forgepulse.sources.datasets import (
    DATASET_CLOCK,
    read_events,
    read_pages,
    read_raw_events,
    read_table,
    table_path,
)
from forgepulse.sources.scratch import scratch_path
from forgepulse.sources.tables import Table

ACTIONS_BY_TYPE = """
SELECT type, action, count(*) AS count, count(DISTINCT actor) AS actors
FROM events
WHERE action IS NOT NULL
GROUP BY type, action
"""


def _store_with_history(
    spark: SparkSession, data_dir: str, location: str
) -> store.EventStore:
    """Open an event store and, if empty, register the dataset's history without copying it."""
    event_store = store.EventStore(spark, location)
    if not event_store.events.state().folders:
        event_store.events.adopt(table_path(data_dir, "repo_events"))
    return event_store


def ingest_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = DATASET_CLOCK,
) -> DataFrame:
    """Ingest landed pages on top of the event history, export the table, and return the export."""
    output = output or scratch_path(spark, "ingest")
    _store_with_history(spark, data_dir, output)
    landing_path = table_path(data_dir, "feed_pages")
    ingest.ingest_feed(spark, landing_path, output, f"{output}/export", clock=clock)
    return exports.scan_events(spark, f"{output}/export")


def ingest_run_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = DATASET_CLOCK,
) -> DataFrame:
    """Ingest landed pages and return the outcome of each fetch from the run log."""
    event_store = store.EventStore(spark, output or scratch_path(spark, "ingest"))
    ingest.ingest_pages(read_pages(spark, data_dir), event_store, clock=clock)
    return ingest.build_run_report(event_store)


def ingest_valid_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = DATASET_CLOCK,
) -> DataFrame:
    """Ingest within the budget, quarantine invalid events, and return totals per stored fetch."""
    event_store = store.EventStore(spark, output or scratch_path(spark, "ingest"))
    rules = ingest.IngestRules(on_invalid="quarantine")
    report = ingest.ingest_pages(read_pages(spark, data_dir), event_store, rules, clock)
    columns = ["source_repo", "fetched", "invalid", "rows_added", "running_total"]
    return report.filter(F.col("outcome") == "stored").select(*FETCH_KEY, *columns)


def backfill_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = DATASET_CLOCK,
) -> DataFrame:
    """Load all landed pages without a budget, quarantine invalid events, and return the table."""
    event_store = store.EventStore(spark, output or scratch_path(spark, "backfill"))
    ingest.ingest_pages(
        read_pages(spark, data_dir), event_store, ingest.BACKFILL_RULES, clock
    )
    return event_store.events.read()


def validate_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid raw events and return each event's reject reason (null if valid)."""
    quarantine = store.EventStore(
        spark, output or scratch_path(spark, "validate")
    ).rejected_events
    validated = normalize.validate_events(read_raw_events(spark, data_dir))
    quarantine.append_missing(normalize.filter_rejected(validated))
    # Joining to the small quarantine table is cheaper than parsing every event again.
    positions = read_table(spark, data_dir, "raw_events").select(*POSITION_KEY)
    reasons = quarantine.read().select(*POSITION_KEY, "reject_reason").distinct()
    return positions.join(reasons, POSITION_KEY, "left")


def normalize_nested_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = DATASET_CLOCK,
) -> DataFrame:
    """Flatten typed nested events and quarantine those with invalid timestamps."""
    location = f"{output or scratch_path(spark, 'normalize')}/rejected_nested_events"
    quarantine = Table(
        spark, location, schema(NESTED_EVENT_SCHEMA, reject_reason=STRING)
    )
    validated = normalize.validate_nested_events(
        read_table(spark, data_dir, "nested_events")
    )
    quarantine.append_missing(
        normalize.filter_rejected(validated).select("received.*", "reject_reason")
    )
    return normalize.flatten_events(validated, ["run_id"], clock)


def append_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append pending flat batches to the event table, creating it if needed, and return it."""
    event_store = store.EventStore(spark, output or scratch_path(spark, "append"))
    store.append_and_export(read_table(spark, data_dir, "flat_batches"), event_store)
    return event_store.events.read().select(*FETCH_KEY, *EVENT_COLUMNS)


def append_and_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append pending flat batches to the event history, export the table, and return the export."""
    output = output or scratch_path(spark, "append")
    event_store = _store_with_history(spark, data_dir, output)
    store.append_and_export(
        read_table(spark, data_dir, "flat_batches"), event_store, f"{output}/export"
    )
    return exports.scan_events(spark, f"{output}/export")


def scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's events with the same reader the dashboard uses for exports."""
    return exports.scan_events(spark, table_path(data_dir, "repo_events"))


def query_snapshot(
    spark: SparkSession, data_dir: str, sql: str = ACTIONS_BY_TYPE
) -> DataFrame:
    """Run read-only `sql` over the dataset's events; by default, count actions per event type."""
    return export.query_snapshot(spark, table_path(data_dir, "repo_events"), sql)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, clock: datetime = DATASET_CLOCK
) -> DataFrame:
    """Compute all dashboard panels, using the dataset's events as the export."""
    return dashboard.refresh_dashboard(
        spark, table_path(data_dir, "repo_events"), clock
    )


def feed_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = DATASET_CLOCK,
) -> DataFrame:
    """Ingest landed pages on top of the event history, export, and return the dashboard panels."""
    output = output or scratch_path(spark, "ingest")
    _store_with_history(spark, data_dir, output)
    landing_path = table_path(data_dir, "feed_pages")
    return dashboard.feed_to_dashboard(
        spark, landing_path, output, f"{output}/export", clock=clock
    )


def dedupe_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate events into a new table, keeping the first occurrence of each, and return it."""
    return _round_trip_table(
        copies.dedupe_events(read_events(spark, data_dir)), output, "first_copies"
    )


def extract_commits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a table of commits from the deduplicated push events in landed pages."""
    return _round_trip_table(
        payloads.extract_commits(read_pages(spark, data_dir)), output, "commits"
    )


def time_to_close(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a table of response and close times for landed issues and pull requests."""
    return _round_trip_table(
        payloads.time_to_close(read_pages(spark, data_dir)), output, "items"
    )


def _round_trip_table(df: DataFrame, output: str | None, name: str) -> DataFrame:
    spark = df.sparkSession
    table = Table(spark, f"{output or scratch_path(spark, name)}/{name}", df.schema)
    table.replace(df)
    return table.read()


def merge_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert pending flat batches into the table keyed by event id, building it first if needed.

    Reruns with the same `output` are idempotent.
    """
    table = merges.UniqueEvents(
        spark, f"{output or scratch_path(spark, 'merge')}/unique_events"
    )
    if not table.rows.table.state().folders:
        table.build(read_events(spark, data_dir))
    table.merge(read_table(spark, data_dir, "flat_batches"))
    return table.read()


def expire_old_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = DATASET_CLOCK,
) -> DataFrame:
    """Load history into the live table, archive events over 30 days old, and report row counts.

    Reruns with the same `output` are idempotent: no rows are loaded or archived twice.
    """
    event_store = store.EventStore(spark, output or scratch_path(spark, "expire"))
    store.load_history(read_events(spark, data_dir), event_store.events)
    upkeep.expire_old_events(event_store.events, event_store.archive, clock)
    return upkeep.build_retention_report(event_store.events, event_store.archive)
