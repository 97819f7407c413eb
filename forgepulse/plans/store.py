"""The event store: the append-only event table and its audit logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.times import convert_timestamps_to_utc
from forgepulse.operators.normalize import conform_events, filter_rejected
from forgepulse.plans.export import refresh_export
from forgepulse.schemas import (
    FETCH_KEY_SCHEMA,
    FETCH_KEY,
    LONG,
    POSITION_KEY_SCHEMA,
    RAW_EVENT_SCHEMA,
    STORED_EVENT_SCHEMA,
    STRING,
    schema,
)
from forgepulse.sources.days import write_by_day
from forgepulse.sources.landing import MALFORMED_LINE_SCHEMA
from forgepulse.sources.ledger import RunLedger
from forgepulse.sources.tables import Table

RUN_LOG_SCHEMA = schema(
    FETCH_KEY_SCHEMA,
    source_repo=STRING,
    fetched=LONG,
    outcome=STRING,
    rows_added=LONG,
    running_total=LONG,
    ending=STRING,
    invalid=LONG,
    reject_reason=STRING,
)

REJECTED_EVENT_SCHEMA = schema(
    POSITION_KEY_SCHEMA, source_repo=STRING, reject_reason=STRING, event_json=STRING
)

REJECTED_BATCH_SCHEMA = schema(
    FETCH_KEY_SCHEMA, bad_rows=LONG, reject_reason=STRING, example=STRING
)


class EventStore:
    """The set of tables under `location`. Each table is created on first write."""

    def __init__(self, spark: SparkSession, location: str):
        self.events = Table(spark, f"{location}/events", STORED_EVENT_SCHEMA)
        self.archive = Table(spark, f"{location}/archive", STORED_EVENT_SCHEMA)
        self.raw_events = Table(spark, f"{location}/raw_events", RAW_EVENT_SCHEMA)
        self.run_log = Table(spark, f"{location}/run_log", RUN_LOG_SCHEMA)
        self.rejected_events = Table(
            spark, f"{location}/rejected_events", REJECTED_EVENT_SCHEMA
        )
        self.refused_batches = Table(
            spark, f"{location}/refused_batches", REJECTED_BATCH_SCHEMA
        )
        self.torn_lines = Table(spark, f"{location}/torn_lines", MALFORMED_LINE_SCHEMA)
        self.ledger = RunLedger(self.events, self.run_log, [self.rejected_events])


def append_events(events: DataFrame, table: Table, tag: str | None = None) -> None:
    """Append typed events without deduplicating. Feed position columns are optional."""
    table.append(_with_feed_position(events), tag)


def load_history(events: DataFrame, table: Table) -> None:
    """Initialize `table` with a copy of `events` partitioned by day, unless it already exists."""
    if not table.exists():
        table.switch(
            table.state(),
            write_by_day(table, convert_timestamps_to_utc(_with_feed_position(events))),
        )


def _with_feed_position(events: DataFrame) -> DataFrame:
    missing_columns = {
        name: F.lit(None)
        for name in POSITION_KEY_SCHEMA.names
        if name not in events.columns
    }
    return events.withColumns(missing_columns)


def refused_batches(flat_batches: DataFrame) -> DataFrame:
    """Summarize batches with rows that fail type validation, with one example per batch."""
    return (
        filter_rejected(conform_events(flat_batches))
        .groupBy(*FETCH_KEY)
        .agg(
            F.count("*").alias("bad_rows"),
            F.min("reject_reason").alias("reject_reason"),
            F.min("created_at_text").alias("example"),
        )
    )


def exclude_rejected_batches(flat_batches: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the `rejected` batches and cast the remaining rows to the table's types."""
    return conform_events(flat_batches.join(rejected, FETCH_KEY, "left_anti"))


def append_and_export(
    flat_batches: DataFrame,
    store: EventStore,
    export_path: str | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Append each flat batch atomically, refresh the export, and return the rejected batches.

    Pass a `tag` that identifies the load to make reruns idempotent.
    """
    report_folder = store.refused_batches.write(refused_batches(flat_batches))
    rejected = store.refused_batches.read([report_folder])
    append_events(exclude_rejected_batches(flat_batches, rejected), store.events, tag)
    report_folder = store.refused_batches.commit(report_folder, tag)
    if export_path:
        refresh_export(store.events, export_path)
    return store.refused_batches.read([report_folder])
