"""The ingest job: apply the page cutoff, budget and validation to landed pages, then load them."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators.budget import RUN_BUDGET, resolve_fetch_outcomes
from forgepulse.operators.normalize import (
    flatten_events,
    filter_rejected,
    validate_page_events,
)
from forgepulse.operators.pages import MAX_PAGES, assemble_fetches, unnest_content
from forgepulse.plans.export import refresh_export
from forgepulse.plans.store import EventStore
from forgepulse.schemas import FETCH_KEY, POSITION_KEY
from forgepulse.session import cached
from forgepulse.sources.landing import read_landed_pages
from forgepulse.sources.scratch import checkpoint

log = logging.getLogger(__name__)

INVALID_POLICIES = ("end_run", "quarantine", "fail")


class InvalidEventError(ValueError):
    """Raised when a fetch contains an invalid event and `on_invalid` is `fail`."""


@dataclass(frozen=True)
class IngestRules:
    """Ingestion limits and the policy for invalid events.

    Attributes:
        max_pages: Maximum number of pages accepted per fetch.
        budget: Row count after which a run admits no further fetches, or None for no limit.
        on_invalid: How to handle an invalid event. `end_run` discards its entire fetch and ends
            the run. `quarantine` quarantines only that event. `fail` raises `InvalidEventError`
            and the job stores nothing.
    """

    max_pages: int = MAX_PAGES
    budget: int | None = RUN_BUDGET
    on_invalid: str = "end_run"

    def __post_init__(self):
        if self.on_invalid not in INVALID_POLICIES:
            raise ValueError(f"on_invalid must be one of {INVALID_POLICIES}")


DEFAULT_RULES = IngestRules()

# For backfilling archived pages: load as many valid events as possible.
BACKFILL_RULES = IngestRules(budget=None, on_invalid="quarantine")


def ingest_feed(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    export: str | None = None,
    rules: IngestRules = DEFAULT_RULES,
    clock: datetime | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Ingest the unfinished runs in `landing_path` into the event store, then refresh the export.

    Designed to run on a schedule: finished runs are skipped, and a failure at any point is
    recovered by the next invocation. Returns the run log entries of this invocation.
    """
    store = EventStore(spark, store_path)
    pages_df = read_landed_pages(spark, landing_path, file_format, store.torn_lines)
    report_df = ingest_pages(pages_df, store, rules, clock)
    if export:
        refresh_export(store.events, export)
    return report_df


def ingest_pages(
    pages_df: DataFrame,
    store: EventStore,
    rules: IngestRules = DEFAULT_RULES,
    clock: datetime | None = None,
) -> DataFrame:
    """Store the events of the unfinished runs in `pages_df` and log each fetch's outcome.

    Returns the new run log entries. The entry for a failed fetch includes the `reject_reason` of
    its first invalid event.
    """
    new_pages_df = store.ledger.unfinished(pages_df)
    if new_pages_df is None:
        log.info("No unfinished runs for %s", store.events.root.location)
        return store.run_log.read([])

    with cached(
        _validate_fetches(new_pages_df, rules)
    ) as fetches_df, store.ledger.delivery() as tag:
        report_df = store.run_log.read(
            [store.run_log.write(_build_fetch_report(fetches_df, rules), tag)]
        )
        if rules.on_invalid == "fail":
            _raise_on_failure(report_df)

        accepted_df = fetches_df.join(
            report_df.filter(F.col("outcome") == "stored"), FETCH_KEY, "left_semi"
        )
        if rules.on_invalid == "quarantine":
            rejected_df = filter_rejected(
                unnest_content(accepted_df.filter(F.col("invalid") > 0))
            )
            store.rejected_events.write(rejected_df, tag)
        store.events.append(
            flatten_events(unnest_content(accepted_df), POSITION_KEY, clock), tag
        )

    log.info("Stored delivery %s in %s", tag, store.events.root.location)
    return store.run_log.read([store.run_log.find(tag)])


def build_run_report(store: EventStore) -> DataFrame:
    """Return the `outcome` and number of rows added for every fetch of every finished run."""
    columns = ["source_repo", "fetched", "outcome", "rows_added", "running_total"]
    return store.run_log.read().select(*FETCH_KEY, *columns)


def compute_run_totals(store: EventStore) -> DataFrame:
    """Compute each finished run's stored row count, distinct id count and latest event time."""
    run_totals = store.events.read().groupBy("run_id")
    run_totals = run_totals.agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.max("created_at").alias("latest_created_at"),
    )
    return (
        store.run_log.read()
        .select("run_id")
        .distinct()
        .join(run_totals, "run_id", "left")
        .fillna(0)
    )


def _validate_fetches(pages_df: DataFrame, rules: IngestRules) -> DataFrame:
    """Return fetches with their validated events, `invalid` count and first reject reason."""
    reject_reasons = F.flatten(
        F.transform("pages", lambda page: page["content"]["reject_reason"])
    )
    return (
        assemble_fetches(pages_df, rules.max_pages, content=validate_page_events())
        .withColumn("reasons", F.array_compact(reject_reasons))
        .select(
            *FETCH_KEY,
            "source_repo",
            "ending",
            F.col("count").alias("fetched"),
            F.array_size("reasons").alias("invalid"),
            F.get("reasons", 0).alias("reject_reason"),
            "pages",
        )
    )


def _build_fetch_report(fetches_df: DataFrame, rules: IngestRules) -> DataFrame:
    counts_df = fetches_df.drop("pages").withColumn(
        "count", F.col("fetched") - F.col("invalid")
    )
    is_failed = (
        F.lit(False) if rules.on_invalid == "quarantine" else F.col("invalid") > 0
    )
    # Outcome resolution has four branches, and Spark reuses no stage downstream of a cache. Without
    # a checkpoint, each would race to populate the cache and load every event just for the counts.
    return resolve_fetch_outcomes(checkpoint(counts_df), is_failed, rules.budget)


def _raise_on_failure(report_df: DataFrame) -> None:
    if (
        failure := report_df.filter(F.col("outcome") == "failed")
        .orderBy(*FETCH_KEY)
        .first()
    ):
        raise InvalidEventError(
            f"run {failure.run_id} fetched an invalid event from {failure.source_repo}: "
            f"{failure.reject_reason}"
        )
