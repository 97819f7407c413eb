"""Queries that run the streaming jobs against the dataset in `data_dir`.

The dataset is replayed as a sequence of file arrivals, and the job restarts from its checkpoint
for each arrival. Each query returns the job's final result.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators.panels import combine_panels
from forgepulse.plans.ingest import build_run_report
from forgepulse.sources.datasets import (
    DATASET_CLOCK,
    read_events,
    read_pages,
    read_table,
)
from forgepulse.sources.landing import stream_landed_files
from forgepulse.sources.scratch import scratch_path
from forgepulse.streaming import dashboard
from forgepulse.streaming.activity import (
    ALLOWED_LATENESS,
    BoundedLiveMinutes,
    BusyRepos,
    FeedErrors,
    LiveMinutes,
)
from forgepulse.streaming.ingest import FeedIngest
from forgepulse.streaming.job import stream_events
from forgepulse.streaming.replay import Replay, replay_runs
from forgepulse.streaming.state import FirstCopies, RefState

_CHART_COLUMNS = ["type", "ref_type", "org", "repo", "created_at"]


def _replay_in_ingest_order(
    spark: SparkSession, data_dir: str, *columns: str
) -> Replay:
    """Build a replay of all events in ingestion order, pruned to `columns` if any are given."""
    events = read_events(spark, data_dir)
    return Replay(
        events.select(*columns, "inserted_at") if columns else events, "inserted_at"
    )


def stream_ingest(
    spark: SparkSession, data_dir: str, clock: datetime = DATASET_CLOCK
) -> DataFrame:
    """Ingest runs as they land and return the outcome of each fetch from the run log."""
    job = FeedIngest(spark, scratch_path(spark, "live-ingest"), clock=clock)
    replay_runs(read_table(spark, data_dir, "feed_pages")).feed(
        [job], stream_landed_files
    )
    return build_run_report(job.tables)


def live_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time panels, each computed by its own job using the batch chart logic."""
    jobs = dashboard.create_summary_jobs(spark, scratch_path(spark, "summaries"))
    _replay_in_ingest_order(spark, data_dir, *_CHART_COLUMNS).feed(
        jobs.values(), stream_events
    )
    return combine_panels({name: job.read() for name, job in jobs.items()})


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time dashboard panels, computed by a single job."""
    job = dashboard.LiveDashboard(spark, scratch_path(spark, "dashboard"))
    return _replay_in_ingest_order(spark, data_dir, *_CHART_COLUMNS).through(
        job, stream_events
    )


def live_events_per_minute(
    spark: SparkSession, data_dir: str, clock: datetime = DATASET_CLOCK
) -> DataFrame:
    """Return recent per-minute event counts for the activity chart, including late events."""
    job = LiveMinutes(spark, scratch_path(spark, "minutes"))
    _replay_in_ingest_order(spark, data_dir, "created_at").through(job, stream_events)
    return job.recent(clock)


def live_minutes_with_lateness(
    spark: SparkSession, data_dir: str, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return all-time per-minute counts, dropping late rows with a `lateness` watermark delay."""
    job = BoundedLiveMinutes(spark, scratch_path(spark, "minutes"), lateness)
    return _replay_in_ingest_order(spark, data_dir, "created_at").through(
        job, stream_events
    )


def live_busy_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1-hour sliding windows in which a repository met the activity threshold."""
    job = BusyRepos(spark, scratch_path(spark, "busy-repos"))
    return _replay_in_ingest_order(
        spark, data_dir, "repo", "type", "created_at"
    ).through(job, stream_events)


def live_ref_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every branch and tag, and whether it currently exists."""
    job = RefState(spark, scratch_path(spark, "refs"))
    columns = ["repo", "ref_type", "ref", "type", "actor", "created_at"]
    return _replay_in_ingest_order(spark, data_dir, *columns).through(
        job, stream_events
    )


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, keeping the first record to arrive for each."""
    job = FirstCopies(spark, scratch_path(spark, "first-copies"))
    return _replay_in_ingest_order(spark, data_dir).through(job, stream_events)


def live_feed_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poller's hourly response and error counts."""
    job = FeedErrors(spark, scratch_path(spark, "feed-errors"))
    return Replay(read_pages(spark, data_dir), "run_id").through(
        job, stream_landed_files
    )
