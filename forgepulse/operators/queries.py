"""Individual ingest steps, chart queries and data quality checks for the dataset in `data_dir`."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions import names
from forgepulse.operators import budget, charts, copies, normalize, pages, quality
from forgepulse.schemas import EVENT_COLUMNS, FETCH_KEY
from forgepulse.sources.datasets import (
    DATASET_CLOCK,
    read_events,
    read_pages,
    read_raw_events,
    read_table,
)
from forgepulse.sources.scratch import materialize


def accept_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted pages of each fetch's last attempt, stopping at the first bad page."""
    return pages.accept_pages(read_pages(spark, data_dir))


def explode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode accepted pages into one row per element, with its JSON text and feed position."""
    return pages.explode_pages(read_pages(spark, data_dir))


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per run and source."""
    return pages.source_counts(read_pages(spark, data_dir))


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of source event counts within each run."""
    return budget.add_running_totals(_materialize_source_counts(spark, data_dir))


def run_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's count, running total and whether the record budget admits it."""
    return budget.admit_fetches(_materialize_source_counts(spark, data_dir))


def apply_run_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw events to the fetches admitted by the record budget."""
    raw_df = read_table(spark, data_dir, "raw_events")
    return budget.apply_run_budget(raw_df, raw_df.groupBy(*FETCH_KEY).count())


def _materialize_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the counts, which running totals read twice, so pages are decoded only once."""
    return materialize(source_counts(spark, data_dir), "fetch-counts")


def normalize_events(
    spark: SparkSession, data_dir: str, clock: datetime = DATASET_CLOCK
) -> DataFrame:
    """Flatten valid raw JSON events to the event table schema."""
    return normalize.normalize_events(read_raw_events(spark, data_dir), clock)


def resolve_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nested event's resolved repository alongside the two candidate names."""
    given_repo = F.col("repo.name")
    return read_table(spark, data_dir, "nested_events").select(
        "id",
        "source_repo",
        given_repo.alias("given_repo"),
        names.resolve_repo(given_repo, F.col("source_repo")).alias("repo"),
    )


def repo_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stored repository name and the organization derived from it."""
    repos_df = read_events(spark, data_dir).select("repo").distinct()
    return repos_df.withColumn("org", names.repo_owner(F.col("repo")))


def conform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged flat rows to the event table's types, with a reject reason for invalid rows."""
    conformed_df = normalize.conform_events(read_table(spark, data_dir, "flat_batches"))
    return conformed_df.select(*FETCH_KEY, *EVENT_COLUMNS, "reject_reason")


def stamp_ingest_time(
    spark: SparkSession, data_dir: str, clock: datetime = DATASET_CLOCK
) -> DataFrame:
    """Set the ingestion timestamp of the staged flat rows to `clock`."""
    return normalize.stamp_ingest_time(
        read_table(spark, data_dir, "flat_batches"), clock
    )


def drop_null_keys(
    spark: SparkSession, data_dir: str, key: str = "ref_type"
) -> DataFrame:
    """Return the stored rows that pass the null filter of the chart grouped by `key`."""
    return charts.drop_null_keys(read_events(spark, data_dir), key)


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per event type."""
    return charts.event_type_counts(read_events(spark, data_dir))


def ref_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per ref type."""
    return charts.ref_type_counts(read_events(spark, data_dir))


def ref_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ref type's share for the pie chart."""
    return charts.ref_type_shares(read_events(spark, data_dir))


def top_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten organizations by stored row count."""
    return charts.top_orgs(read_events(spark, data_dir))


def top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repositories by stored row count."""
    return charts.top_repos(read_events(spark, data_dir))


def events_per_minute(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = DATASET_CLOCK,
    lookback: timedelta = charts.LOOKBACK,
) -> DataFrame:
    """Count events per minute in the lookback window for the activity chart."""
    return charts.events_per_minute(read_events(spark, data_dir), clock, lookback)


def recent_events(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = DATASET_CLOCK,
    lookback: timedelta = charts.LOOKBACK,
) -> DataFrame:
    """Return the events in the activity chart's lookback window."""
    return charts.recent_events(read_events(spark, data_dir), clock, lookback)


def latest_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event timestamp as a data freshness check."""
    return charts.latest_event_time(read_events(spark, data_dir))


def refetch_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much re-fetched duplicates inflate each dashboard count."""
    return copies.refetch_inflation(read_events(spark, data_dir))


def profile_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a data quality profile for each column of the event table."""
    return quality.profile_events(read_events(spark, data_dir))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys per event type to monitor the feed for schema drift."""
    return quality.profile_payload_keys(read_raw_events(spark, data_dir))
