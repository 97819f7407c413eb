"""Entry points that run each analytics report on the dataset in `data_dir`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forgepulse.analytics import (
    activity,
    actors,
    audiences,
    communities,
    contributions,
    graph,
    polling,
    refs,
    sketches,
    stars,
)
from forgepulse.sources.datasets import (
    DATASET_CLOCK,
    read_events,
    read_pages,
    read_table,
)
from forgepulse.sources.scratch import scratch_path
from forgepulse.sources.tables import Table


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches by day and outcome."""
    return polling.fetch_outcomes(read_pages(spark, data_dir))


def rate_limit_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum rate limit and poll interval wait times per run."""
    return polling.rate_limit_waits(read_pages(spark, data_dir))


def source_starvation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each listed source was skipped because the run budget was exhausted."""
    source_lists = read_table(spark, data_dir, "source_lists")
    poll_runs = read_table(spark, data_dir, "poll_runs")
    return polling.source_starvation(
        source_lists, poll_runs, read_pages(spark, data_dir)
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the event ID overlap between consecutive fetches of each repository."""
    return polling.feed_gaps(read_pages(spark, data_dir))


def reconcile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched events present in and missing from the event table, per polled repository."""
    return polling.reconcile_feed(
        read_pages(spark, data_dir), read_events(spark, data_dir)
    )


def repo_freshness(
    spark: SparkSession, data_dir: str, clock: datetime = DATASET_CLOCK
) -> DataFrame:
    """Classify each listed repository as fresh, stale or missing."""
    source_lists = read_table(spark, data_dir, "source_lists")
    return polling.repo_freshness(source_lists, read_events(spark, data_dir), clock)


def ingest_outages(
    spark: SparkSession, data_dir: str, clock: datetime = DATASET_CLOCK
) -> DataFrame:
    """Find ingestion gaps longer than three hours, including any ongoing gap."""
    return polling.ingest_outages(read_events(spark, data_dir), clock)


def poll_intervals(
    spark: SparkSession, data_dir: str, clock: datetime = DATASET_CLOCK
) -> DataFrame:
    """Compute the poll interval each listed repository needs to avoid missing events."""
    source_lists = read_table(spark, data_dir, "source_lists")
    return polling.poll_intervals(source_lists, read_events(spark, data_dir), clock)


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity by organization, repository and event type, with a grand total."""
    return activity.activity_rollup(read_events(spark, data_dir))


def top_repos_per_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most active repositories in each organization."""
    return activity.top_repos_per_org(read_events(spark, data_dir))


def trending_repos(
    spark: SparkSession, data_dir: str, clock: datetime = DATASET_CLOCK
) -> DataFrame:
    """Return the ten repositories whose activity grew most in the last two days."""
    return activity.trending_repos(read_events(spark, data_dir), clock)


def minute_series_filled(
    spark: SparkSession, data_dir: str, clock: datetime = DATASET_CLOCK
) -> DataFrame:
    """Build gap-filled per-minute time series for the top ten repositories of the last two days."""
    return activity.minute_series_filled(read_events(spark, data_dir), clock)


def weekly_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekday-by-hour activity heat map for each organization."""
    return activity.activity_by_weekday_hour(read_events(spark, data_dir))


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a repository's activity far exceeded its trailing weekly baseline."""
    return activity.activity_spikes(read_events(spark, data_dir))


def issue_and_pull_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly issue and pull request throughput and the cumulative backlog change."""
    return contributions.issue_and_pull_flow(read_events(spark, data_dir))


def contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each repository's pushes are among its top contributors."""
    return contributions.contributor_concentration(read_events(spark, data_dir))


def contribution_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel from star to fork to pull request for each repository."""
    return contributions.contribution_funnel(read_events(spark, data_dir))


def branch_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lifetime and push count of each branch."""
    return refs.branch_lifetimes(read_events(spark, data_dir))


def tag_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each repository tags a release."""
    return refs.tag_cadence(read_events(spark, data_dir))


def actor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an activity profile for each actor."""
    return actors.actor_profiles(read_events(spark, data_dir))


def rolling_active_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new actors and rolling 1-, 7- and 28-day active actors per day."""
    return actors.rolling_active_actors(read_events(spark, data_dir))


def actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each actor's events."""
    return actors.actor_sessions(read_events(spark, data_dir))


def actor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actor retention by weekly cohort."""
    return actors.actor_retention(read_events(spark, data_dir))


def related_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's top five related repositories by audience overlap."""
    return audiences.related_repos(read_events(spark, data_dir))


def similar_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repository pairs with high audience similarity, such as mirrors."""
    return audiences.similar_repos(read_events(spark, data_dir))


def coordinated_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actor pairs that repeatedly star the same repositories at about the same time."""
    return stars.coordinated_stars(read_events(spark, data_dir))


def resolve_renamed_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every known name of a repository to its current name."""
    return graph.resolve_renamed_repos(read_events(spark, data_dir))


def repo_ecosystems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of repositories linked by people who push to more than one."""
    return graph.repo_ecosystems(read_events(spark, data_dir))


def repo_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repositories with PageRank."""
    return graph.repo_influence(read_events(spark, data_dir))


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of repositories that share many human actors."""
    return communities.repo_communities(read_events(spark, data_dir))


def approx_distinct_actors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches to `output` and estimate distinct actors per organization from them."""
    table = Table(
        spark, output or scratch_path(spark, "sketches"), sketches.ACTOR_SKETCHES
    )
    table.replace(sketches.daily_actor_sketches(read_events(spark, data_dir)))
    return sketches.distinct_actors(table.read())


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the lag between event creation and first ingestion."""
    return sketches.ingest_lag(read_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent repositories, organizations and actors in the event table."""
    return sketches.heavy_hitters(read_events(spark, data_dir))
