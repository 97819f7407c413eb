"""Polling health metrics: failures, wait times, missed events and redundant fetches."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.times import (
    DAY,
    HOUR,
    SECOND,
    epoch_seconds,
    in_period,
    seconds_between,
    time_literal,
    time_slot,
    resolve_utc_time,
)
from forgepulse.operators.budget import RUN_BUDGET, admit_fetches, source_block
from forgepulse.operators.charts import LOOKBACK, drop_null_keys
from forgepulse.operators.pages import (
    MAX_PAGES,
    accept_pages,
    assemble_fetches,
    classify_pages,
    page_ids,
    source_counts,
)
from forgepulse.operators.skew import (
    join_lookup,
    with_previous_value,
    with_exclusive_prefix_sum,
)
from forgepulse.schemas import FETCH_KEY
from forgepulse.sources.scratch import materialize

# Poller wait times: the minimum after a rate limit, the default when a rate limit has no reset
# time, and the default when a page with events has no poll interval.
MIN_RATE_LIMIT_WAIT_SECONDS = 60
DEFAULT_RATE_LIMIT_WAIT_SECONDS = 300
DEFAULT_POLL_WAIT_SECONDS = 60

EVENTS_PER_PAGE = 100


def fetch_outcomes(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Count fetches, restarted fetches and events by day and outcome."""
    day = F.col("first_fetched_at").cast("date").alias("day")
    return (
        assemble_fetches(pages, max_pages)
        .groupBy(day, F.col("ending").alias("outcome"))
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(F.col("attempt") > 1).alias("restarted"),
            F.sum("count").alias("events"),
        )
    )


def rate_limit_waits(pages: DataFrame) -> DataFrame:
    """Sum the seconds each run spent waiting on rate limits and poll intervals."""
    is_rate_limited = F.col("result") == "rate_limited"
    reset_epoch = F.col("rate_limit_reset")
    fetched_epoch = epoch_seconds(F.col("fetched_at"))
    reset_wait = (
        F.greatest(reset_epoch, fetched_epoch + MIN_RATE_LIMIT_WAIT_SECONDS)
        - fetched_epoch
    )
    limit_wait = F.when(
        reset_epoch.isNull(), DEFAULT_RATE_LIMIT_WAIT_SECONDS
    ).otherwise(reset_wait)
    poll_wait = F.coalesce("poll_interval", F.lit(DEFAULT_POLL_WAIT_SECONDS))
    has_events = F.col("result") == "events"
    return (
        classify_pages(pages)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(is_rate_limited).alias("limited"),
            F.sum(F.when(is_rate_limited, limit_wait).otherwise(0)).alias(
                "limit_wait_seconds"
            ),
            F.sum(F.when(has_events, poll_wait).otherwise(0)).alias(
                "poll_wait_seconds"
            ),
        )
    )


def source_starvation(
    source_lists: DataFrame,
    poll_runs: DataFrame,
    pages: DataFrame,
    max_pages: int = MAX_PAGES,
    budget: int = RUN_BUDGET,
) -> DataFrame:
    """Count the runs in which the budget admitted or starved each source, per source list.

    A run starves every source after the position where its budget was exhausted. A prefix sum of
    exhausted runs by list position gives the counts without cross joining sources and runs.
    """
    source_key = ["list_id", "source_ord"]
    fetch_counts = materialize(
        source_counts(pages, max_pages).drop("source_repo"), "fetch-counts"
    )
    fetches = join_lookup(admit_fetches(fetch_counts, budget), poll_runs, ["run_id"])
    is_admitted = F.col("admitted")
    fetch_stats = fetches.groupBy(*source_key).agg(
        F.count_if(is_admitted).alias("admitted_runs"),
        F.count_if(is_admitted & (F.col("running_total") >= budget)).alias(
            "exhausted_runs"
        ),
        F.sum(F.when(~is_admitted, F.col("count"))).alias("starved_events"),
        F.max(F.when(is_admitted, F.col("started_at"))).alias("last_admitted_at"),
    )
    source_stats = with_exclusive_prefix_sum(
        source_lists.withColumn("listed", F.lit(True)).join(
            fetch_stats, source_key, "full"
        ),
        "starved_runs",
        F.col("exhausted_runs"),
        keys=["list_id"],
        order=["source_ord"],
        block=source_block(),
    )
    runs_with_pages = poll_runs.join(fetch_counts.select("run_id").distinct(), "run_id")
    run_counts = runs_with_pages.groupBy("list_id").agg(F.count("*").alias("runs"))
    count_columns = ["runs", "admitted_runs", "starved_runs", "starved_events"]
    return join_lookup(
        source_stats.filter("listed"), run_counts, ["list_id"], "left"
    ).select(
        *source_key,
        "source_repo",
        *[F.zeroifnull(name).alias(name) for name in count_columns],
        "last_admitted_at",
    )


def feed_gaps(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Count the event IDs each fetch shares with the previous fetch of the same repository.

    High overlap indicates redundant polling; no overlap means events may have been missed.
    The page limit bounds the number of IDs per fetch, so they can be shuffled as a single array.
    """
    fetches = materialize(
        assemble_fetches(pages, max_pages, content=page_ids())
        .withColumn("id_set", F.array_distinct(F.flatten("pages.content")))
        .withColumn("ids", F.array_size("id_set").cast("long"))
        .select(*FETCH_KEY, "source_repo", "first_fetched_at", "ids", "id_set"),
        "fetch-ids",
    )
    fetches = fetches.filter(F.col("ids") > 0)
    lagged = with_previous_value(
        fetches.drop("id_set"),
        "previous",
        F.struct(*FETCH_KEY),
        keys=["source_repo"],
        order=["first_fetched_at", *FETCH_KEY],
        block=time_slot(F.col("first_fetched_at"), HOUR),
    )
    id_sets = fetches.select(*FETCH_KEY, "id_set")
    previous_id_sets = id_sets.select(F.struct(*FETCH_KEY), "id_set").toDF(
        "previous", "previous_ids"
    )
    overlap_count = F.array_size(F.array_intersect("id_set", "previous_ids")).cast(
        "long"
    )
    fetch_pairs = lagged.join(id_sets, FETCH_KEY).join(
        previous_id_sets, "previous", "left"
    )
    return fetch_pairs.select(
        *FETCH_KEY,
        "source_repo",
        "ids",
        F.col("previous.run_id").alias("previous_run_id"),
        overlap_count.alias("repeated_ids"),
        overlap_count.eqNullSafe(0).alias("possible_gap"),
    )


def reconcile_feed(
    pages: DataFrame, events: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Count the fetched IDs present in and missing from the event table, per polled repository."""
    fetched_ids = (
        accept_pages(pages, max_pages, content=page_ids())
        .select("source_repo", F.explode("content").alias("id"))
        .distinct()
    )
    stored_ids = events.filter(F.col("id").isNotNull()).select("id").distinct()
    counts = (
        fetched_ids.join(stored_ids.withColumn("stored", F.lit(True)), "id", "left")
        .groupBy("source_repo")
        .agg(F.count("*").alias("fetched_ids"), F.count("stored").alias("stored_ids"))
    )
    return (
        pages.select("source_repo")
        .distinct()
        .join(counts, "source_repo", "left")
        .fillna(0)
        .withColumn("missing_ids", F.col("fetched_ids") - F.col("stored_ids"))
    )


def repo_freshness(
    source_lists: DataFrame,
    events: DataFrame,
    clock: datetime | None = None,
    stale_after: timedelta = LOOKBACK,
) -> DataFrame:
    """Classify each listed repository as `fresh`, `stale` or `missing`.

    Events dated after `clock` are ignored so that they cannot mask staleness.
    """
    clock = resolve_utc_time(clock)
    created_at = F.col("created_at")
    latest_created_at = F.col("latest_created_at")
    latest_times = events.groupBy(F.col("repo").alias("source_repo")).agg(
        F.max(F.when(created_at <= time_literal(clock), created_at)).alias(
            "latest_created_at"
        ),
        F.max("inserted_at").alias("latest_inserted_at"),
    )
    state = (
        F.when(latest_created_at.isNull(), "missing")
        .when(latest_created_at < time_literal(clock - stale_after), "stale")
        .otherwise("fresh")
    )
    listed_repos = source_lists.groupBy("source_repo").agg(
        F.count_distinct("list_id").alias("lists")
    )
    return listed_repos.join(latest_times, "source_repo", "left").withColumn(
        "state", state
    )


def ingest_outages(
    events: DataFrame,
    clock: datetime | None = None,
    gap_threshold: timedelta = 3 * HOUR,
) -> DataFrame:
    """Find ingestion gaps longer than `gap_threshold`, which suggest a poller outage.

    An outage still ongoing at `clock` has a null `resumed_at`; rows inserted later are ignored.
    An outage cannot fit within a `gap_threshold` slot, so only per-slot min/max times are compared.
    """
    now = time_literal(resolve_utc_time(clock))
    sentinel_slot = events.sparkSession.range(1).select(
        (time_slot(now, gap_threshold) + 1).alias("slot")
    )
    slots = (
        events.filter(F.col("inserted_at") <= now)
        .groupBy(time_slot(F.col("inserted_at"), gap_threshold).alias("slot"))
        .agg(
            F.min("inserted_at").alias("resumed_at"),
            F.max("inserted_at").alias("last_at"),
        )
        .unionByName(sentinel_slot, allowMissingColumns=True)
    )
    block = F.shiftright("slot", 8)
    lagged = with_previous_value(
        slots, "stopped_at", F.col("last_at"), [], ["slot"], block
    )
    start = F.col("stopped_at")
    end = F.coalesce("resumed_at", now)
    seconds = seconds_between(start, end).cast("long").alias("seconds")
    return lagged.filter(end - start > F.lit(gap_threshold)).select(
        start, "resumed_at", seconds
    )


def poll_intervals(
    source_lists: DataFrame,
    events: DataFrame,
    clock: datetime | None = None,
    lookback: timedelta = 28 * DAY,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Compute the poll interval that avoids losing events to the page limit, per listed repository.

    `interval_seconds` is the shortest time within `lookback` between a distinct event and the one
    that evicts it from the repository's last page, rounded down. Zero means that no interval is
    short enough. The interval is capped at one day.
    """
    clock = resolve_utc_time(clock)
    fetch_capacity = max_pages * EVENTS_PER_PAGE
    event_time = F.col("created_at")
    distinct_events = (
        drop_null_keys(events, "repo", "id")
        .filter(in_period(event_time, clock - lookback, clock))
        .groupBy(F.col("repo").alias("source_repo"), "id")
        .agg(F.min(event_time).alias("created_at"))
    )
    # To limit skew from busy repositories, number rows in hourly blocks, then partition by row
    # number modulo fetch capacity. Adjacent rows in a partition are one full fetch apart.
    order = ["created_at", "id"]
    hour = time_slot(event_time, HOUR)
    numbered = with_exclusive_prefix_sum(
        distinct_events, "number", F.lit(1), ["source_repo"], order, hour
    )
    window = Window.partitionBy(
        "source_repo", F.col("number") % fetch_capacity
    ).orderBy("number")
    fill_times = (
        numbered.withColumn(
            "seconds",
            seconds_between(F.lag(event_time).over(window), event_time).cast("long"),
        )
        .groupBy("source_repo")
        .agg(F.count("*").alias("events"), F.min("seconds").alias("seconds"))
    )
    listed_repos = (
        source_lists.select("source_repo")
        .distinct()
        .join(fill_times, "source_repo", "left")
    )
    interval = F.least("seconds", F.lit(DAY // SECOND)).alias("interval_seconds")
    return listed_repos.select(
        "source_repo", F.zeroifnull("events").alias("events"), interval
    )
