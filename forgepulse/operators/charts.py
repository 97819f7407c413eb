"""Aggregations for the dashboard charts.

Counts are not deduplicated, so an event that was fetched twice counts twice. Each chart reads one
column and uses map-side aggregation, which collapses hot keys before the shuffle.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.times import time_literal, resolve_utc_time

TOP_K = 10
LOOKBACK = timedelta(days=2)


def drop_null_keys(events: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any of `keys`. Unlike `dropna`, this is pushed down to Parquet."""
    for key in keys:
        events = events.filter(F.col(key).isNotNull())
    return events


def count_desc_order(key: str) -> list[Column]:
    """Return the chart sort order: `count` descending, then `key` ascending with nulls last."""
    return [F.desc("count"), F.asc_nulls_last(key)]


def value_counts(events: DataFrame, key: str) -> DataFrame:
    """Count rows per non-null value of `key`. The result is unordered."""
    return drop_null_keys(events, key).groupBy(key).count()


def event_type_counts(events: DataFrame) -> DataFrame:
    """Count rows per event type, largest first."""
    return value_counts(events, "type").orderBy(*count_desc_order("type"))


def ref_type_counts(events: DataFrame) -> DataFrame:
    """Count rows per ref type across all event types, largest first."""
    return value_counts(events, "ref_type").orderBy(*count_desc_order("ref_type"))


def ref_type_shares(events: DataFrame) -> DataFrame:
    """Return each ref type's row count and `share` of the total, largest first."""
    counts = ref_type_counts(events)
    total = counts.agg(F.sum("count")).scalar()
    return counts.withColumn("share", F.col("count") / total)


def top_orgs(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top `k` organizations by row count."""
    return value_counts(events, "org").orderBy(*count_desc_order("org")).limit(k)


def top_repos(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top `k` repositories by row count. A null `repo` is ranked as its own group."""
    return events.groupBy("repo").count().orderBy(*count_desc_order("repo")).limit(k)


def recent_events(
    events: DataFrame, clock: datetime | None = None, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Filter to rows created at or after `clock - lookback`, with no upper bound."""
    return events.filter(
        F.col("created_at") >= time_literal(resolve_utc_time(clock) - lookback)
    )


def minute_counts(events: DataFrame) -> DataFrame:
    """Count rows per `minute` of `created_at`, omitting empty minutes. Supports streaming."""
    counts = events.groupBy(F.window("created_at", "1 minute")).count()
    return counts.select(F.col("window.start").alias("minute"), "count")


def events_per_minute(
    events: DataFrame, clock: datetime | None = None, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Count recent event rows per minute, oldest first."""
    return minute_counts(recent_events(events, clock, lookback)).orderBy("minute")


def latest_event_time(events: DataFrame) -> DataFrame:
    """Return one row with the latest event time, which is null if there is none."""
    return events.agg(F.max("created_at").alias("latest_created_at"))
