"""Helpers for partitioning an event table by event day."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.times import event_day
from forgepulse.sources.tables import Table

# Partition value for rows with a null event time. It sorts after all dates.
NULL_DAY_PARTITION = "none"


def day_partition_value(day: Column) -> Column:
    """Return the partition value for a date column."""
    return F.coalesce(day.cast("string"), F.lit(NULL_DAY_PARTITION))


def day_of(folder: str) -> str | None:
    """Parse the day partition value from a folder path; return None if it is unpartitioned."""
    match = re.fullmatch(r"data/\w+/day=(.+)", folder)
    return match and match[1]


def collect_day_partitions(events: DataFrame) -> set[str]:
    """Collect the distinct day partition values. Only one row per day reaches the driver."""
    return {
        row[0]
        for row in events.select(day_partition_value(event_day())).distinct().collect()
    }


def folders_to_rewrite(table: Table, folders: Sequence[str]) -> list[str]:
    """Return the subset of `folders` that must be rewritten to leave one folder per day.

    This covers unpartitioned folders, the day partitions their rows belong to, and partitions
    spread across multiple folders.
    """
    unpartitioned = [folder for folder in folders if day_of(folder) is None]
    if len(unpartitioned) == len(folders):
        return unpartitioned
    folder_counts = Counter(filter(None, map(day_of, folders)))
    days = collect_day_partitions(table.read(unpartitioned)) | {
        day for day, count in folder_counts.items() if count > 1
    }
    return unpartitioned + [folder for folder in folders if day_of(folder) in days]


def rebalance_by_day(events: DataFrame) -> DataFrame:
    """Add the `day` partition column, then rebalance and sort for a partitioned write.

    Rebalancing produces one file for a small partition and splits a large one across tasks. Files
    are sorted by event time so that scans of recent hours can skip most Parquet pages.
    """
    with_day = events.withColumn("day", day_partition_value(event_day()))
    return with_day.hint("rebalance", "day").sortWithinPartitions("day", "created_at")


def write_by_day(table: Table, events: DataFrame, **options) -> list[str]:
    """Write `events` to new, uncommitted day partitions of `table` and return their folders."""
    folder = table.write(rebalance_by_day(events), partition_by=["day"], **options)
    partitions = table.root.children(folder)
    if not partitions:
        table.root.discard_if_own(folder)
    return [f"{folder}/{partition}" for partition in partitions]
