"""Deduplicate re-fetched events and measure how much duplicates inflate the chart counts.

Polls overlap, so the event table has many duplicate ids. Deduplication always picks a whole row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.ordering import desc_nulls_last_fields, asc_nulls_last_fields
from forgepulse.operators.sizing import summarize_in_small_tasks
from forgepulse.schemas import EVENT_COLUMNS

# Ties on `inserted_at` are broken by these columns, in ascending order.
_TIE_BREAKERS = [
    "type",
    "repo",
    "actor",
    "org",
    "created_at",
    "action",
    "ref",
    "ref_type",
]

_CHART_DIMENSIONS = ["type", "ref_type", "org", "repo"]


def dedupe_events(events: DataFrame) -> DataFrame:
    """Keep the earliest inserted row per id, adding the `copies` count and `last_inserted_at`.

    Rows with a null id cannot be deduplicated, so they pass through without a shuffle.
    """
    earliest_record = F.min(
        F.struct(*asc_nulls_last_fields("inserted_at", *_TIE_BREAKERS))
    )
    deduplicated = (
        events.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            earliest_record.alias("copy"),
            F.count("*").alias("copies"),
            F.max("inserted_at").alias("last_inserted_at"),
        )
        .select("*", "copy.*")
    )
    null_id_events = events.filter(F.col("id").isNull()).withColumns(
        {"copies": F.lit(1).cast("long"), "last_inserted_at": F.col("inserted_at")}
    )
    columns = [*EVENT_COLUMNS, "copies", "last_inserted_at"]
    return deduplicated.select(*columns).union(null_id_events.select(*columns))


def latest_first_sort_key(*tie_breakers: Column) -> Column:
    """Build a key that sorts the latest inserted row first; `tie_breakers` precede the defaults."""
    return F.struct(
        *desc_nulls_last_fields("inserted_at"),
        *tie_breakers,
        *asc_nulls_last_fields(*_TIE_BREAKERS)
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest inserted row for each non-null id."""
    latest = (
        events.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(latest_first_sort_key()).alias("copy"))
    )
    return latest.select("id", "copy.*").select(*EVENT_COLUMNS)


def refetch_inflation(events: DataFrame) -> DataFrame:
    """Compare stored row counts with distinct event counts for every chart dimension value.

    Each row with a null id counts as a distinct event. The aggregation runs eagerly.
    """
    return summarize_in_small_tasks(
        events, _compute_duplicate_inflation, "refetch-inflation"
    )


def _compute_duplicate_inflation(events: DataFrame) -> DataFrame:
    unpivoted = events.unpivot("id", _CHART_DIMENSIONS, "dimension", "label").filter(
        F.col("label").isNotNull() | (F.col("dimension") == "repo")
    )
    id_counts = unpivoted.groupBy("dimension", "label", "id").count()
    distinct_count = F.when(F.col("id").isNull(), F.col("count")).otherwise(1)
    return (
        id_counts.groupBy("dimension", "label")
        .agg(F.sum("count").alias("stored_rows"), F.sum(distinct_count).alias("events"))
        .withColumn("inflation", F.col("stored_rows") / F.col("events"))
    )
