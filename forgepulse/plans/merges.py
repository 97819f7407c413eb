"""Derived tables that merge new batches incrementally, without rescanning the event history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.times import event_day
from forgepulse.operators.copies import get_latest_events, latest_first_sort_key
from forgepulse.operators.normalize import conform_events, filter_rejected, filter_valid
from forgepulse.operators.sieve import split_by_bloom_filter
from forgepulse.operators.skew import join_lookup
from forgepulse.plans.store import (
    REJECTED_BATCH_SCHEMA,
    refused_batches,
    exclude_rejected_batches,
)
from forgepulse.schemas import (
    DATE,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    FLAT_BATCH_SCHEMA,
    LONG,
    STRING,
    schema,
)
from forgepulse.sources.keyed import KeyedTable
from forgepulse.sources.ledger import RunLedger
from forgepulse.sources.scratch import materialize
from forgepulse.sources.tables import Table


class UniqueEvents:
    """A table deduplicated by event id, where a re-fetched event replaces its older version.

    `change` records each row's origin: `kept` from the initial history load, `updated` by a
    merge, or `inserted` by a merge because the id was not in the history.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.rows = KeyedTable(
            spark, f"{location}/events", schema(EVENT_SCHEMA, change=STRING), ["id"]
        )
        quarantine_schema = schema(FLAT_BATCH_SCHEMA, reject_reason=STRING)
        self.quarantine = Table(spark, f"{location}/quarantine", quarantine_schema)

    def build(self, history_df: DataFrame) -> None:
        """Initialize the table with the latest record for each id in `history_df`.

        Ids are counted first to avoid shuffling rows that have no duplicates.
        """
        history_df = history_df.filter(F.col("id").isNotNull()).select(*EVENT_COLUMNS)
        duplicate_ids_df = (
            history_df.groupBy("id").count().filter(F.col("count") > 1).select("id")
        )
        candidates_df, unique_df = split_by_bloom_filter(
            history_df, materialize(duplicate_ids_df, "repeated-ids"), ["id"]
        )
        latest_df = unique_df.unionByName(get_latest_events(candidates_df))
        self.rows.replace(latest_df.withColumn("change", F.lit("kept")))

    def merge(self, batches_df: DataFrame) -> None:
        """Upsert flat batches by id, quarantining rows with a missing id or invalid timestamp.

        The most recently ingested record takes precedence, with ties going to the history record.
        Only new or superseding rows are written, so merges are idempotent and order-independent.
        """
        reject_reason = F.when(F.col("id").isNull(), "missing_id").otherwise(
            F.col("reject_reason")
        )
        validated_df = conform_events(batches_df).withColumn(
            "reject_reason", reject_reason
        )
        rejected_df = filter_rejected(validated_df).withColumn(
            "created_at", F.col("created_at_text")
        )
        self.quarantine.append_missing(rejected_df)

        sort_key = latest_first_sort_key((F.col("change") != "kept").alias("merged"))
        incoming_df = get_latest_events(filter_valid(validated_df)).withColumn(
            "change", F.lit("inserted")
        )
        incoming_df = materialize(incoming_df, "incoming-events")
        # Pre-filter the table to keep the shuffle close to the size of the incoming data.
        existing_df, _ = split_by_bloom_filter(self.read(), incoming_df, ["id"])
        existing_df = existing_df.select(
            "id", sort_key.alias("rival"), F.col("change").alias("was")
        )
        should_upsert = F.col("rival").isNull() | (sort_key < F.col("rival"))
        change_type = F.when(F.col("was") != "inserted", "updated").otherwise(
            "inserted"
        )
        upserts_df = incoming_df.join(existing_df, "id", "left").filter(should_upsert)
        self.rows.upsert(upserts_df.select(*EVENT_COLUMNS, change_type.alias("change")))

    def read(self) -> DataFrame:
        """Return the current row for each id."""
        return self.rows.read()


class DailyCounts:
    """Row counts by event day, repository and type, so charts avoid scanning the event table."""

    KEYS = ["day", "repo", "type"]

    def __init__(self, spark: SparkSession, location: str):
        counts_schema = schema(day=DATE, repo=STRING, type=STRING, count=LONG)
        self.counts = KeyedTable(spark, f"{location}/counts", counts_schema, self.KEYS)
        self.merged_runs = Table(spark, f"{location}/merged_runs", schema(run_id=LONG))
        self.refused = Table(
            spark, f"{location}/refused_batches", REJECTED_BATCH_SCHEMA
        )
        self.ledger = RunLedger(self.counts.table, self.merged_runs, [self.refused])

    def build(self, history_df: DataFrame) -> None:
        """Initialize the daily counts from `history_df`."""
        self.counts.replace(self._count(history_df))

    def merge(self, batches_df: DataFrame) -> None:
        """Add the counts from a set of complete runs, skipping runs that were already merged.

        As in the event table, a batch with an invalid timestamp is rejected entirely.
        """
        new_runs_df = self.ledger.unfinished(batches_df)
        if new_runs_df is None:
            return
        with self.ledger.delivery() as tag:
            self.merged_runs.write(new_runs_df.select("run_id").distinct(), tag)
            rejected_df = self.refused.read(
                [self.refused.write(refused_batches(new_runs_df), tag)]
            )
            increments_df = materialize(
                self._count(exclude_rejected_batches(new_runs_df, rejected_df)),
                "added-counts",
            )
            existing_df, _ = split_by_bloom_filter(
                self.read(), increments_df, self.KEYS
            )
            joined_df = join_lookup(
                increments_df,
                existing_df.withColumnRenamed("count", "before"),
                self.KEYS,
                "left",
            )
            totals_df = joined_df.withColumn(
                "count", F.col("count") + F.zeroifnull("before")
            )
            self.counts.upsert(totals_df, tag)

    def read(self) -> DataFrame:
        """Return the current daily counts."""
        return self.counts.read()

    @staticmethod
    def _count(events_df: DataFrame) -> DataFrame:
        return events_df.groupBy(event_day(), "repo", "type").count()
