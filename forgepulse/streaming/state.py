"""Stateful streaming jobs that deduplicate events and track current branches and tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from forgepulse.functions.ordering import desc_nulls_last_fields, asc_nulls_last_fields
from forgepulse.operators.charts import drop_null_keys
from forgepulse.schemas import (
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from forgepulse.sources.tables import Table
from forgepulse.streaming.job import LARGE_STATE_SETTINGS, LiveJob, UpsertJob


class FirstCopies(LiveJob):
    """Deduplicates events by id, regardless of how late a duplicate arrives.

    State never expires, because duplicates can arrive weeks apart. Rows with a null id cannot be
    deduplicated and are written to the `without_id` table.
    """

    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.events = Table(spark, f"{location}/events", EVENT_SCHEMA)
        self.without_id = Table(spark, f"{location}/without_id", EVENT_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Unlike streaming dropDuplicates, partial aggregation reduces duplicates before the shuffle.
        # Each id has one state row, emitted only while all its duplicates are from one micro-batch.
        events_df = stream_df.select(*EVENT_COLUMNS)
        is_new = F.min("arrival") == F.max("arrival")
        deduplicated_df = (
            drop_null_keys(events_df, "id")
            .withColumn("arrival", F.current_timestamp())
            .groupBy("id")
            .agg(
                F.first(F.struct(*EVENT_COLUMNS[1:])).alias("copy"),
                is_new.alias("is_new"),
            )
            .filter("is_new")
            .select("id", "copy.*")
        )
        return deduplicated_df.union(events_df.filter(F.col("id").isNull()))

    def store(self, batch_df: DataFrame, tag: str) -> None:
        # Write both tables in one pass. This also runs for a retried batch, to restore the state.
        flagged_df = batch_df.withColumn("has_id", F.col("id").isNotNull())
        staging_dir = self.events.write(flagged_df, partition_by=["has_id"])
        for partition in self.events.root.children(staging_dir):
            table = self.events if partition == "has_id=true" else self.without_id
            table.commit(self.events.root.uri(f"{staging_dir}/{partition}"), tag)
        self.events.root.discard_if_own(staging_dir)

    def read(self) -> DataFrame:
        return self.events.read()


class RefState(UpsertJob):
    """Tracks whether each branch and tag exists, handling out-of-order create and delete events.

    The latest event wins, and deletes take precedence on timestamp ties. Deleted refs are kept
    as tombstones so that an older, late-arriving create cannot restore them.
    """

    schema = schema(
        repo=STRING,
        ref_type=STRING,
        ref=STRING,
        alive=BooleanType(),
        changed_at=TIMESTAMP_NTZ,
        changed_by=STRING,
    )
    keys = ["repo", "ref_type", "ref"]
    settings = LARGE_STATE_SETTINGS

    def transform(self, stream_df: DataFrame) -> DataFrame:
        changes_df = drop_null_keys(stream_df, "repo", "ref", "created_at").filter(
            F.col("type").isin("CreateEvent", "DeleteEvent")
            & F.col("ref_type").isin("branch", "tag")
        )
        is_create = (F.col("type") == "CreateEvent").alias("alive")
        latest_change = F.min(
            F.struct(
                *desc_nulls_last_fields("created_at"),
                is_create,
                *asc_nulls_last_fields("actor"),
            )
        )
        return changes_df.groupBy(*self.keys).agg(
            latest_change["alive"].alias("alive"),
            latest_change["created_at"].alias("changed_at"),
            latest_change["actor"].alias("changed_by"),
        )
