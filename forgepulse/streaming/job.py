"""Base classes for streaming jobs, providing checkpointing, triggers and access to results."""

import logging
from abc import ABC, abstractmethod
from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from forgepulse.schemas import EVENT_SCHEMA
from forgepulse.session import scoped_settings
from forgepulse.sources.folders import Folder
from forgepulse.sources.keyed import KeyedTable
from forgepulse.sources.tables import Table, TableState
from forgepulse.sources.versions import VersionLog

log = logging.getLogger(__name__)

REFRESH_INTERVAL = timedelta(seconds=30)

# For state that grows with the number of IDs or repositories: RocksDB keeps it off the executor
# heap, and changelog checkpointing persists only the changes from each micro-batch.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_events(spark: SparkSession, location: str) -> DataFrame:
    """Stream Parquet event files from `location` and its subdirectories."""
    return (
        spark.readStream.schema(EVENT_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(location)
    )


class LiveJob(ABC):
    """A streaming job that stores its checkpoint and results under `location`.

    Restarting at the same location resumes from the checkpoint. After a crash, Spark replays the
    last micro-batch to `store` with the same tag.
    """

    output_mode = "update"
    settings: dict[str, str] = {}

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def transform(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose output is passed to `store`."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, tag: str) -> None:
        """Write one micro-batch of output. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the latest stored result."""

    def follow(self, table: Table) -> DataFrame:
        """Stream the snapshot of `table` taken at the first call, plus all later appends.

        The initial snapshot is persisted, so rows are counted once across compactions and restarts.
        """
        start_log = VersionLog(Folder(self.spark, self.location), "start")
        current = table.state()
        if not start_log.newest():
            start_log.create(1, asdict(current))
        initial = TableState(**start_log.read(1))
        if table.days_changed(initial.version, current.version) != set():
            log.warning(
                "Rows were adopted, expired or erased in %s after the job at %s began, which it "
                "does not see. Start a job at a new location to count the table as it is now.",
                table.root.location,
                self.location,
            )
        return table.follow(initial)

    def start(
        self, stream: DataFrame, refresh: timedelta | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        """Start the query, triggering every `refresh`. If None, process available data and stop."""
        if refresh is None:
            trigger = {"availableNow": True}
        else:
            trigger = {
                "processingTime": f"{refresh // timedelta(milliseconds=1)} milliseconds"
            }
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/progress")
            .trigger(**trigger)
            .foreachBatch(self._store_batch)
        )
        with scoped_settings(stream.sparkSession, self.settings):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all input available since the last checkpoint, blocking until done."""
        self.start(stream, refresh=None).awaitTermination()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so include the query ID to keep tags unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.store(batch_df, f"{query_id}-{batch_id}")


class UpsertJob(LiveJob):
    """A streaming aggregation whose updated rows are upserted into a result table."""

    schema: StructType
    keys: list[str]

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.result = KeyedTable(spark, f"{location}/result", self.schema, self.keys)

    def store(self, batch_df: DataFrame, tag: str) -> None:
        # Upserting totals is idempotent, and a replayed batch must execute to restore the state.
        self.result.upsert(batch_df)

    def read(self) -> DataFrame:
        return self.result.read()
