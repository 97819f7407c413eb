"""Streaming ingestion: each run is loaded as soon as its file lands."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators.skew import ensure_parallelism
from forgepulse.plans.export import refresh_export
from forgepulse.plans.ingest import DEFAULT_RULES, IngestRules, ingest_pages
from forgepulse.plans.store import EventStore
from forgepulse.schemas import FETCH_KEY
from forgepulse.sources.landing import decode_landed
from forgepulse.streaming.job import LiveJob


class FeedIngest(LiveJob):
    """Ingests a stream of landed files into the event store at `location`.

    Each micro-batch goes through the batch ingestion pipeline, whose run ledger ensures a run is
    loaded exactly once, even if Spark replays it after a crash or the poller redelivers it.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        export: str | None = None,
        rules: IngestRules = DEFAULT_RULES,
        clock: datetime | None = None,
    ):
        super().__init__(spark, location)
        self.tables = EventStore(spark, location)
        self.export = export
        self.rules = rules
        self.clock = clock

    def store(self, batch_df: DataFrame, tag: str) -> None:
        # Each run is one file, so repartition to avoid decoding a large run in a single task.
        # The fetch key co-locates the few pages of a fetch, so assembly needs no second shuffle.
        pages = ensure_parallelism(
            decode_landed(batch_df, self.tables.torn_lines), FETCH_KEY, always=True
        )
        ingest_pages(pages, self.tables, self.rules, self.clock)
        if self.export:
            refresh_export(self.tables.events, self.export)

    def read(self) -> DataFrame:
        return self.tables.events.read()
