"""Event-time window counts: events per minute, repository activity and feed errors."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from forgepulse.functions.times import (
    SECOND,
    SECONDS_BEFORE_EPOCH,
    epoch_seconds,
    slot_start,
    time_literal,
    resolve_utc_time,
)
from forgepulse.operators.charts import LOOKBACK, drop_null_keys, minute_counts
from forgepulse.operators.pages import classify_pages
from forgepulse.schemas import LONG, STRING, TIMESTAMP_NTZ, schema
from forgepulse.sources.landing import decode_landed
from forgepulse.streaming.job import LARGE_STATE_SETTINGS, UpsertJob

ALLOWED_LATENESS = timedelta(days=2)
BUSY_REPO_MIN_ROWS = 20


class LiveMinutes(UpsertJob):
    """Counts rows per minute, including arbitrarily late data.

    There is no watermark, so the state grows by at most 1,440 small rows for each day of events.
    """

    schema = schema(minute=TIMESTAMP_NTZ, count=LONG)
    keys = ["minute"]

    def transform(self, stream: DataFrame) -> DataFrame:
        return minute_counts(stream)

    def recent(
        self, clock: datetime | None = None, lookback: timedelta = LOOKBACK
    ) -> DataFrame:
        """Return counts for minutes starting at most `lookback` before `clock`, oldest first."""
        start = time_literal(resolve_utc_time(clock) - lookback)
        return self.read().filter(F.col("minute") >= start).orderBy("minute")


class BoundedLiveMinutes(LiveMinutes):
    """Counts rows per minute, bounding state with a watermark delay of `lateness`.

    Rows whose event time is after their ingestion time are dropped, since a single one could
    advance the watermark far enough to make all other rows late.
    """

    # Skip no-data micro-batches; the next batch with data evicts expired state.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

    def __init__(
        self, spark: SparkSession, location: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        super().__init__(spark, location)
        self.lateness = lateness

    def transform(self, stream: DataFrame) -> DataFrame:
        # Watermarks need a zoned timestamp; converting via seconds ignores the session time zone.
        # Count seconds from year 1, since Spark treats anything before the epoch as already late.
        shifted_ts = F.timestamp_seconds(
            epoch_seconds(F.col("created_at")) + SECONDS_BEFORE_EPOCH
        )
        counts = (
            stream.filter(F.col("created_at") <= F.col("inserted_at"))
            .select(shifted_ts.alias("created_at"))
            .withWatermark("created_at", f"{self.lateness // SECOND} seconds")
            .transform(minute_counts)
        )
        seconds = F.unix_seconds("minute") - SECONDS_BEFORE_EPOCH
        return counts.withColumn("minute", slot_start(seconds, SECOND))


class BusyRepos(UpsertJob):
    """Finds repositories with at least `min_rows` in a 1-hour window sliding every 15 minutes."""

    schema = schema(repo=STRING, window_start=TIMESTAMP_NTZ, count=LONG, stars=LONG)
    keys = ["repo", "window_start"]
    settings = LARGE_STATE_SETTINGS

    def __init__(
        self, spark: SparkSession, location: str, min_rows: int = BUSY_REPO_MIN_ROWS
    ):
        super().__init__(spark, location)
        self.min_rows = min_rows

    def transform(self, stream: DataFrame) -> DataFrame:
        sliding_window = F.window("created_at", "1 hour", "15 minutes")
        return (
            drop_null_keys(stream, "repo", "created_at")
            .groupBy("repo", sliding_window["start"].alias("window_start"))
            .agg(
                F.count("*").alias("count"),
                F.count_if(F.col("type") == "WatchEvent").alias("stars"),
            )
            .filter(F.col("count") >= self.min_rows)
        )


class FeedErrors(UpsertJob):
    """Computes the poller's hourly response count, error counts by type, and error rate."""

    # Maps each output column to the page `result` value it counts.
    ERRORS = {
        "rate_limited": "rate_limited",
        "network_errors": "network_error",
        "http_errors": "http_error",
        "bad_bodies": "bad_body",
    }

    schema = schema(
        hour=TIMESTAMP_NTZ,
        responses=LONG,
        **dict.fromkeys(ERRORS, LONG),
        error_share=DoubleType(),
    )
    keys = ["hour"]

    def transform(self, stream: DataFrame) -> DataFrame:
        error_counts = [
            F.count_if(F.col("result") == result).alias(name)
            for name, result in self.ERRORS.items()
        ]
        return (
            classify_pages(decode_landed(stream))
            .groupBy(F.window("fetched_at", "1 hour")["start"].alias("hour"))
            .agg(F.count("*").alias("responses"), *error_counts)
            .withColumn(
                "error_share", sum(map(F.col, self.ERRORS)) / F.col("responses")
            )
        )
