"""Dashboard panels, updated incrementally as events arrive.

Each aggregation emits only updated totals. Totals never decrease, so every top-k entry is either in
the published result or among the updates. Refresh cost therefore scales with the micro-batch size,
not with the number of repositories seen.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.times import (
    MINUTE,
    floor_time,
    time_literal,
    resolve_utc_time,
)
from forgepulse.operators import charts
from forgepulse.operators.panels import PANEL_SCHEMA, rank_entries
from forgepulse.operators.skew import top_k_per_group
from forgepulse.schemas import LONG, STRING, TIMESTAMP_NTZ, schema
from forgepulse.sources.tables import Table
from forgepulse.streaming.job import LARGE_STATE_SETTINGS, LiveJob

_PANEL_COLUMNS = {
    "types": "type",
    "ref_types": "ref_type",
    "orgs": "org",
    "repos": "repo",
}
_TOP_K_PANELS = ["orgs", "repos"]


class LiveChart(LiveJob):
    """Maintains a single panel: `types`, `ref_types`, `orgs` or `repos`."""

    def __init__(
        self, spark: SparkSession, location: str, panel: str, k: int = charts.TOP_K
    ):
        super().__init__(spark, location)
        self.key = _PANEL_COLUMNS[panel]
        self.k, self.settings = (
            (k, LARGE_STATE_SETTINGS) if panel in _TOP_K_PANELS else (None, {})
        )
        self.result = Table(
            spark, f"{location}/result", schema(**{self.key: STRING}, count=LONG)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = (
            stream if self.key == "repo" else charts.drop_null_keys(stream, self.key)
        )
        return events.groupBy(self.key).count()

    def store(self, batch_df: DataFrame, tag: str) -> None:
        totals = batch_df.union(self.result.read()).groupBy(self.key)
        totals = totals.agg(F.max("count").alias("count"))
        if self.k is not None:
            totals = totals.orderBy(*charts.count_desc_order(self.key)).limit(self.k)
        self.result.discard_own_unused()
        self.result.replace(totals)

    def read(self) -> DataFrame:
        return self.result.read().orderBy(*charts.count_desc_order(self.key))


class LiveFreshness(LiveJob):
    """Tracks the latest event time."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.result = Table(
            spark, f"{location}/result", schema(latest_created_at=TIMESTAMP_NTZ)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return charts.latest_event_time(stream)

    def store(self, batch_df: DataFrame, tag: str) -> None:
        self.result.discard_own_unused()
        self.result.replace(batch_df)

    def read(self) -> DataFrame:
        return charts.latest_event_time(self.result.read().toDF("created_at"))


def create_summary_jobs(spark: SparkSession, location: str) -> dict[str, LiveJob]:
    """Create one job per all-time chart, so each can be run and refreshed independently."""
    jobs = {
        panel: LiveChart(spark, f"{location}/{panel}", panel)
        for panel in _PANEL_COLUMNS
    }
    return jobs | {"latest": LiveFreshness(spark, f"{location}/latest")}


class LiveDashboard(LiveJob):
    """Publishes `types`, `ref_types`, `orgs`, `repos` and `latest` from a single aggregation.

    If `lookback` is set, it also publishes the `minutes` panel starting at `clock - lookback`,
    rounded down so the first minute is complete. `clock` defaults to the time of each refresh.
    """

    settings = LARGE_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        k: int = charts.TOP_K,
        lookback: timedelta | None = None,
        clock: datetime | None = None,
    ):
        super().__init__(spark, location)
        self.panels = Table(spark, f"{location}/panels", PANEL_SCHEMA)
        self.k = k
        self.lookback = lookback
        self.clock = clock

    def transform(self, stream: DataFrame) -> DataFrame:
        event_time = F.col("created_at")
        panel = F.col("panel")
        labels = [F.col(column).alias(name) for name, column in _PANEL_COLUMNS.items()]
        minute = F.when(
            self._is_recent(event_time), floor_time(event_time, MINUTE).cast("string")
        )
        labels += [minute.alias("minutes"), F.lit(None).cast("string").alias("latest")]
        entries = stream.select(event_time, *labels).unpivot(
            "created_at", None, "panel", "label"
        )
        entries = entries.filter(
            F.col("label").isNotNull() | panel.isin("repos", "latest")
        )
        totals = entries.groupBy("panel", "label").agg(
            F.when(panel == "latest", F.max(event_time)).alias("event_time"),
            F.when(panel != "latest", F.count("*")).alias("count"),
        )
        minute = F.when(panel == "minutes", F.col("label").cast(TIMESTAMP_NTZ))
        label = F.when(panel != "minutes", F.col("label"))
        return totals.withColumns(
            {"label": label, "event_time": F.coalesce(minute, "event_time")}
        )

    def store(self, batch_df: DataFrame, tag: str) -> None:
        minute = F.when(F.col("panel") == "minutes", F.col("event_time")).alias(
            "minute"
        )
        totals = (
            batch_df.union(self.read().select(*batch_df.columns))
            .groupBy("panel", "label", minute)
            .agg(F.max("event_time").alias("event_time"), F.max("count").alias("count"))
            .filter(F.isnull("minute") | self._is_recent(F.col("minute")))
        )
        # In panels without a top-k limit, each entry gets its own group so that none is dropped.
        rank_group = F.when(~F.col("panel").isin(_TOP_K_PANELS), F.col("label"))
        top_entries = top_k_per_group(
            totals.withColumn("contest", rank_group),
            ["panel", "contest", "minute"],
            charts.count_desc_order("label"),
            self.k,
        )
        # The version being replaced is retained until the next refresh for in-flight readers.
        self.panels.discard_own_unused()
        self.panels.replace(rank_entries(top_entries))

    def read(self) -> DataFrame:
        if folders := self.panels.state().folders:
            return self.panels.read(folders)
        latest = self.spark.range(1).select(
            F.lit("latest").alias("panel"), F.lit(1).alias("rank")
        )
        return self.panels.read([]).unionByName(latest, allowMissingColumns=True)

    def _is_recent(self, event_time: Column) -> Column:
        if self.lookback is None:
            return F.lit(False)
        return event_time >= floor_time(
            time_literal(resolve_utc_time(self.clock) - self.lookback), MINUTE
        )
