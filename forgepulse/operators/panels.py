"""Combine all dashboard panels into one table, with one row per bar, slice or point."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from forgepulse.operators import charts
from forgepulse.schemas import INT, LONG, STRING, TIMESTAMP_NTZ, schema

PANEL_SCHEMA = schema(
    panel=STRING,
    rank=INT,
    label=STRING,
    event_time=TIMESTAMP_NTZ,
    count=LONG,
    share=DoubleType(),
)


def dashboard_panels(
    events: DataFrame,
    clock: datetime | None = None,
    lookback: timedelta = charts.LOOKBACK,
    k: int = charts.TOP_K,
) -> DataFrame:
    """Build the `types`, `ref_types`, `orgs`, `repos`, `minutes` and `latest` panels."""
    recent = charts.recent_events(events, clock, lookback)
    return combine_panels(
        {
            "types": charts.value_counts(events, "type"),
            "ref_types": charts.value_counts(events, "ref_type"),
            "orgs": charts.top_orgs(events, k),
            "repos": charts.top_repos(events, k),
            "minutes": charts.minute_counts(recent),
            "latest": charts.latest_event_time(events),
        }
    )


def combine_panels(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union chart results, each with a leading label or timestamp and an optional `count`."""
    panel_dfs = []
    for panel, df in results.items():
        key_field = df.schema[0]
        renamed = df.withColumnRenamed(
            key_field.name,
            "event_time" if key_field.dataType == TIMESTAMP_NTZ else "label",
        )
        panel_dfs.append(renamed.withColumn("panel", F.lit(panel)))
    return rank_entries(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), panel_dfs)
    )


def rank_entries(entries: DataFrame) -> DataFrame:
    """Rank the entries within each panel and compute `share` for the `ref_types` pie chart.

    Time series points are ranked oldest first, and bars and slices by descending count.
    """
    panel_window = Window.partitionBy("panel")
    rank = F.row_number().over(
        panel_window.orderBy("event_time", *charts.count_desc_order("label"))
    )
    share = F.when(
        F.col("panel") == "ref_types",
        F.col("count") / F.sum("count").over(panel_window),
    )
    return entries.withColumns({"rank": rank, "share": share}).select(
        *PANEL_SCHEMA.fieldNames()
    )
