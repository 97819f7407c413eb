"""The dashboard job and the end-to-end pipeline from landed pages to dashboard panels."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from forgepulse.functions.times import resolve_utc_time
from forgepulse.operators.charts import LOOKBACK
from forgepulse.operators.panels import dashboard_panels
from forgepulse.plans.export import scan_events
from forgepulse.plans.ingest import DEFAULT_RULES, IngestRules, ingest_feed


def refresh_dashboard(
    spark: SparkSession,
    export: str,
    clock: datetime | None = None,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Compute the five charts and the freshness metric from the export's snapshot at call time."""
    return dashboard_panels(scan_events(spark, export), clock, lookback)


def feed_to_dashboard(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    export: str,
    rules: IngestRules = DEFAULT_RULES,
    clock: datetime | None = None,
) -> DataFrame:
    """Ingest landed pages, export the table, and compute the panels using only the export."""
    clock = resolve_utc_time(clock)
    ingest_feed(spark, landing_path, store_path, export, rules, clock)
    return refresh_dashboard(spark, export, clock)
