"""Fixed-size sketches that approximate aggregations too expensive to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from forgepulse.functions.times import event_day, seconds_between, week_start
from forgepulse.operators.charts import drop_null_keys
from forgepulse.schemas import DATE, STRING, schema

ACTOR_SKETCHES = schema(org=STRING, day=DATE, sketch=BinaryType())

# 2**14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14

_LAG_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# Number of counters in a frequent-items sketch. The count error is below 0.05% of the total.
_MAX_TRACKED_ITEMS = 6000
_MERGE_GROUPS = 64


def daily_actor_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of active actors for each organization and day.

    Sketches are mergeable, so those built from later or re-fetched rows can simply be appended.
    """
    # Hash the login first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("actor"), _REGISTER_BITS)
    events = drop_null_keys(events, "org", "actor", "created_at")
    return events.groupBy("org", event_day()).agg(sketch.alias("sketch"))


def distinct_actors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct actors per organization at the `day`, `week` and `all` time grains."""
    day = F.col("day")
    periods = sketches.withColumns(
        {"week": week_start(day), "all": F.lit(None).cast("date")}
    )
    return (
        periods.unpivot(
            ["org", "sketch"], ["day", "week", "all"], "grain", "period_start"
        )
        .groupBy("org", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("actors"))
    )


def ingest_lag(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Summarize the lag in seconds from event creation to first ingestion, by ingestion day.

    Quantiles have a rank error of at most `1 / accuracy`; the count and the maximum are exact.
    """
    distinct_events = (
        drop_null_keys(events, "id", "created_at", "inserted_at")
        .groupBy("id")
        .agg(
            F.min("created_at").alias("created_at"),
            F.min("inserted_at").alias("inserted_at"),
        )
    )
    lag = F.floor(seconds_between(F.col("created_at"), F.col("inserted_at"))).cast(
        "long"
    )
    quantiles = F.percentile_approx("lag", list(_LAG_QUANTILES.values()), accuracy)
    return (
        distinct_events.select(
            F.col("inserted_at").cast("date").alias("day"), lag.alias("lag")
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("events"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(_LAG_QUANTILES)
            ],
            F.max("lag").alias("max_seconds"),
        )
    )


def heavy_hitters(
    events: DataFrame,
    dimensions: Sequence[str] = ("repo", "org", "actor"),
    share: float = 0.005,
) -> DataFrame:
    """Find values that make up at least `share` of a dimension's rows, with an estimated `count`.

    A single scan builds a frequent-items sketch per task and dimension. Sketches are merged in two
    stages, and raw values are never shuffled. Values just below `share` may also be returned.
    """
    error_bound = 3 / _MAX_TRACKED_ITEMS
    if not 2 * error_bound <= share <= 1:
        raise ValueError(f"share must be from {2 * error_bound} to 1, not {share}")
    threshold = share - error_bound
    accumulate = F.call_function(
        "approx_top_k_accumulate", F.col("label"), F.lit(_MAX_TRACKED_ITEMS)
    )
    combine = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(_MAX_TRACKED_ITEMS)
    )
    estimate = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(_MAX_TRACKED_ITEMS)
    )
    return (
        events.unpivot([], list(dimensions), "dimension", "label")
        .filter(F.col("label").isNotNull())
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("dimension", "merge_group")
        .agg(accumulate.alias("sketch"), F.count("*").alias("total"))
        .groupBy("dimension")
        .agg(combine.alias("sketch"), F.sum("total").alias("total"))
        .select("dimension", F.inline(estimate).alias("label", "count"), "total")
        .filter(F.col("count") >= F.col("total") * threshold)
    )
