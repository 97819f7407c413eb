"""Forecast one week of hourly event counts per type, for planning polls and budgets."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.times import (
    EPOCH,
    HOUR,
    HOURS_PER_WEEK,
    in_period,
    slot_start,
    time_slot,
    resolve_utc_time,
)
from forgepulse.models.fitting import ModelResult
from forgepulse.operators.charts import drop_null_keys
from forgepulse.sources.scratch import materialize

# Additive smoothing for the hour-of-day and weekday counts; keeps seasonality flat for rare types.
_SMOOTHING = 5


def forecast_activity(
    events: DataFrame, cutoff: datetime, training_weeks: int = 4
) -> ModelResult:
    """Forecast distinct events per type for the 168 hours from `cutoff`, with `actual` counts.

    The forecast is the type's hourly mean over the training weeks, multiplied by hour-of-day and
    weekday seasonal factors. The report compares its root mean squared error (RMSE) with that of
    a mean-only baseline.
    """
    cutoff = resolve_utc_time(cutoff).replace(minute=0, second=0, microsecond=0)
    cutoff_slot = (cutoff - EPOCH) // HOUR
    period = cutoff - timedelta(weeks=training_weeks), cutoff + timedelta(weeks=1)
    slot = F.col("slot")

    # Map each training hour to the same hour of the forecast week.
    counts = (
        drop_null_keys(events, "type", "id")
        .filter(in_period(F.col("created_at"), *period))
        .select("type", "id", time_slot(F.col("created_at"), HOUR).alias("slot"))
        .distinct()
        .groupBy(
            "type",
            (cutoff_slot + F.pmod(slot - cutoff_slot, F.lit(HOURS_PER_WEEK))).alias(
                "target"
            ),
        )
        .agg(
            F.count_if(slot < cutoff_slot).alias("seen"),
            F.count_if(slot >= cutoff_slot).alias("actual"),
        )
    )
    counts = materialize(counts, "hourly-counts")
    target_slots = F.explode(
        F.sequence(F.lit(cutoff_slot), F.lit(cutoff_slot + HOURS_PER_WEEK - 1))
    ).alias("target")
    grid = (
        counts.filter(F.col("seen") > 0)
        .select("type")
        .distinct()
        .select("type", target_slots)
    )

    total = F.sum("seen").over(Window.partitionBy("type"))

    def seasonal_factor(bucket: Column, num_buckets: int) -> Column:
        bucket_total = F.sum("seen").over(Window.partitionBy("type", bucket))
        return (bucket_total + _SMOOTHING) / (total / num_buckets + _SMOOTHING)

    target = F.col("target")
    mean = total / (training_weeks * HOURS_PER_WEEK)
    forecast = (
        mean
        * seasonal_factor(target % 24, 24)
        * seasonal_factor(F.floor(target / 24) % 7, 7)
    )
    predictions = (
        grid.join(counts, ["type", "target"], "left")
        .fillna(0)
        .withColumns(
            {"hour": slot_start(target, HOUR), "forecast": forecast, "mean": mean}
        )
    )

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("actual")) ** 2))

    report = predictions.agg(
        rmse("forecast").alias("rmse"), rmse("mean").alias("baseline_rmse")
    )
    return ModelResult(predictions.select("type", "hour", "actual", "forecast"), report)
