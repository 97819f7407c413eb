"""Queries that fit the models on the dataset in `data_dir`.

Each query returns the model's output and writes its report to the table at `output`, or to
scratch space. Predictive models hold out the last days before `clock` for evaluation.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from forgepulse.models import accounts, clusters, forecast, recommend
from forgepulse.sources.datasets import DATASET_CLOCK, read_events
from forgepulse.sources.scratch import scratch_path


def detect_bots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each account for bot-like behaviour and report the ROC AUC."""
    result = accounts.detect_bots(read_events(spark, data_dir))
    return result.publish_report(output or scratch_path(spark, "bot-report"))


def predict_actor_return(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = DATASET_CLOCK,
) -> DataFrame:
    """Predict each user's probability of returning within two weeks and report the ROC AUC."""
    cutoff = clock - accounts.RETURN_HORIZON
    result = accounts.predict_actor_return(read_events(spark, data_dir), cutoff)
    return result.publish_report(output or scratch_path(spark, "return-report"))


def cluster_repos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group repositories into four clusters by event type mix and report the cluster means."""
    result = clusters.cluster_repos(read_events(spark, data_dir))
    return result.publish_report(output or scratch_path(spark, "cluster-means"))


def forecast_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = DATASET_CLOCK,
) -> DataFrame:
    """Forecast the last week's hourly events per type and report RMSE against a mean baseline."""
    result = forecast.forecast_activity(
        read_events(spark, data_dir), clock - timedelta(weeks=1)
    )
    return result.publish_report(output or scratch_path(spark, "forecast-report"))


def recommend_repos(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = DATASET_CLOCK,
) -> DataFrame:
    """Recommend ten unseen repositories per user and report hits against a popularity baseline."""
    result = recommend.recommend_repos(
        read_events(spark, data_dir), clock - timedelta(weeks=2)
    )
    return result.publish_report(output or scratch_path(spark, "recommendation-report"))
