"""Spark session configuration and context managers for job-scoped settings and caching."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# These only affect performance, so values set by the cluster take precedence.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when all partitions on one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Events are several times larger in memory than on disk; avoid broadcasting them by mistake.
    "spark.sql.sources.fileCompressionFactor": "5",
}

# Coalesce small cached results, and use small batches because one row can hold an entire fetch.
_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.inMemoryColumnarStorage.batchSize": "512",
}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value.

    Spark reads this setting at execution time, so it is not restored. It is the only setting
    the library leaves modified in a caller-provided session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master and resources come from `settings` or spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Streaming and iterative jobs run more distinct stages than the default cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Streaming ingestion creates a checkpoint for every micro-batch.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    spark = builder.getOrCreate()
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply `settings` to actions and streams started in the block, then restore prior values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the actions inside the block. Lost partitions are recomputed."""
    with scoped_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()
