"""Task sizing for exact distinct counts, so per-task memory does not grow with the table."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.session import scoped_settings
from forgepulse.sources.scratch import materialize

ROWS_PER_TASK = 1 << 19


def summarize_in_small_tasks(
    df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame], label: str
) -> DataFrame:
    """Materialize `aggregate_fn(df)` to a scratch table, with about `ROWS_PER_TASK` rows per task.

    Spark sizes tasks by compressed bytes, but grouping by nearly unique values takes roughly 20x
    that much memory. Sizing by row count bounds memory on both sides of the shuffle, while
    frequent values still benefit from map-side aggregation.
    """
    spark = df.sparkSession
    num_tasks = max(
        math.ceil(df.count() / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, settings):
        split_counts_df = (
            df.select(F.spark_partition_id().alias("split")).groupBy("split").count()
        )
        # Large row groups and gzipped files are not splittable, so repartition oversized splits.
        if not split_counts_df.filter(F.col("count") > 2 * ROWS_PER_TASK).isEmpty():
            hashed_df = df.withColumn("_row_hash", F.xxhash64(*df.columns))
            df = hashed_df.repartition(num_tasks, "_row_hash").drop("_row_hash")
        return materialize(aggregate_fn(df), label)
