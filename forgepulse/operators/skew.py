"""Joins, rankings and window operations that stay parallel under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def ensure_parallelism(
    df: DataFrame, keys: Sequence[str], always: bool = False
) -> DataFrame:
    """Repartition `df` by `keys` if it has too few splits to use all cores, or if `always` is set.

    JSON compresses so well that a single file split can take minutes to decode. A large scan
    already has enough splits and is returned unchanged by default.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if always:
        # Key sizes vary, so target half a split per task on average to stay below a full split.
        return df.repartition(max(num_cores, num_splits * 2), *keys)
    return df.repartition(num_cores, *keys) if num_splits * 2 <= num_cores else df


def repartition_for_fan_out(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition `df` by `keys` across all shuffle partitions ahead of a row fan-out.

    AQE would see only the small input and coalesce it into a handful of tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df` on `keys` using null-safe equality.

    AQE broadcasts `lookup_df` if it is small at runtime, and otherwise splits skewed partitions,
    but only if both sides come directly from a shuffle. A plain equi-join would reuse the
    partitioning of the aggregation that produced `lookup_df` and could not be split; a null-safe
    join rehashes the keys, so it can.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `rank` column.

    Spark also applies a limit on `row_number` before the shuffle, so each input partition
    shuffles at most `k` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add `output_col` with the sum of `value` over the group's preceding rows, or 0 if none.

    `block` splits a group into contiguous ranges and must be non-decreasing along `order`. Blocks
    are summed in parallel; only one total per block is combined at the group level. Keys must not
    be null.
    """
    df = _with_block_id(df, block)
    block_totals_df = df.groupBy(*keys, "_block").agg(F.sum(value).alias("_carry"))
    offsets_df = block_totals_df.withColumn(
        "_carry", F.sum("_carry").over(_preceding_rows_window(keys, ["_block"]))
    )
    sum_in_block = F.sum(value).over(_preceding_rows_window([*keys, "_block"], order))
    return (
        df.join(offsets_df, [*keys, "_block"])
        .withColumn(output_col, F.zeroifnull("_carry") + F.zeroifnull(sum_in_block))
        .drop("_block", "_carry")
    )


def with_previous_value(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add `output_col` with the last non-null `value` among the group's preceding rows.

    `block` splits groups into contiguous ranges, as in `with_exclusive_prefix_sum`.
    """
    df = _with_block_id(df, block)
    sort_key = F.when(value.isNotNull(), F.struct(*order))
    last_values_df = df.groupBy(*keys, "_block").agg(
        F.max_by(value, sort_key).alias("_carry")
    )
    last_before_block = F.last("_carry", ignorenulls=True).over(
        _preceding_rows_window(keys, ["_block"])
    )
    previous_in_block = F.last(value, ignorenulls=True).over(
        _preceding_rows_window([*keys, "_block"], order)
    )
    return (
        df.join(
            last_values_df.withColumn("_carry", last_before_block), [*keys, "_block"]
        )
        .withColumn(output_col, F.coalesce(previous_in_block, "_carry"))
        .drop("_block", "_carry")
    )


def _with_block_id(df: DataFrame, block: Column) -> DataFrame:
    # A nullable block would add a null filter to only one branch, so `df` would be read twice.
    return df.withColumn("_block", F.zeroifnull(block))


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
