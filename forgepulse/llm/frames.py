"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.sources.scratch import materialize

# Number of low bits `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33

# For batched jobs: makes Spark delete each batch's shuffle files as soon as its output is written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"{prefix}_{uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Flatten `struct_expr` into top-level columns, replacing any columns with the same names."""
    struct_col = temp_column_name("record")
    df = df.withColumn(struct_col, struct_expr)
    fields = df.schema[struct_col].dataType.fieldNames()
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def filter_preserving_schema(
    df: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column | str
) -> DataFrame:
    """Apply `annotate`, filter on `condition`, and return only the original columns and values."""
    row_col = temp_column_name("row")
    return (
        annotate(df.withColumn(row_col, F.struct("*")))
        .filter(condition)
        .select(f"{row_col}.*")
    )


def transform_text(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], result_col: str
) -> DataFrame:
    """Replace `text` with the `result_col` column produced by `transform`. Recompute `n_chars` if
    present, and leave all other columns unchanged."""
    row_col = temp_column_name("row")
    updated = F.col(row_col).withField("text", F.col(result_col))
    if "n_chars" in docs.columns:
        updated = updated.withField("n_chars", F.length(result_col).cast("long"))
    return (
        transform(docs.withColumn(row_col, F.struct("*")))
        .select(updated.alias(row_col))
        .select(f"{row_col}.*")
    )


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, **join_keys: Column
) -> DataFrame:
    """Left-join `lookup_df`, which must have unique keys, to `df` using null-safe equality.

    Each keyword maps a join key column of `lookup_df` to an expression on `df`. Non-key columns of
    `lookup_df` replace any columns of `df` with the same names.

    The lookup table grows with the corpus, so it is never broadcast. Its rows are much narrower
    than the documents, so it is the build side of a shuffle hash join, which avoids sorting the
    documents. Adaptive query execution can split partitions skewed by a hot key.
    """
    left_keys, right_keys = (
        {key: temp_column_name(key) for key in join_keys} for _ in range(2)
    )
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    keyed = df.withColumns(
        {left_keys[key]: expr for key, expr in join_keys.items()}
    ).drop(*value_cols)
    conditions = [
        F.col(left_keys[key]).eqNullSafe(F.col(right_keys[key])) for key in join_keys
    ]
    joined = keyed.join(
        lookup_df.withColumnsRenamed(right_keys).hint("shuffle_hash"),
        conditions,
        "left",
    )
    return joined.drop(*left_keys.values(), *right_keys.values())


def with_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global `rank` column without moving all rows to a single partition."""
    row_id = F.monotonically_increasing_id()
    ordered = materialize(df.orderBy(*order_by).withColumn("rank", row_id), "ordered")
    partition_col = temp_column_name("part")
    offset_col = temp_column_name("before")
    ordered = ordered.withColumn(partition_col, F.shiftright("rank", _ROW_BITS))
    running_total = F.sum("count").over(Window.orderBy(partition_col))
    offsets = (
        ordered.groupBy(partition_col)
        .count()
        .select(partition_col, (running_total - F.col("count")).alias(offset_col))
    )
    rank = F.col(offset_col) + F.col("rank") % (1 << _ROW_BITS) + 1
    # Safe to broadcast: there is only one offset per partition.
    return (
        ordered.join(F.broadcast(offsets), partition_col)
        .withColumn("rank", rank)
        .drop(partition_col, offset_col)
    )


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in (0, 1) that is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / float(
        1 << 52
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` rows of `labels` by `doc_id` hash and join them to their `text`."""
    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), *labels.columns).limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
