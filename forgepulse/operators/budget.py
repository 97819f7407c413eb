"""Per-run record budget: admit whole fetches in source order until the event limit is reached.

The budget is checked after a fetch is stored, so the fetch that exceeds it is kept in full.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.skew import join_lookup, with_exclusive_prefix_sum
from forgepulse.schemas import FETCH_KEY

RUN_BUDGET = 300


def source_block() -> Column:
    """Bucket `source_ord` into blocks of 4,096 consecutive positions."""
    return F.shiftright("source_ord", 12)


def add_running_totals(counts: DataFrame) -> DataFrame:
    """Add `running_total`: `count` summed over the run's fetches up to and including this one."""
    count = F.col("count")
    prefix_sums = with_exclusive_prefix_sum(
        counts, "earlier", count, ["run_id"], ["source_ord"], source_block()
    )
    return prefix_sums.select(
        *counts.columns, (F.col("earlier") + count).alias("running_total")
    )


def admit_fetches(counts: DataFrame, budget: int | None = RUN_BUDGET) -> DataFrame:
    """Add `running_total` and `admitted`, which is true if the run had budget left for the fetch.

    A budget of None admits every fetch.
    """
    if budget is not None and budget < 1:
        raise ValueError(f"budget must be at least 1 or None, not {budget}")
    prior_total = F.col("running_total") - F.col("count")
    is_admitted = F.lit(True) if budget is None else prior_total < budget
    return add_running_totals(counts).withColumn("admitted", is_admitted)


def apply_run_budget(
    df: DataFrame, counts: DataFrame, budget: int | None = RUN_BUDGET
) -> DataFrame:
    """Filter `df` to the fetches that the budget admits, given the per-fetch `counts`."""
    admitted_keys = admit_fetches(counts, budget).filter("admitted").select(*FETCH_KEY)
    return df.join(admitted_keys, FETCH_KEY, "left_semi")


def resolve_fetch_outcomes(
    counts: DataFrame, is_failed: Column, budget: int | None = RUN_BUDGET
) -> DataFrame:
    """Add each fetch's `outcome`, its `rows_added` and the `running_total` of rows added.

    Fetches are `stored` until the run stops. If the budget is exhausted, the remaining fetches are
    `over_budget`. If a fetch matches `is_failed`, it is `failed` and the rest are `aborted`.
    """
    source_ord = F.col("source_ord")
    total = F.col("running_total")
    is_admitted = F.col("admitted")
    fetches = admit_fetches(counts, budget)
    stop_info = F.struct(
        source_ord, is_admitted.alias("failed"), (total - F.col("count")).alias("total")
    )
    stop_points = (
        fetches.filter(~is_admitted | is_failed)
        .groupBy("run_id")
        .agg(F.min(stop_info).alias("stop"))
    )

    stop = F.col("stop")
    is_stored = stop.isNull() | (source_ord < stop["source_ord"])
    outcome = (
        F.when(is_stored, "stored")
        .when(~stop["failed"], "over_budget")
        .when(source_ord == stop["source_ord"], "failed")
        .otherwise("aborted")
    )
    return join_lookup(fetches, stop_points, ["run_id"], "left").select(
        *counts.columns,
        outcome.alias("outcome"),
        F.when(is_stored, F.col("count")).otherwise(0).alias("rows_added"),
        F.when(is_stored, total).otherwise(stop["total"]).alias("running_total"),
    )
