"""Mixing sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998)."""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.frames import (
    left_join_lookup,
    temp_column_name,
    deterministic_uniform,
    with_global_rank,
)
from forgepulse.llm.texts import word_count
from forgepulse.operators.skew import join_lookup
from forgepulse.sources.scratch import materialize


class MixConfig(NamedTuple):
    """Source mixing settings. Sizes are measured in words.

    `weights` is either a mapping from source to weight (unlisted sources get zero) or a sequence
    cycled over the sources in code point order, nulls last. A total of `budget` times the corpus
    size is allocated by weight. Each source is capped at `max_epochs` times its own size, and any
    excess is redistributed.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig, fan_in: int = 1024) -> DataFrame:
    """Return the sampling plan for each row: `doc_id`, `source`, `size`, `source_size`, the
    source's `target`, `copies` and `taken` (copies times size).

    A document's expected copy count is target / source_size. The integer part is guaranteed, and
    the fractional part is the probability of one extra copy. Pairs of undecided documents from the
    same source randomly transfer expected words, preserving their total and each expectation, until
    one probability is 0 or 1. Each group of about `fan_in` documents passes at most one undecided
    document up a reduction tree, and the last probability per source is rounded to the nearest
    integer. Each source therefore ends up within half a document of its target.

    A null source is treated as its own source. Text that is null or has no words has size 0 and no
    copies. Rows with the same id, source and text form one sampling unit. Random draws are
    hash-based, so results are stable across reruns, retries and partitioning. Other columns are
    ignored.
    """
    doc_sizes, targets, copy_counts = _compute_copy_counts(docs, config, fan_in)
    plan = join_lookup(doc_sizes, copy_counts, ["source", "unit"])
    plan = join_lookup(plan, targets, ["source"]).withColumn(
        "taken", F.expr("copies * size")
    )
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "copies", "taken"
    )


def mix_documents(docs: DataFrame, config: MixConfig, fan_in: int = 1024) -> DataFrame:
    """Replicate or drop each row according to its `plan_mix` copy count, preserving all columns."""
    copies_col = temp_column_name("copies")
    copy_counts = _compute_copy_counts(docs, config, fan_in)[2].withColumnRenamed(
        "copies", copies_col
    )
    joined = left_join_lookup(
        docs, copy_counts, source=F.col("source"), unit=_sampling_unit_id()
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col(copies_col).cast("int")))
    return joined.withColumn(copies_col, repeats).drop(copies_col)


def source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` size to rows of `source` and `source_size`. Scales to any number of sources."""
    if isinstance(config.weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), w)
            for name, w in config.weights.items()
        )
        sources = sources.withColumn("weight", F.coalesce(*cases, F.lit(0)))
    else:
        weight_idx = ((F.col("rank") - 1) % len(config.weights)).cast("int")
        sources = with_global_rank(sources, [F.asc_nulls_last("source")])
        sources = sources.withColumn(
            "weight", F.lit(list(config.weights))[weight_idx]
        ).drop("rank")
    sources = materialize(sources, "sources")

    # `words_per_weight` never decreases, so a source that reaches its cap stays capped.
    weight = F.col("weight").cast("double")
    cap = F.col("source_size") * float(config.max_epochs)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * config.budget
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, cap)
            ).drop("weight")
        words_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _sampling_unit_id() -> Column:
    return F.xxhash64("doc_id", "text")


def _compute_copy_counts(
    docs: DataFrame, config: MixConfig, fan_in: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    if fan_in < 2:
        raise ValueError("a reduction tree needs a fan-in of two or more")
    doc_sizes = docs.select(
        "doc_id",
        "source",
        _sampling_unit_id().alias("unit"),
        word_count("text").alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    num_leaves = F.ceil(F.count("*") / fan_in).alias("leaves")
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), num_leaves
    )
    targets = source_targets(sources, config)

    units = doc_sizes.groupBy("source", "unit").agg(F.sum("size").alias("mass"))
    expected_copies = F.when(
        F.col("mass") > 0, F.try_divide("target", "source_size")
    ).otherwise(0)
    undecided = join_lookup(units, targets, ["source"]).select(
        "source",
        "unit",
        "mass",
        F.floor(expected_copies).alias("certain"),
        (expected_copies - F.floor(expected_copies)).alias("chance"),
        F.pmod("unit", "leaves").alias("node"),
    )

    num_nodes = targets.agg(F.max("leaves")).first()[0] or 1
    decided = []
    for level in itertools.count():
        sampled = materialize(
            _pivotal_sample_by_node(undecided, config.seed, level), "chances"
        )
        if num_nodes == 1:
            decided.append(sampled)
            break
        is_decided = F.col("chance").isin(0, 1)
        decided.append(sampled.filter(is_decided))
        undecided = sampled.filter(~is_decided).withColumn(
            "node", F.expr(f"node div {fan_in}")
        )
        num_nodes = -(-num_nodes // fan_in)
    copies = (F.col("certain") + F.round("chance").cast("long")).alias("copies")
    return (
        doc_sizes,
        targets,
        reduce(DataFrame.union, decided).select("source", "unit", copies),
    )


def _pivotal_sample_by_node(units: DataFrame, seed: int, level: int) -> DataFrame:
    """Run pivotal sampling within each tree node, leaving at most one unit undecided.

    Units are processed largest first so that the undecided unit is small.
    """
    return (
        units.repartition("source", "node")
        .sortWithinPartitions("source", "node", F.desc("mass"), "unit")
        .withColumn("draw", deterministic_uniform(seed, F.lit(level), "unit"))
        .mapInArrow(_pivotal_pass, units.schema)
    )


def _pivotal_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pivot = None
    for batch in batches:
        schema = batch.drop_columns("draw").schema
        output_rows = []
        for unit in batch.to_pylist():
            if pivot and (pivot["source"], pivot["node"]) != (
                unit["source"],
                unit["node"],
            ):
                output_rows.append(pivot)
                pivot = None
            if not 0 < unit["chance"] < 1:
                output_rows.append(unit)
            elif pivot is None:
                pivot = unit
            else:
                decided, pivot = _pivotal_step(pivot, unit, unit["draw"])
                output_rows.append(decided)
        yield pa.RecordBatch.from_pylist(output_rows, schema)
    if pivot:
        yield pa.RecordBatch.from_pylist([pivot], schema)


def _pivotal_step(a: dict, b: dict, draw: float) -> tuple[dict, dict]:
    """Transfer expected words between two units until one has probability 0 or 1.

    Both units are updated in place and returned, with the decided unit first.
    """

    def get_transfer_limits(recipient: dict, donor: dict) -> tuple[float, float]:
        return (1 - recipient["chance"]) * recipient["mass"], donor["chance"] * donor[
            "mass"
        ]

    max_to_a = min(get_transfer_limits(a, b))
    max_to_b = min(get_transfer_limits(b, a))
    recipient, donor = (a, b) if draw * (max_to_a + max_to_b) < max_to_b else (b, a)
    capacity, available = get_transfer_limits(recipient, donor)
    if capacity <= available:
        recipient["chance"], donor["chance"] = (
            1.0,
            (available - capacity) / donor["mass"],
        )
        return recipient, donor
    recipient["chance"], donor["chance"] = (
        1 - (capacity - available) / recipient["mass"],
        0.0,
    )
    return donor, recipient
