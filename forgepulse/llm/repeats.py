"""Exact substring deduplication using a depth-limited MSD radix sort of all suffixes.

Suffixes are sorted only by their first `window` bytes, so ties correspond exactly to duplicate
windows. The leading digits are a signature of those bytes (see `suffixes`) and are resolved by
shuffles; the bytes themselves are compared within each task. Hashes therefore determine only the
partition of a suffix, never whether it is a duplicate.
"""

import math
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.llm.frames import SHUFFLE_CLEANUP_CONF, left_join_lookup
from forgepulse.llm.suffixes import SuffixPartitioner
from forgepulse.operators.skew import repartition_for_fan_out
from forgepulse.session import scoped_settings
from forgepulse.sources.scratch import materialize

_GRAM_PERCENTS = (16, 56, 88, 100)
_SUFFIXES_PER_CHUNK = 1 << 16
_BUCKETS_PER_SHARE = 16
# Shuffled segments overlap, so the sort uses this multiple of the configured shuffle partitions.
_SPREAD = 4
# Caps the skewed-bucket mask, which is sent to every task, at 32 MB.
_MAX_BUCKET_BITS = 25
_RUNS_SCHEMA = "doc_id long, start int, count int"
_PAYLOADS_SCHEMA = "bucket long, parcel binary"


class SortConfig(NamedTuple):
    """Partitioning settings for the suffix sort. They do not affect the result.

    Each task sorts buckets of about `bucket_bytes`. Each shuffle resolves at most `bits_per_shuffle`
    signature bits, so that the payload a task sends to each bucket is large enough to compress.
    """

    bucket_bytes: int = 8 << 20
    bits_per_shuffle: int = 10


def remove_repeats(
    docs: DataFrame, window: int = 100, layout: SortConfig = SortConfig()
) -> DataFrame:
    """Remove the byte spans found by `find_repeated_spans` from each `text`.

    Adds or overwrites `removed` (the spans), `kept_bytes` (the remaining bytes, concatenated) and
    `kept_text` (those bytes as a string, with U+FFFD where a span boundary split a character).
    Null text is treated as empty. All rows are returned, and rows with a null id keep their full
    text. Rows that share an id have the same spans removed, so they should be exact duplicates.
    """
    spans = find_repeated_spans(docs, window, layout)
    removed = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    spans_by_doc = spans.groupBy("doc_id").agg(removed)

    def slice_between_spans(text_bytes: Column) -> Column:
        starts = F.array_prepend(F.col("removed.end"), 0)
        ends = F.array_append(F.col("removed.start"), F.length(text_bytes))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start),
        )

    # Spark copies a binary column on every reference, but does not copy a lambda argument.
    parts = F.transform(
        F.array(F.coalesce("text", F.lit("")).cast("binary")), slice_between_spans
    )[0]
    return (
        left_join_lookup(docs, spans_by_doc, doc_id=F.col("doc_id"))
        .withColumn("removed", F.coalesce("removed", F.array()))
        .withColumn(
            "kept_bytes", F.array_join(parts.cast("array<string>"), "").cast("binary")
        )
        .withColumn("kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))
    )


def find_repeated_spans(
    docs: DataFrame, window: int = 100, layout: SortConfig = SortConfig()
) -> DataFrame:
    """Return the maximal UTF-8 byte spans (`doc_id`, `start`, `end`) that duplicate earlier text.

    A byte is in a span if a `window`-byte substring containing it also occurs in a document with a
    smaller id, or earlier in the same document. Windows never cross document boundaries, so shorter
    texts are skipped, as are rows with a null id. Rows that share an id are treated as one document
    and do not count as duplicates of each other.

    Skewed buckets are not sent to a single task. Their suffixes are repartitioned by a signature
    over longer n-grams, which separates the contexts of a frequent phrase, and finally by the full
    window.
    """
    if window < 1:
        raise ValueError("the window must be at least one byte")
    chunks = _split_into_chunks(docs, window)
    run_dfs = []
    for gram in sorted(
        {math.ceil(window * percent / 100) for percent in _GRAM_PERCENTS}
    ):
        partitioner = _count_buckets(chunks, window, gram, layout.bucket_bytes)
        run_dfs += _sort_in_passes(chunks, partitioner, layout.bits_per_shuffle)
        if not partitioner.crowded.any():
            break
        skewed = materialize(
            chunks.mapInArrow(partitioner.set_aside, f"{_RUNS_SCHEMA}, text binary"),
            "crowded",
        )
        run_dfs.append(skewed.filter(F.length("text") == 0).drop("text"))
        chunks = skewed.filter(F.length("text") > 0).drop("count")
    return _merge_overlapping_spans(reduce(DataFrame.union, run_dfs), window)


def _count_buckets(
    pieces: DataFrame, window: int, gram: int, bucket_bytes: int
) -> SuffixPartitioner:
    """Run the counting pass of the sort to size the buckets and flag the skewed ones."""
    n_suffixes = pieces.agg(F.sum(F.length("text") - window + 1)).first()[0] or 0
    suffixes_per_segment = (window - gram + 2) / 2
    estimated_bytes = n_suffixes * (1 + (window - 1) / suffixes_per_segment)
    bits = min(int(estimated_bytes / bucket_bytes).bit_length() or 1, _MAX_BUCKET_BITS)
    partitioner = SuffixPartitioner(window, gram, bits, np.zeros(1 << bits, bool))
    if gram < window:
        skew_threshold = 2 * max(bucket_bytes, estimated_bytes / (1 << bits))
        loads_by_bucket = pieces.mapInArrow(
            partitioner.loads, "bucket long, load long"
        ).groupBy("bucket")
        skewed_buckets = loads_by_bucket.agg(F.sum("load").alias("load")).filter(
            F.col("load") > skew_threshold
        )
        partitioner.crowded[
            skewed_buckets.select("bucket").toArrow()["bucket"].to_numpy()
        ] = True
    return partitioner


def _sort_in_passes(
    pieces: DataFrame, partitioner: SuffixPartitioner, bits_per_shuffle: int
) -> list[DataFrame]:
    """Sort the non-skewed buckets and return their runs of duplicate suffixes.

    The number of passes equals the number of shuffles per pass, so the shuffles of one pass
    together use no more disk than a single shuffle of all the data.
    """
    n_shuffles = math.ceil(partitioner.bits / bits_per_shuffle)
    run_dfs = []
    bounds = [
        (pass_id << partitioner.bits) // n_shuffles for pass_id in range(n_shuffles + 1)
    ]
    with scoped_settings(pieces.sparkSession, SHUFFLE_CLEANUP_CONF):
        for bucket_range in map(range, bounds, bounds[1:]):
            run_dfs.append(
                materialize(
                    _run_sort_pass(pieces, partitioner, bucket_range, n_shuffles),
                    "repeats",
                )
            )
    return run_dfs


def _run_sort_pass(
    pieces: DataFrame,
    partitioner: SuffixPartitioner,
    bucket_range: range,
    n_shuffles: int,
) -> DataFrame:
    prefix_bits = [partitioner.bits * (i + 1) // n_shuffles for i in range(n_shuffles)]
    payloads = pieces.mapInArrow(
        partial(partitioner.deal, bucket_range, prefix_bits[0]), _PAYLOADS_SCHEMA
    )
    for coarse_bits, fine_bits in pairwise(prefix_bits):
        # Salt each coarse bucket into splits that are small but still fill its sub-bucket payloads.
        n_splits = max((1 << partitioner.bits - coarse_bits) // _BUCKETS_PER_SHARE, 1)
        payloads = payloads.withColumn("share", F.crc32("parcel") % n_splits)
        payloads = repartition_for_fan_out(
            payloads, ["bucket", "share"]
        ).sortWithinPartitions("bucket")
        payloads = payloads.mapInArrow(
            partial(partitioner.deal_finer, fine_bits), _PAYLOADS_SCHEMA
        )
    # Buckets are equally sized, so assign them round-robin; hashing would load tasks unevenly.
    n_partitions = _SPREAD * int(
        pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    payloads = payloads.withColumn("bucket", F.col("bucket").cast("int"))
    grouped = payloads.repartitionById(
        min(n_partitions, 1 << partitioner.bits), "bucket"
    ).groupBy("bucket")
    return grouped.applyInArrow(lambda bucket: partitioner.sort(bucket), _RUNS_SCHEMA)


def _split_into_chunks(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping chunks to bound memory use for very long documents."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    texts = texts.filter(F.col("doc_id").isNotNull() & (F.length("text") >= window))
    starts = F.sequence(F.lit(0), F.length("text") - window, F.lit(_SUFFIXES_PER_CHUNK))
    chunk_text = F.substring(
        "text", F.col("start") + 1, _SUFFIXES_PER_CHUNK + window - 1
    )
    chunks = texts.withColumn("start", F.explode(starts))
    return chunks.select("doc_id", "start", chunk_text.alias("text"))


def _merge_overlapping_spans(runs: DataFrame, window: int) -> DataFrame:
    spans = runs.withColumn("end", F.col("start") + F.col("count") + window - 1)
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_id = F.count_if("opens").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", group_id)
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )
