"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, SODA 2016)."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forgepulse.llm.frames import left_join_lookup, temp_column_name
from forgepulse.llm.texts import (
    TextBuffer,
    per_text,
    positions_in_groups,
    find_true_runs,
    group_offsets,
)
from forgepulse.operators.components import connected_components
from forgepulse.operators.skew import join_lookup
from forgepulse.sources.scratch import materialize

HASH_SEED = 42
MAX_BUCKET_SIZE = 256
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    Words are lowercased (ASCII only) and joined with spaces into shingles of `shingle` words; a
    shorter text forms a single shingle. A bit is set if it is set in the XXH64 hash of more than half
    of the shingles. Null texts and texts without words have fingerprint zero.
    """
    return per_text(partial(_compute_fingerprints, shingle), "long", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 3,
    radius: int = 2,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are the connected components of fingerprints within Hamming distance `radius`. Fingerprints
    are deduplicated first, so exact duplicates add no search cost, and all empty or null texts form
    one group. Duplicate input rows are preserved. A row with a null id is assigned to its group but
    is ignored when choosing the `component_id`. Other columns are ignored.
    """
    fingerprints = docs.select("doc_id", simhash("text", shingle).alias("fingerprint"))
    fingerprints = materialize(fingerprints, "fingerprints")
    members = materialize(
        _fingerprint_components(fingerprints, "doc_id", radius, max_bucket_size),
        "members",
    )
    component_ids = members.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    labeled = join_lookup(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return join_lookup(fingerprints, labeled, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the `near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Rows that share an id are grouped
    independently by their text. Ties within a group are broken by a row hash, so the result is
    deterministic across retries.
    """
    # Top-level columns, unlike a struct, let dropDuplicates reuse the join's partitioning.
    keys = [temp_column_name("id"), temp_column_name("content")]
    hashes = F.xxhash64("doc_id"), F.xxhash64(F.struct("*").cast("string"))
    docs = docs.withColumns(dict(zip(keys, hashes)))
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", *keys).alias(
        "row"
    )
    fingerprints = docs.select(sort_key, simhash("text", shingle).alias("fingerprint"))
    members = _fingerprint_components(fingerprints, "row", radius, MAX_BUCKET_SIZE)
    canonical = (
        members.groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    # Use a sort-merge join: the canonical rows grow with the corpus, and the sort order also helps
    # with deduplication.
    return (
        docs.join(canonical.hint("merge"), keys, "left_semi")
        .dropDuplicates(keys)
        .drop(*keys)
    )


def _fingerprint_components(
    df: DataFrame, order_col: str, radius: int, max_bucket_size: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its `component` and minimum `order_col` as `first`."""
    nodes = df.groupBy("fingerprint").agg(F.min(order_col).alias("first"))
    nodes = materialize(nodes, "distinct-fingerprints")
    components = connected_components(hamming_links(nodes, radius, max_bucket_size))
    members = left_join_lookup(nodes, components, node=F.col("fingerprint"))
    return members.withColumn("component", F.coalesce("component", "fingerprint"))


def hamming_links(
    df: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) connecting distinct `fingerprint`s within Hamming distance `radius`.

    Each fingerprint is assigned to one bucket per mask in `covering_masks`. Buckets larger than
    `max_bucket_size` are split repeatedly on their unmasked bits until all fit, without losing any
    matching pair. Tasks check distances within each bucket and return a spanning forest rather than
    every pair.
    """
    # A bucket with at most `radius` unmasked bits cannot be split further.
    max_bucket_size = max(max_bucket_size, 2**radius)
    entries = df.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    masks, edge_dfs = [0], []
    while masks:
        refined_mask = F.explode(_refine_masks(masks, radius)).alias("mask")
        entries = entries.select("fingerprint", refined_mask)
        if edge_dfs:
            entries = entries.distinct()
        entries = entries.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        collisions = entries.groupBy("mask", "key").count().filter("count > 1")
        entries = materialize(
            join_lookup(entries, collisions, ["mask", "key"]), "collisions"
        )

        buckets = entries.filter(F.col("count") <= max_bucket_size).groupBy(
            "mask", "key"
        )
        buckets = buckets.agg(F.collect_list("fingerprint").alias("members")).select(
            "members"
        )
        edge_dfs.append(
            buckets.mapInArrow(partial(_spanning_links, radius), "a long, b long")
        )
        entries = entries.filter(F.col("count") > max_bucket_size)
        masks = [row.mask for row in entries.select("mask").distinct().collect()]
    return reduce(DataFrame.union, edge_dfs)


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks extending `base_mask` so that any `radius` other bits are all unset in some mask.

    Each free bit is assigned a non-zero binary vector of length `radius + 1`. The mask for a non-zero
    vector `v` selects the bits whose vector has an odd dot product with `v`. For any `radius`
    vectors, some `v` is orthogonal to all of them, so its mask excludes their bits.
    """
    # Unit vectors come first, so every mask gains a bit as long as more than `radius` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [1 << bit for bit in range(64) if not base_mask >> bit & 1]
    masks = {
        base_mask
        | sum(
            bit for bit, u in zip(free_bits, cycle(vectors)) if (u & v).bit_count() % 2
        )
        for v in vectors
    }
    return sorted((mask + 2**63) % 2**64 - 2**63 for mask in masks)


def _refine_masks(masks: list[int], radius: int) -> Column:
    """Look up the covering family for each row's `mask`, which must be one of `masks`."""
    families = (
        ", ".join(f"{refined}L" for refined in covering_masks(radius, mask))
        for mask in masks
    )
    entries = ", ".join(
        f"{mask}L, array({family})" for mask, family in zip(masks, families)
    )
    return F.expr(f"map({entries})[mask]")


def _spanning_links(
    radius: int, buckets: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in buckets:
        hashes = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        n_following = np.repeat(sizes, sizes) - positions_in_groups(sizes) - 1
        unique_hashes, nodes = np.unique(hashes, return_inverse=True)
        roots = np.arange(len(unique_hashes))
        left = np.arange(len(hashes))
        for offset in range(1, sizes.max(initial=0)):
            left = left[n_following[left] >= offset]
            distances = np.bitwise_count(
                (hashes[left] ^ hashes[left + offset]).view(np.uint64)
            )
            matches = left[distances <= radius]
            roots = _union_components(roots, nodes[matches], nodes[matches + offset])
        non_root = unique_hashes != unique_hashes[roots]
        yield pa.record_batch(
            {"a": unique_hashes[non_root], "b": unique_hashes[roots][non_root]}
        )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _compute_fingerprints(shingle: int, texts: TextBuffer) -> pa.Array:
    texts.lower_ascii()
    in_word = texts.in_word()
    words = find_true_runs(in_word)
    texts.bytes[words.ends], in_word[words.ends] = ord(" "), True
    normalized = texts.bytes[in_word].tobytes()
    word_offsets = np.append(0, np.cumsum(words.ends - words.starts + 1))

    n_words = words.counts(texts.bounds)
    widths = np.minimum(n_words, shingle)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    first_words = np.repeat(group_offsets(n_words), counts) + positions_in_groups(
        counts
    )
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + np.repeat(widths, counts)] - 1
    hashes = (
        xxh64_intdigest(normalized[a:b], HASH_SEED)
        for a, b in zip(starts.data, ends.data)
    )
    hashes = np.fromiter(hashes, np.uint64, len(starts))

    # Build a histogram of byte values first, then convert it to per-bit counts.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return pa.array(np.packbits(majority, axis=1).view(np.int64).ravel())
