"""Test SimHash fingerprints and groups against brute force, and mask coverage by enumeration."""

import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from forgepulse.llm import queries
from forgepulse.llm.simhash import covering_masks, drop_near_duplicates, hamming_links
from tests.compare import get_physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    words_of,
)


def fingerprint(text):
    words = words_of((text or "").encode().lower().decode())
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_radius(fingerprints, radius):
    pairs = itertools.combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def test_groups_match_brute_force(spark, sample_data, dataset):
    long_text = prose(0, 2_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        f"{long_text} more",
        "two\twords",
        prose(1, 120_000),
    ]
    for data in (sample_data, dataset(documents=make_documents_df(spark, texts))):
        docs = queries.read_corpus_table(spark, data, "documents")
        fingerprints = {
            doc_id: fingerprint(text) for doc_id, text in rows(docs, "doc_id", "text")
        }
        component_ids = reference_connected_components(
            fingerprints, find_pairs_within_radius(fingerprints, 2)
        )
        expected = [
            (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
            for doc_id in fingerprints
        ]
        assert rows(queries.near_duplicates(spark, data)) == expected


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    for fixed_mask in (0, covering_masks(radius)[0]):
        masks = covering_masks(radius, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        for bits in itertools.combinations(free_bits, radius):
            assert any(mask & sum(bits) == 0 for mask in masks)


@pytest.mark.parametrize("radius, max_bucket", [(2, 256), (2, 4), (3, 16)])
def test_hamming_links_preserve_connectivity_of_dense_cluster_and_chain(
    spark, radius, max_bucket
):
    rng = random.Random(radius)
    centre = rng.getrandbits(63)
    bit_flips = (rng.sample(range(26), rng.randrange(7)) for _ in range(700))
    cluster = {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints = {
        value: value for value in cluster | {-1 << shift for shift in range(0, 64, 2)}
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = rows(hamming_links(fingerprints_df, radius, max_bucket))
    pairs = find_pairs_within_radius(fingerprints, radius)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = [prose(1), prose(1), prose(1), None, "", prose(2), prose(3)]
    docs = make_documents_df(spark, texts, ids=[4, 4, 9, 2, 3, 7, None])
    docs = with_conflicting_columns(docs, "fingerprint", "component_id", "a.b")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "fingerprint") == [
        (i, "theirs") for i in (2, 4, 7, None)
    ]


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    a, b, c = map(prose, range(3))
    docs = make_documents_df(
        spark, [a, a, b, b, b, c, c], [0, 1, 1, 2, None, 3, 3], list("tuvwxyz")
    )
    deduplicated = rows(
        drop_near_duplicates(docs.coalesce(1)), "doc_id", "text", "source"
    )
    assert [row[:2] for row in deduplicated] == [(0, a), (1, b), (3, c)]
    reversed_docs = docs.coalesce(1).sortWithinPartitions("source", ascending=False)
    assert (
        rows(drop_near_duplicates(reversed_docs), "doc_id", "text", "source")
        == deduplicated
    )


def test_texts_are_not_shuffled_after_final_join(spark):
    plan = get_physical_plan(
        drop_near_duplicates(make_documents_df(spark, [prose(1), prose(1)]))
    )
    post_join_plan, join, _ = plan.partition("SortMergeJoin")
    assert join and "Exchange" not in post_join_plan
