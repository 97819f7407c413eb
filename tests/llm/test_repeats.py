"""Test suffix-sort substring deduplication against a brute-force sliding window."""

import hashlib
import random
import re

import pytest

from forgepulse.llm import queries, repeats
from forgepulse.llm.repeats import SortConfig, remove_repeats
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def remove_repeats_brute_force(texts, window):
    """Return the removed spans and remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], kept_bytes
    return results


def assert_matches_brute_force(spark, texts, window, sort_config=SortConfig()):
    ids = random.Random(0).sample(range(-500, 5_000), len(texts))
    deduplicated = remove_repeats(
        make_documents_df(spark, texts, ids), window, sort_config
    ).collect()
    actual = {
        row.doc_id: (list(map(tuple, row.removed)), row.kept_bytes)
        for row in deduplicated
    }
    assert actual == remove_repeats_brute_force(dict(zip(ids, texts)), window)


def test_repeated_passages_match_brute_force_on_sample_data(spark, sample_data):
    docs = queries.read_corpus_table(spark, sample_data, "documents")
    texts = dict(rows(docs, "doc_id", "text"))
    expected = []
    for doc_id, (spans, kept_bytes) in remove_repeats_brute_force(texts, 100).items():
        size = len((texts[doc_id] or "").encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert rows(queries.repeated_passages(spark, sample_data)) == expected


def test_handles_edge_case_long_and_boundary_length_texts(spark):
    passage = prose(0, 60).encode("ascii", "ignore").decode()
    long_text = prose(1, 30_000)
    boundary_texts = [f"<{passage[:99]}>", f"[{passage[:99]}]"]
    boundary_texts += [passage[200:300], f"({passage[200:300]})"]
    split_passages = [passage[110:160], passage[160:210], passage[110:210]]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *split_passages,
        long_text + long_text[60_000:140_000],
    ]
    texts += ["é" * 90_000, "ab" * 51]
    assert_matches_brute_force(spark, texts, 100)


def test_removes_many_spans_from_ten_megabyte_text(spark):
    passage = random.Random(0).randbytes(55).hex()
    text = "".join(
        f"{passage}<{number:08d}{str(number)[::-1]}>" for number in range(80_000)
    )
    (result,) = remove_repeats(make_documents_df(spark, [text])).collect()
    assert len(result.removed) > 79_000 and result.kept_text.count(passage) == 1
    assert len(result.kept_bytes) + sum(
        span.end - span.start for span in result.removed
    ) == len(text)


@pytest.mark.parametrize("window", [1, 7, 23])
def test_window_sizes_match_brute_force_on_small_alphabet(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("aé\n", [8, 1, 1], k=rng.randrange(300))) for _ in range(60)
    ]
    assert_matches_brute_force(spark, texts, window)


def test_oversized_buckets_are_repartitioned_without_data_loss(spark, monkeypatch):
    levels, count_buckets = [], repeats._count_buckets

    def count_buckets_spy(*args):
        levels.append(count_buckets(*args))
        return levels[-1]

    monkeypatch.setattr(repeats, "_count_buckets", count_buckets_spy)
    phrase = prose(0, 30)[:90]
    texts = [f"{prose(i, 12)}{phrase}{prose(-i - 999, 12)}" for i in range(1, 400)]
    sort_config = SortConfig(bucket_bytes=8_000, bits_per_shuffle=4)
    assert_matches_brute_force(
        spark, texts + [prose(7_000, 40)] * 200, 100, sort_config
    )
    assert [level.gram for level in levels] == [16, 56, 88, 100]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = prose(0)
    docs = with_conflicting_columns(
        make_documents_df(spark, [text] * 5, [1, 1, 2, 2, None]),
        "removed",
        "start",
        "end",
    )
    for num_partitions in (1, 5):
        deduplicated = remove_repeats(docs.repartition(num_partitions))
        expected = [(1, text), (1, text), (2, ""), (2, ""), (None, text)]
        assert rows(deduplicated, "doc_id", "kept_text", "start") == [
            (*row, "theirs") for row in expected
        ]
