"""Test source mixing against hand-computed targets and the guarantees of pivotal rounding."""

import random
from collections import Counter, defaultdict

import pytest

from forgepulse.llm import queries
from forgepulse.llm.mixing import MixConfig, mix_documents, plan_mix, source_targets
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
    words_of,
)


def assert_near_targets(plan_rows):
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        target, total_size = source_rows[0].target, sum(row.size for row in source_rows)
        assert source_rows[0].source_size == total_size
        assert all(
            abs(row.copies - target / total_size) < 1 for row in source_rows if row.size
        )
        abs_error = abs(sum(row.taken for row in source_rows) - target)
        assert abs_error <= max(row.size for row in source_rows) / 2 + 1e-6


@pytest.mark.parametrize(
    "mix, expected",
    [
        (MixConfig((3, 1, 2), 1.5), {"B": 20, "a": 220, "z": 0, "é": 600, None: 120}),
        (MixConfig((1,), 9.0), {"B": 20, "a": 540, "z": 0, "é": 600, None: 120}),
        (
            MixConfig({"a": 1, None: 1}, 0.5),
            {"B": 0, "a": 200, "z": 0, "é": 0, None: 120},
        ),
    ],
)
def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, mix, expected):
    sizes = [("a", 270), (None, 60), ("é", 300), ("B", 10), ("z", 0)]
    sources_df = spark.createDataFrame(sizes, "source string, source_size long")
    assert dict(
        rows(source_targets(sources_df, mix), "source", "target")
    ) == pytest.approx(expected)


def test_query_meets_targets_on_sample_data(spark, sample_data):
    plan_rows = queries.source_mix(spark, sample_data).collect()
    texts = dict(
        rows(
            queries.read_corpus_table(spark, sample_data, "documents"), "doc_id", "text"
        )
    )
    assert {row.doc_id: row.size for row in plan_rows} == {
        i: len(words_of(t)) for i, t in texts.items()
    }
    targets = {row.source: row.target for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in plan_rows)
    )
    assert all(row.taken <= 2 * row.size for row in plan_rows)
    assert_near_targets(plan_rows)


def test_deep_rounding_tree_is_unbiased_near_targets_and_deterministic(spark):
    rng = random.Random(0)
    texts = ["w " * rng.choice([1, 40]) for _ in range(4_000)]
    docs_df = make_documents_df(
        spark, texts, sources=rng.choices(["hot", "cold", None], [8, 1, 1], k=4_000)
    )
    mix = MixConfig({"hot": 8, "cold": 1, None: 1}, budget=1.3)
    plan_df = plan_mix(docs_df, mix, fan_in=8)
    assert_near_targets(plan_df.collect())
    for _, avg_copies in plan_df.groupBy("size").avg("copies").collect():
        assert avg_copies == pytest.approx(1.3, abs=0.04)
    assert rows(plan_df) == rows(plan_mix(docs_df.repartition(3), mix, fan_in=8))
    assert rows(plan_df) != rows(plan_mix(docs_df, mix._replace(seed=1), fan_in=8))


def test_mix_matches_plan_on_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "same row",
        "same row",
        "no id",
        "nor here",
        "w " * 200_000,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, None, 60]
    docs_df = make_documents_df(spark, texts, ids, sources=["a", "a", None] * 6)
    docs_df = with_conflicting_columns(docs_df, "size", "copies", "unit", "target")
    mixed_df = mix_documents(docs_df, queries.TRAINING_MIX)
    expected_copies = Counter()
    plan_rows = plan_mix(docs_df, queries.TRAINING_MIX).collect()
    for row in plan_rows:
        expected_copies[row.doc_id] += row.copies
    assert (
        len(plan_rows) == len(texts) and expected_copies[0] == expected_copies[1] == 0
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies
