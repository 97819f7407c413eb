"""Test the line model against brute force, and quality verdicts against SQL and held-out labels."""

import itertools

import numpy as np
import pytest

from forgepulse.llm import queries, sql
from forgepulse.llm.chain_crf import ChainCrf
from forgepulse.llm.quality_rules import PRIOR_MODEL, fit_line_model, judge_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_table_sql,
    collect_by_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def score(model, features, labels):
    transition_score = sum(
        model.transitions[a, b] for a, b in itertools.pairwise(labels)
    )
    return transition_score + (features @ model.weights) @ labels


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([1, 0, 7, 2, 5])
    model = ChainCrf(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    features = rng.normal(size=(lengths.sum(), 3))
    expected = []
    for sequence in np.split(features, lengths.cumsum()[:-1]):
        label_sequences = itertools.product((0, 1), repeat=len(sequence))
        expected += max(
            label_sequences, key=lambda labels: score(model, sequence, labels)
        )
    assert model.decode(features, lengths).tolist() == expected


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(6, 3))
    label_sequences = np.array(list(itertools.product((0, 1), repeat=6)))
    weights = np.exp([score(model, features, labels) for labels in label_sequences])
    log_partition, expectations = model.expectations(features[None])
    assert log_partition == pytest.approx(np.log(weights.sum()))
    assert expectations[:3] == pytest.approx(
        weights @ label_sequences @ features / weights.sum()
    )
    assert expectations[3:].sum() == pytest.approx(5)


def test_trained_crf_outperforms_per_item_baseline():
    rng = np.random.default_rng(1)
    labels = (rng.random((300, 20)) < 0.08).cumsum(axis=1) % 2 == 1
    features = np.stack(
        [np.ones(labels.shape), 2 * labels - 1 + rng.normal(size=labels.shape)], -1
    )
    model = ChainCrf(np.zeros(2), np.zeros((2, 2))).refit(features[:200], labels[:200])
    decoded = model.decode(features[200:].reshape(-1, 2), np.full(100, 20))
    baseline_accuracy = ((features[200:, :, 1] > 0) == labels[200:]).mean()
    assert (decoded == labels[200:].ravel()).mean() > baseline_accuracy + 0.05


def test_quality_metrics_match_sql(spark, sample_data, dataset):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c",
        "a b\nc d a b c",
        "a b",
        "c a b",
        prose(0, 150_000) * 2,
    ]
    edge_case_data = dataset(
        documents=make_documents_df(spark, texts), labels=[(0, None, None), (4, 1, 0)]
    )
    for data in (sample_data, edge_case_data):
        verdicts = queries.quality_verdicts(spark, data)
        assert_matches_table_sql(verdicts, data, "documents", sql.QUALITY_MEASURES)
        assert verdicts.filter("base_failed AND kept").isEmpty()


def test_content_ratio_determines_verdict(spark):
    menu = prose(1, 90, 30).replace(" ", " | ")
    texts = [f"Home | News | Sign in\n\n{prose(2)}\nAll rights reserved."]
    texts += [f"{prose(3, 20)}\n{menu}"]
    article, listing = collect_by_id(
        judge_quality(make_documents_df(spark, texts))
    ).values()
    assert (
        article.content_lines == [False, False, True, True, True, True, False]
        and article.kept
    )
    assert listing.content_lines == [True, False, False, False]
    assert not listing.base_failed and not listing.kept


def test_verdicts_agree_with_held_out_labels(spark, large_sample_data):
    docs = queries.read_corpus_table(spark, large_sample_data, "documents")
    labels = queries.read_corpus_table(spark, large_sample_data, "labels")
    model = fit_line_model(docs, labels.filter("doc_id % 2 = 0"))
    verdicts = judge_quality(docs, model, min_words=1, max_repeat_percent=100)
    held_out = verdicts.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05
    assert not np.allclose(model.weights, PRIOR_MODEL.weights)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = make_documents_df(
        spark, [prose(1), prose(1), prose(2), None], ids=[1, 1, None, 2]
    )
    verdicts = judge_quality(
        with_conflicting_columns(docs, "kept", "n_words", "record", "a.b")
    ).collect()
    assert [(row.n_words, row.kept) for row in verdicts] == [(80, True)] * 3 + [
        (0, False)
    ]
    assert {(row.record, row["a.b"]) for row in verdicts} == {("theirs", "theirs")}
