"""Test importance resampling against its expected distribution and held-out labels."""

import math

import numpy as np
import pytest

from forgepulse.llm import queries
from forgepulse.llm.importance import fit_log_ratios, resample
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def test_weights_equal_target_to_raw_likelihood_ratio(spark):
    raw_df = make_documents_df(spark, ["good text"] + ["bad text"] * 3)
    target_df = make_documents_df(spark, ["good text", "bad text"])
    weighted_rows = collect_by_id(
        resample(raw_df, fit_log_ratios(raw_df, target_df, smoothing=1e-9), 1.0)
    )
    assert weighted_rows[0].log_weight == pytest.approx(2 * math.log(2))
    assert weighted_rows[1].log_weight == pytest.approx(2 * math.log(2 / 3))


def test_documents_are_sampled_in_proportion_to_weights(spark):
    raw_df = make_documents_df(spark, ["a", "b"] * 10_000)
    log_ratios = fit_log_ratios(
        raw_df, make_documents_df(spark, ["a", "a", "a", "b"]), smoothing=1e-9
    )
    resampled_df = resample(raw_df, log_ratios, share=0.05)
    selected_rows = rows(resampled_df.filter("kept"), "doc_id", "text")
    assert (
        len(selected_rows) == 1_000
        and 700 < sum(text == "a" for _, text in selected_rows) < 790
    )
    ranks, keys = zip(*rows(resampled_df, "rank", "key"))
    assert ranks == tuple(range(1, 20_001)) and list(keys) == sorted(keys, reverse=True)
    rerun_df = resample(raw_df.repartition(3), log_ratios, share=0.05)
    assert rows(rerun_df.filter("kept"), "doc_id", "text") == selected_rows


def test_query_matches_held_out_labels(spark, large_sample_data, dataset):
    docs_df = queries.read_corpus_table(spark, large_sample_data, "documents")
    labels_df = queries.read_corpus_table(spark, large_sample_data, "labels")
    data_dir = dataset(documents=docs_df, labels=labels_df.filter("doc_id % 2 = 0"))
    resampled_df = queries.resampled_documents(spark, data_dir)
    held_out_df = resampled_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    non_toxic_df = held_out_df.filter("toxic = 0").selectExpr("quality", "int(kept) k")
    selection_rates = dict(non_toxic_df.groupBy("quality").avg("k").collect())
    assert selection_rates[1] > 0.98 and selection_rates[0] < 0.1


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, prose(0, 100_000), "same row", "same row", "no id"]
    docs_df = make_documents_df(
        spark, texts, ids=[*range(len(texts) - 3), 50, 50, None]
    )
    docs_df = with_conflicting_columns(docs_df, "rank", "key", "version")
    log_ratios = fit_log_ratios(docs_df, docs_df.limit(0))
    assert np.allclose(log_ratios, 0)
    resampled = resample(docs_df, log_ratios, share=1.0).collect()
    assert len(resampled) == len(texts) and {row.version for row in resampled} == {
        "theirs"
    }
    assert {row.doc_id for row in resampled if not row.kept} == {0, 1, 2, 3}
    assert len({row.rank for row in resampled}) == len(texts) - 1
