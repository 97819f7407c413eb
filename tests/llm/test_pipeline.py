"""Test the corpus pipeline end to end, and every corpus query on empty tables."""

from collections import Counter
from unittest.mock import patch

import pytest

import corpus_pipeline
from forgepulse.llm import queries
from forgepulse.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    words_of,
)


def test_each_stage_applies_its_transformation(spark, dataset):
    long_text = prose(0, 3_000)
    texts = {
        i: f"{prose(i)}\nShared {i} times with friends today." for i in range(1, 31)
    }
    texts |= {
        40: long_text,
        41: long_text,
        42: f"{long_text} More.",
        50: prose(50).replace(" ", "### "),
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, start=60))
    ids = [*texts, 5, None]
    sources = [("a", "b", None)[i % 3] for i in range(len(ids))]
    docs_df = make_documents_df(
        spark, [*texts.values(), texts[5], prose(99)], ids, sources
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "n_words", "dropped_lines", "copies", "fingerprint", "a.b"
    )
    input_dtypes = docs_df.dtypes
    data_dir = dataset(labels=[])
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.filter("kept != 'theirs'").isEmpty()
        )
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        results.append(docs_df.collect())
    filtered, cleaned, deduplicated, mixed, packed = results

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*range(1, 31), 5, 40, 41, 42, None]
    )
    assert len(cleaned) == len(filtered) and all(
        row.n_chars == len(row.text) for row in cleaned
    )
    assert [row.doc_id for row in cleaned if "friends" in row.text] == [1]
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(1, 31), 40, None]
    )
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    token_counts = Counter(
        chunk.doc_id for chunk in packed for _ in range(chunk.n_tokens)
    )
    assert token_counts == Counter(
        row.doc_id for row in mixed for _ in words_of(row.text)
    )


def test_pipeline_filters_out_low_quality_documents(spark, sample_data):
    packed_df = corpus_pipeline.run(spark, sample_data)
    labels_df = queries.read_corpus_table(spark, sample_data, "labels")
    quality_counts = Counter(
        row.quality for row in packed_df.join(labels_df, "doc_id").collect()
    )
    assert quality_counts[1] > 300 and quality_counts[0] <= 2


def test_failed_build_resumes_and_packs_all_mixed_documents(spark, dataset, tmp_path):
    data_dir = dataset(
        documents=make_documents_df(spark, [prose(i) for i in range(9)]), labels=[]
    )
    output_dir = f"{tmp_path}/output"
    with patch.object(corpus_pipeline, "mix_documents", side_effect=OSError):
        with pytest.raises(OSError):
            corpus_pipeline.build_training_set(spark, data_dir, output_dir)
    with patch.object(
        corpus_pipeline, "drop_near_duplicates", side_effect=AssertionError
    ):
        results = corpus_pipeline.build_training_set(spark, data_dir, output_dir)

    mixed_words = [
        word
        for row in results["source_mixing"].collect()
        for word in words_of(row.text)
    ]
    packed_words = [
        word for row in results["sequences"].collect() for word in row.tokens
    ]
    assert len(mixed_words) > 9 * 80 and sorted(packed_words) == sorted(mixed_words)
    for input_dir, existing_dir in (
        (f"{tmp_path}/other", output_dir),
        (data_dir, data_dir),
    ):
        with pytest.raises(ValueError, match="something other"):
            corpus_pipeline.build_training_set(spark, input_dir, existing_dir)


def test_empty_tables_return_empty_results(spark, dataset):
    data_dir = dataset(documents=[], labels=[], embeddings=[], pages=[])
    for query in (
        queries.quality_verdicts,
        queries.packed_sequences,
        queries.repeated_passages,
        queries.near_duplicates,
        queries.nearest_vectors,
        queries.source_mix,
        queries.personal_data_spans,
        queries.texts_without_recurring_lines,
        queries.url_verdicts,
        queries.resampled_documents,
        corpus_pipeline.run,
    ):
        assert query(spark, data_dir).collect() == []
