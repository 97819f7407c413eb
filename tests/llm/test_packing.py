"""Test sequence packing with lossless round trips and hand-computed bin assignments."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from forgepulse.llm.packing import (
    SEQUENCE_COSTS,
    assemble_sequences,
    pack_best_fit,
    pack_sequences,
    token_ids,
)
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    words_of,
)


def assert_valid_packing(chunks, costs):
    chunks_by_sequence = defaultdict(list)
    for chunk in chunks:
        if chunk.n_tokens:
            chunks_by_sequence[chunk.sequence_id].append(chunk)
    for sequence_chunks in chunks_by_sequence.values():
        num_tokens = 0
        for chunk in sorted(sequence_chunks, key=lambda chunk: chunk.offset):
            assert chunk.offset == num_tokens
            num_tokens += chunk.n_tokens
        cheapest_length = min(
            (length for length in costs if length >= num_tokens), key=costs.get
        )
        assert {(c.sequence_tokens, c.capacity) for c in sequence_chunks} == {
            (num_tokens, cheapest_length)
        }
    return sum(
        sequence_chunks[0].capacity for sequence_chunks in chunks_by_sequence.values()
    )


def test_best_fit_picks_tightest_bin_and_shrinks_capacity():
    bins, offsets, capacities, loads = pack_best_fit(
        [9, 7, 6, 6, 3], {8: 9, 12: 12, 24: 30}
    )
    assert bins.tolist() == [0, 1, 2, 2, 0] and offsets.tolist() == [0, 0, 0, 6, 9]
    assert capacities.tolist() == [12, 8, 12, 12, 12] and loads.tolist() == [
        12,
        7,
        12,
        12,
        12,
    ]


def test_new_bins_use_length_with_lowest_cost_per_token():
    assert set(pack_best_fit([2] * 8, {4: 4, 8: 12})[2]) == {4}
    assert set(pack_best_fit([2] * 8, {4: 6, 8: 8})[2]) == {8}


def test_packs_each_token_once_for_edge_case_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 3_000),
        prose(1, 64),
        "same id",
        "same id",
        "no id at all",
    ]
    ids = [*range(len(texts) - 3), 99, 99, None]
    costs = {16: 20, 64: 66}
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids), "length", "count", "copy", "shard"
    )
    chunks = pack_sequences(docs_df, costs, shard_pieces=20).collect()
    assert_valid_packing(chunks, costs)
    token_counts = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (
            chunk.start == token_counts[chunk.doc_id, chunk.copy]
            and chunk.start % 64 == 0
        )
        assert (chunk.sequence_id is None) == (chunk.n_tokens == 0)
        token_counts[chunk.doc_id, chunk.copy] += chunk.n_tokens
    assert token_counts == {(i, 0): len(words_of(t)) for i, t in zip(ids, texts)} | {
        (99, 1): 2
    }


def test_packing_has_low_padding_and_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    lengths = [
        (i, 700 if i % 3 == 0 else int(rng.lognormvariate(5.5, 1.2)))
        for i in range(9_000)
    ]
    docs_df = spark.createDataFrame(lengths, "doc_id long, n long")
    packed_df = pack_sequences(docs_df, tokens=F.col("n"))
    assert sum(n for _, n in lengths) > 0.99 * assert_valid_packing(
        packed_df.collect(), SEQUENCE_COSTS
    )
    assert rows(packed_df) == rows(
        pack_sequences(docs_df.repartition(3), tokens=F.col("n"))
    )


def test_requires_at_least_one_sequence_length(spark):
    with pytest.raises(ValueError):
        pack_sequences(make_documents_df(spark, []), {})


def test_documents_round_trip_through_assembled_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, prose(0, 150)]
    docs_df = make_documents_df(spark, texts)
    plan_df = pack_sequences(docs_df, {16: 20, 64: 66})
    sequences = dict(
        rows(assemble_sequences(docs_df, plan_df), "sequence_id", "tokens")
    )
    restored = [[] for _ in texts]
    for chunk in plan_df.filter("n_tokens > 0").orderBy("start").collect():
        restored[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.n_tokens
        ]
    assert restored == list(map(words_of, texts))


def test_assembles_all_texts_with_duplicate_ids(spark):
    texts = [prose(0, 150), prose(1, 150), prose(1, 150), prose(2, 70), "a b", "c d"]
    docs_df = make_documents_df(spark, texts, ids=[7, 7, 7, 7, None, None])
    sequences = assemble_sequences(
        docs_df, pack_sequences(docs_df, {16: 20, 64: 66})
    ).collect()
    packed_words = [word for sequence in sequences for word in sequence.tokens]
    assert sorted(packed_words) == sorted(words_of(" ".join(texts)))


def test_long_document_is_not_copied_per_chunk(spark):
    num_tokens = 1_000_000
    ids = F.sequence(F.col("id") + 1, F.lit(num_tokens)).alias("ids")
    docs_df = spark.range(1).select(F.col("id").alias("doc_id"), ids)
    plan_df = pack_sequences(docs_df, {64: 1}, tokens=F.size("ids"))
    tokens_df = assemble_sequences(docs_df, plan_df, F.col("ids")).select(
        F.explode("tokens")
    )
    assert rows(tokens_df.agg(F.count("*"), F.count_distinct("col"))) == [
        (num_tokens, num_tokens)
    ]


def test_rejects_plan_built_for_different_documents(spark):
    plan_df = pack_sequences(make_documents_df(spark, ["one two three"]))
    with pytest.raises(SparkRuntimeException, match="does not fit document 0"):
        assemble_sequences(
            make_documents_df(spark, ["four five six"]), plan_df
        ).collect()


def test_tokenizer_file_encodes_without_truncation(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a": 1, "b": 2}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(2)
    tokenizer.save(f"{tmp_path}/words.json")
    ids_df = make_documents_df(spark, ["a b x a", None]).select(
        token_ids(spark, f"{tmp_path}/words.json")
    )
    assert ids_df.collect() == [([1, 2, 0, 1],), ([],)]


def test_special_tokens_in_input_are_encoded_as_plain_text(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a": 1}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.add_special_tokens(["<end>"])
    tokenizer.save(f"{tmp_path}/words.json")
    ids_df = make_documents_df(spark, ["a <end> a"]).select(
        token_ids(spark, f"{tmp_path}/words.json")
    )
    assert ids_df.collect() == [([1, 0, 1],)]
