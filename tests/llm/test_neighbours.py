"""Test graph-based approximate nearest neighbour search against brute-force search."""

import numpy as np
import pytest

from forgepulse.llm import queries
from forgepulse.llm.neighbours import build_index, measure_recall, search_index
from forgepulse.llm.pruned_graph import robust_prune
from tests.compare import rows
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def recall_by_brute_force(results, points, query_ids):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    ground_truth = set()
    for query_id in query_ids:
        ranked_ids = np.argsort(
            -(unit_vectors @ unit_vectors[query_id]).round(12), kind="stable"
        )
        ground_truth |= {
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:5]
        }
    assert [row[:2] for row in results] == [
        (q, rank) for q in query_ids for rank in range(1, 6)
    ]
    for query_id, _, vec_id, score in results:
        assert score == pytest.approx(
            unit_vectors[query_id] @ unit_vectors[vec_id], abs=1e-12
        )
    return len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    ) / len(ground_truth)


def test_query_recall_on_sample_data(spark, large_sample_data):
    vectors_df = queries.read_corpus_table(spark, large_sample_data, "embeddings")
    points = np.array([row.embedding for row in vectors_df.orderBy("vec_id").collect()])
    results = rows(queries.nearest_vectors(spark, large_sample_data))
    assert recall_by_brute_force(results, points, range(0, len(points), 50)) >= 0.95


def test_recall_in_large_shards_with_many_exact_and_near_duplicates(spark):
    points = np.random.default_rng(0).normal(size=(9_000, 48))
    points[::3] = points[0]
    points[1::6] = points[1] + 0.05 * points[4::6]
    points = points.astype(np.float32).astype(float)
    vectors_df = spark.createDataFrame(list(enumerate(points.tolist())), VECTOR_SCHEMA)
    index_df = build_index(vectors_df, min_shards=2)
    queries_df = vectors_df.filter("vec_id % 41 = 0")
    recall = recall_by_brute_force(
        rows(search_index(index_df, queries_df)), points, range(0, 9_000, 41)
    )
    assert recall >= 0.95 and measure_recall(index_df, queries_df) == pytest.approx(
        recall
    )
    assert index_df.count() == 9_000 and index_df.filter("size(edges) > 32").isEmpty()


def test_query_block_size_does_not_change_results(spark):
    points = np.random.default_rng(1).normal(size=(300, 8))
    vectors_df = spark.createDataFrame(list(enumerate(points.tolist())), VECTOR_SCHEMA)
    index_df = build_index(vectors_df, min_shards=3)
    results = rows(search_index(index_df, vectors_df, block_rows=120))
    assert len(results) == 1_500 and results == rows(search_index(index_df, vectors_df))


def test_pruning_keeps_diverse_edges_and_higher_alpha_keeps_more():
    angles = np.array([0.0, 0.1, 0.15, -0.3, 1.2])
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    node = np.array([0])
    candidates = np.array([[4, 2, -1, 1, 3]])
    assert robust_prune(unit_vectors, node, candidates, 4, 1.0).tolist() == [
        [1, 3, -1, -1]
    ]
    assert robust_prune(unit_vectors, node, candidates, 4, 1.2).tolist() == [
        [1, 3, 4, -1]
    ]


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [1.0, -inf]]
    records = [(10, [1.0, 0.0]), (12, [2.0, 0.0]), (11, [4.0, 0.0]), (11, [4.0, 0.0])]
    records += [
        (13, [0.0, 3e38]),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(records, VECTOR_SCHEMA), "shard", "vector", "score"
    )
    results_df = search_index(
        build_index(vectors_df, min_shards=2), vectors_df.filter("vec_id % 5 = 0")
    )
    assert rows(results_df) == [(10, 1, 11, 1.0), (10, 2, 12, 1.0), (10, 3, 13, 0.0)]
    assert results_df.dtypes[1] == ("rank", "int")
