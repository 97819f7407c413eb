"""Approximate nearest neighbour search by cosine similarity, with a robust-pruned graph per shard.

Inputs must have `vec_id` and `embedding`; other columns are ignored. Rows with a null id are
excluded, as are vectors that are null, empty or all zero, or contain a null or non-finite value.
Only vectors of the same dimension are compared. Duplicate rows count once.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forgepulse.llm.frames import SHUFFLE_CLEANUP_CONF
from forgepulse.llm.pruned_graph import beam_search, build_graph
from forgepulse.llm.texts import run_start_mask, to_list_array, mix, positions_in_groups
from forgepulse.operators.skew import (
    repartition_for_fan_out,
    join_lookup,
    top_k_per_group,
)
from forgepulse.session import scoped_settings
from forgepulse.sources.scratch import materialize, scratch_path

BLOCK_ROWS = 8_192

_SHARD_KEY_COLUMNS = ["dimensions", "shard"]
_INDEX_SCHEMA = """dimensions int, shard int, vec_id long, vector array<double>, node long,
    edges array<long>, entry boolean"""
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_NEAREST_SCHEMA = "query_id long, rank int, vec_id long, score double"
# Number of extra candidate nodes, beyond the top k, to rescore in double precision.
_RESCORE_CANDIDATES = 16


def build_index(
    vectors: DataFrame,
    max_degree: int = 32,
    beam: int = 48,
    alpha: float = 1.2,
    shard_rows: int = 16_384,
    min_shards: int = 12,
) -> DataFrame:
    """Build a graph index of the vectors as a plain table that can be saved and reused.

    Vectors are hash-partitioned by id into shards of up to roughly `shard_rows` rows, so dense
    regions of the vector space do not cause skew. Each row has its `node` in the shard's graph
    (shared by identical vectors), up to `max_degree` outgoing `edges`, and an `entry` flag marking
    search entry points.
    """
    valid_vectors = materialize(_select_valid_vectors(vectors), "vectors")
    num_shards = max(valid_vectors.count() // shard_rows + 1, min_shards)
    valid_vectors = valid_vectors.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
    )

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.take(np.argsort(mix(shard["vec_id"].to_numpy()), kind="stable"))
        points = _to_scaled_matrix(shard)
        _, first_idx, inverse_idx = np.unique(
            points, axis=0, return_index=True, return_inverse=True
        )
        nodes = np.argsort(np.argsort(first_idx))[inverse_idx]
        edges, entry_points = build_graph(
            _l2_normalise(points[np.sort(first_idx)]), max_degree, beam, alpha
        )
        edges = edges[nodes]
        graph = {
            "node": nodes,
            "edges": to_list_array(edges[edges >= 0], (edges >= 0).sum(axis=1)),
            "entry": np.isin(nodes, entry_points),
        }
        return pa.table(
            {name: shard[name] for name in [*_SHARD_KEY_COLUMNS, "vec_id", "vector"]}
            | graph
        )

    index = (
        valid_vectors.repartitionById(num_shards, "shard")
        .groupBy(*_SHARD_KEY_COLUMNS)
        .applyInArrow(build_shard, _INDEX_SCHEMA)
    )
    return materialize(index, "graph-index")


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam: int = 64,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query, excluding the query's own id.

    Runs beam search on every shard, in blocks of about `block_rows` queries. Blocks are processed
    and written sequentially, so shuffle storage holds only one copy of the index regardless of the
    query count, and losing an executor requires recomputing at most one block.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score` (the double-precision cosine
    similarity of the original vectors). Ties are broken by ascending id. A query has fewer than
    `k` rows only if there are fewer candidates.
    """
    return _find_nearest_neighbours(
        index, queries, k, partial(_beam_search_candidates, beam), block_rows
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int = 5, beam: int = 64
) -> float:
    """Return recall@k of `search_index` against brute force, or 1 if there are no neighbours."""
    retrieved = search_index(index, queries, k, beam).select(
        "query_id", "vec_id", "rank"
    )
    ground_truth = _find_nearest_neighbours(
        index, queries, k, _brute_force_candidates, BLOCK_ROWS
    ).select("query_id", "vec_id")
    joined = ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
    recall = joined.agg(F.try_divide(F.count("rank"), F.count("*"))).first()[0]
    return 1.0 if recall is None else recall


def _find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    get_candidates: Callable,
    block_rows: int,
) -> DataFrame:
    spark = index.sparkSession
    max_shard_ids = index.groupBy("dimensions").agg(F.max("shard").alias("last"))
    queries = materialize(
        join_lookup(_select_valid_vectors(queries), max_shard_ids, ["dimensions"]),
        "queries",
    )
    num_blocks = queries.count() // block_rows + 1
    output_path = scratch_path(spark, "nearest")
    with scoped_settings(spark, SHUFFLE_CLEANUP_CONF):
        for block_id in range(num_blocks):
            query_block = queries.where(
                F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)) == block_id
            )
            _search_shards(index, query_block, k, get_candidates).write.parquet(
                f"{output_path}/{block_id}"
            )
    return spark.read.schema(_NEAREST_SCHEMA).parquet(
        output_path, recursiveFileLookup=True
    )


def _search_shards(
    index: DataFrame, queries: DataFrame, k: int, get_candidates: Callable
) -> DataFrame:
    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return (
            _top_k_in_shard(shard, query_block, k, get_candidates)
            if shard and query_block
            else _MATCHES_SCHEMA.empty_table()
        )

    shard_queries = repartition_for_fan_out(queries, ["vec_id"])
    shard_queries = shard_queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), "last"))
    )
    shards, shard_queries = (
        repartition_for_fan_out(df, _SHARD_KEY_COLUMNS).groupBy(*_SHARD_KEY_COLUMNS)
        for df in (index, shard_queries)
    )
    matches = shards.cogroup(shard_queries).applyInArrow(
        search_shard, from_arrow_schema(_MATCHES_SCHEMA)
    )
    top_matches = top_k_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _top_k_in_shard(
    shard: pa.Table, query_block: pa.Table, k: int, get_candidates: Callable
) -> pa.Table:
    """Return the shard's top `k` matches per query, among the nodes from `get_candidates`."""
    shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
    node_ids = shard["node"].to_numpy()
    node_offsets = np.flatnonzero(run_start_mask(node_ids))
    node_sizes = np.bincount(node_ids)
    graph = shard.take(node_offsets)
    points = _to_scaled_matrix(graph)
    queries = _to_scaled_matrix(query_block)
    candidates = get_candidates(graph, points, queries, k + _RESCORE_CANDIDATES)
    scores = np.column_stack(
        [_cosine_similarity(queries, points[nodes]) for nodes in candidates.T]
    )

    # Only a node's first k + 1 rows can reach the top k; the extra row allows for a self-match.
    query_idx, candidate_idx = np.nonzero(candidates >= 0)
    nodes = candidates[query_idx, candidate_idx]
    row_counts = np.minimum(node_sizes[nodes], k + 1)
    vec_ids = shard["vec_id"].to_numpy()[
        np.repeat(node_offsets[nodes], row_counts) + positions_in_groups(row_counts)
    ]
    scores = np.repeat(scores[query_idx, candidate_idx], row_counts)
    query_idx = np.repeat(query_idx, row_counts)
    query_ids = query_block["vec_id"].to_numpy()[query_idx]
    order = np.lexsort((vec_ids, -scores, query_idx))
    order = order[(vec_ids != query_ids)[order]]
    order = order[positions_in_groups(np.bincount(query_idx[order])) < k]
    return pa.table(
        [query_ids[order], vec_ids[order], scores[order]], schema=_MATCHES_SCHEMA
    )


def _beam_search_candidates(
    beam: int, graph: pa.Table, points: np.ndarray, queries: np.ndarray, count: int
) -> np.ndarray:
    adjacency_lists = graph["edges"].combine_chunks()
    degrees = adjacency_lists.value_lengths().to_numpy()
    edges = np.full((len(points), max(degrees.max(), 1)), -1)
    edges[np.arange(edges.shape[1]) < degrees[:, None]] = (
        adjacency_lists.flatten().to_numpy()
    )
    entry_points = np.flatnonzero(graph["entry"].to_numpy())
    return beam_search(
        _l2_normalise(points),
        edges,
        entry_points,
        _l2_normalise(queries),
        max(beam, count),
    )[:, :count]


def _brute_force_candidates(
    _: pa.Table, points: np.ndarray, queries: np.ndarray, count: int
) -> np.ndarray:
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return np.vstack(
        [np.argsort(-(unit_vectors @ query))[:count].copy() for query in queries]
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    valid_vectors = vectors.where(is_valid).select(
        F.size(vector), F.col("vec_id").cast("long"), vector
    )
    return valid_vectors.toDF("dimensions", "vec_id", "vector").distinct()


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as a matrix, with each row scaled by a power of two.

    Scaling prevents overflow without changing cosine similarity.
    """
    points = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])


def _l2_normalise(points: np.ndarray) -> np.ndarray:
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=1) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
