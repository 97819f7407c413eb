"""Integer encoding of the actor-repository graph for iterative algorithms."""

import itertools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.analytics.audiences import audience_edges
from forgepulse.sources.scratch import materialize


class EncodedGraph(NamedTuple):
    """Edges as (`actor`, `repo`) id pairs, a repo id to `name` lookup, and the node count."""

    edges: DataFrame
    repo_names: DataFrame
    nodes: int


def build_encoded_graph(events: DataFrame) -> EncodedGraph:
    """Hash node names to ids, avoiding a join, and retry with a new seed on any collision."""
    raw_edges = materialize(audience_edges(events), "audiences")
    nodes = raw_edges.unpivot([], ["actor", "repo"], "side", "name").distinct()
    for seed in itertools.count():
        id_counts = nodes.groupBy("side", _hash_node_id("name", seed)).count()
        num_nodes, collisions = id_counts.agg(
            F.count("*"), F.count_if(F.col("count") > 1)
        ).first()
        if not collisions:
            break
    edges = raw_edges.select(_hash_node_id("actor", seed), _hash_node_id("repo", seed))
    repo_names = raw_edges.select(
        _hash_node_id("repo", seed), F.col("repo").alias("name")
    ).distinct()
    return EncodedGraph(edges, repo_names, num_nodes)


def _hash_node_id(col_name: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), col_name).alias(col_name)
