"""Community detection on the actor-repository graph by bipartite modularity optimization.

Modularity (Barber, Physical Review E 76, 2007) is the fraction of edges that fall within a
community, minus the fraction expected at random. The second term prevents a popular repository
from absorbing the whole graph, as it would under plain label propagation. The algorithm works
directly on the bipartite edges and never generates repository pairs.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.analytics.numbering import build_encoded_graph
from forgepulse.operators.skew import join_lookup
from forgepulse.sources.scratch import materialize

log = logging.getLogger(__name__)


def repo_communities(events: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Assign each repository to a `community`, named after the member with the most actors.

    `repos` and `people` give the community's size, and `loyalty` is the fraction of the
    repository's actors that belong to its community. Each repository starts in its own community.
    Each iteration reassigns actors, then repositories, to maximize modularity, and merges small
    communities into larger ones where that improves it. The algorithm stops at the first iteration
    that gains less than `min_gain`.
    """
    if min_gain <= 0:
        raise ValueError(f"min_gain must be above 0, not {min_gain}")
    graph = build_encoded_graph(events)
    edges = materialize(_with_degrees(graph.edges), "numbered-edges")
    num_edges = max(edges.count(), 1)

    repos = edges.groupBy("repo").agg(F.count("*").alias("degree"))
    repos = repos.withColumn("community", F.col("repo"))
    modularity = 0.0
    while True:
        actors = _reassign_nodes(edges, "actor", "repo", repos, num_edges)
        repos = _reassign_nodes(edges, "repo", "actor", actors, num_edges)
        prev_modularity = modularity
        modularity = (repos.agg(F.sum("gain")).first()[0] or 0.0) / num_edges
        log.info("Communities reached a modularity of %.3f", modularity)
        if modularity - prev_modularity < min_gain:
            return _summarize_communities(actors, repos.join(graph.repo_names, "repo"))
        repos = _merge_communities(edges, actors, repos, num_edges)


def _with_degrees(edges: DataFrame) -> DataFrame:
    result = edges
    for side in ("actor", "repo"):
        degrees = edges.groupBy(side).agg(F.count("*").alias(f"{side}_degree"))
        result = join_lookup(result, degrees, [side])
    return result


def _reassign_nodes(
    edges: DataFrame, side: str, other_side: str, other_nodes: DataFrame, num_edges: int
) -> DataFrame:
    """Move each `side` node to the community with the highest gain, holding `other_side` fixed.

    A node's gain depends only on the other side, so all nodes can be updated in parallel without
    conflicts, and modularity never decreases.
    """
    volumes = other_nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    candidates = (
        join_lookup(edges, other_nodes.select(other_side, "community"), [other_side])
        .groupBy(side, F.col(f"{side}_degree").alias("degree"), "community")
        .agg(F.count("*").alias("inside"))
    )
    loss = F.col("degree") * (F.col("volume") / num_edges) - F.col("inside")
    best = F.min(F.struct(loss.alias("loss"), "community", "inside")).alias("best")
    assignments = (
        join_lookup(candidates, volumes, ["community"])
        .groupBy(side, "degree")
        .agg(best)
    )
    gain = (-F.col("best.loss")).alias("gain")
    return materialize(
        assignments.select(side, "degree", "best.community", "best.inside", gain),
        "moves",
    )


def _merge_communities(
    edges: DataFrame, actors: DataFrame, repos: DataFrame, num_edges: int
) -> DataFrame:
    """Merge each community into its best target if that target is larger and not itself merging."""
    labeled_edges = join_lookup(
        edges, actors.select("actor", F.col("community").alias("a")), ["actor"]
    )
    labeled_edges = join_lookup(
        labeled_edges, repos.select("repo", F.col("community").alias("b")), ["repo"]
    )
    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    pairs = (
        labeled_edges.filter(F.col("a") != F.col("b"))
        .select(F.inline(both_directions))
        .groupBy("a", "b")
        .count()
    )

    volumes = (
        actors.select(
            "community", F.col("degree").alias("people"), F.lit(0).alias("repos")
        )
        .union(repos.select("community", F.lit(0), "degree"))
        .groupBy("community")
        .agg(F.sum("people").cast("double"), F.sum("repos").cast("double"))
    )
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs, volumes.toDF(side, f"{side}_people", f"{side}_repos"), [side]
        )
    expected_edges = (
        F.col("a_people") * F.col("b_repos") + F.col("b_people") * F.col("a_repos")
    ) / num_edges
    size_a, size_b = (
        F.col(f"{side}_people") + F.col(f"{side}_repos") for side in ("a", "b")
    )
    is_larger = (size_b > size_a) | ((size_b == size_a) & (F.col("b") > F.col("a")))
    best = F.min(
        F.struct(expected_edges - F.col("count"), "b", is_larger.alias("is_larger"))
    )
    proposals = (
        pairs.filter(F.col("count") > expected_edges)
        .groupBy("a")
        .agg(best.alias("best"))
    )
    proposals = (
        proposals.filter("best.is_larger")
        .select("a", "best.b")
        .toDF("community", "partner")
    )

    proposals = materialize(proposals, "wishes")
    merges = join_lookup(
        proposals,
        proposals.select("community").toDF("partner"),
        ["partner"],
        "left_anti",
    )
    merged = join_lookup(repos, merges, ["community"], "left")
    return merged.select(
        "repo", "degree", F.coalesce("partner", "community").alias("community")
    )


def _summarize_communities(actors: DataFrame, repos: DataFrame) -> DataFrame:
    sizes = repos.groupBy("community").agg(
        F.min(F.struct(-F.col("degree"), "name"))["name"].alias("largest"),
        F.count("*").alias("repos"),
    )
    sizes = sizes.join(
        actors.groupBy("community").agg(F.count("*").alias("people")), "community"
    )
    return join_lookup(repos, sizes, ["community"]).select(
        F.col("name").alias("repo"),
        F.col("largest").alias("community"),
        "repos",
        "people",
        (F.col("inside") / F.col("degree")).alias("loyalty"),
    )
