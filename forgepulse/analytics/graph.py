"""Graph analytics: repository rename resolution, ecosystems and PageRank influence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.analytics.numbering import build_encoded_graph
from forgepulse.functions.names import is_person
from forgepulse.functions.ordering import desc_nulls_last_fields
from forgepulse.operators.components import group_repos_by_shared_value
from forgepulse.operators.skew import join_lookup
from forgepulse.sources.scratch import materialize

# PageRank iterations between checkpoints. Bounds the query plan size and the work lost on failure.
_CHECKPOINT_INTERVAL = 5


def resolve_renamed_repos(events: DataFrame) -> DataFrame:
    """Map each repository name to the repository's current name.

    An event re-fetched after a rename is stored under both names, which links them. Within each
    connected component, the most recently inserted name is the current one.
    """
    last_inserted = events.groupBy("repo").agg(
        F.max("inserted_at").alias("inserted_at")
    )
    names = materialize(
        group_repos_by_shared_value(events, "id").join(last_inserted, "repo"), "names"
    )
    components = names.groupBy("component").agg(
        F.min(F.struct(*desc_nulls_last_fields("inserted_at"), "repo"))["repo"].alias(
            "current_repo"
        ),
        F.count("*").alias("names"),
        F.sum("owned").alias("events"),
    )
    return join_lookup(names, components, ["component"]).select(
        "repo", "current_repo", "names", "events"
    )


def repo_ecosystems(events: DataFrame) -> DataFrame:
    """Group repositories into connected components linked by shared human pushers.

    Each ecosystem is labeled with its first repository name in sort order.
    """
    pushes = events.filter((F.col("type") == "PushEvent") & is_person(F.col("actor")))
    members = materialize(group_repos_by_shared_value(pushes, "actor"), "ecosystems")
    components = members.groupBy("component").agg(
        F.min("repo").alias("ecosystem"),
        F.count("*").alias("repos"),
        F.sum("owned").alias("people"),
    )
    return join_lookup(members, components, ["component"]).select(
        "repo", "ecosystem", "repos", "people"
    )


def repo_influence(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each repository's PageRank in the undirected actor-repository graph.

    The graph is bipartite, so each side's scores depend only on the other side's previous scores.
    Each iteration computes only the side needed for the final repository scores, which halves the
    work. Scores are initialized to 1 and normalized by the node count at the end.
    """
    graph = build_encoded_graph(events)
    edges = materialize(graph.edges, "numbered-edges")
    degree = F.count("*").alias("degree")

    src, dst = ("repo", "actor") if iterations % 2 == 0 else ("actor", "repo")
    scores = edges.groupBy(src).agg(degree, F.lit(1.0).alias("score"))
    for iteration in range(1, iterations + 1):
        contribs = scores.select(src, (F.col("score") / F.col("degree")).alias("share"))
        score = (1 - damping) + damping * F.sum("share")
        scores = (
            join_lookup(edges, contribs, [src])
            .groupBy(dst)
            .agg(degree, score.alias("score"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores, "influence")
        src, dst = dst, src

    repo_scores = graph.repo_names.join(scores, "repo")
    repo_scores = repo_scores.select("name", "degree", F.col("score") / graph.nodes)
    return repo_scores.toDF("repo", "people", "score")
