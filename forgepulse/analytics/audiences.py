"""Repository similarity by audience, the set of human actors active in a repository.

Both similarity searches are exact, and neither enumerates every repository pair sharing an actor.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.names import is_person
from forgepulse.operators.pairs import match_within_groups
from forgepulse.operators.skew import (
    join_lookup,
    top_k_per_group,
    with_exclusive_prefix_sum,
)
from forgepulse.sources.scratch import materialize

# Minimum number of shared actors for two repositories to be considered related.
MIN_SHARED_ACTORS = 2

# Relaxes lower bounds slightly so that floating-point error cannot prune a valid match.
_FLOAT_TOLERANCE_FACTOR = 1 - 1e-9

# Actors of similar degree are split into this many blocks so they can be indexed in parallel.
_NUM_BLOCKS = 1024


def audience_edges(events: DataFrame) -> DataFrame:
    """Return the distinct (`actor`, `repo`) pairs for human actors."""
    human_events = events.filter(is_person(F.col("actor")) & F.col("repo").isNotNull())
    return human_events.select("actor", "repo").distinct()


def _jaccard(overlap: Column, size: Column, other_size: Column) -> Column:
    return overlap / (size + other_size - overlap)


def _multi_repo_actor_edges(events: DataFrame) -> DataFrame:
    """Return the edges of multi-repo actors, with actor degree (`reach`) and audience `size`."""
    edges = materialize(audience_edges(events), "audiences")
    degrees = (
        edges.groupBy("actor").agg(F.count("*").alias("reach")).filter("reach > 1")
    )
    sizes = edges.groupBy("repo").agg(F.count("*").alias("size"))
    return materialize(
        join_lookup(join_lookup(edges, degrees, ["actor"]), sizes, ["repo"]),
        "shareable",
    )


def _join_shared_actors(
    pairs: DataFrame, edges_a: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return one (`a`, `b`) row per actor of `a` in `edges_a` who is also active in `b`."""
    actors = join_lookup(
        pairs.select("a", "b", "a.repo"), edges_a.select("repo", "actor"), ["repo"]
    )
    probes = actors.select("a", "b", "actor", "b.repo")
    return probes.join(edges, ["actor", "repo"], "left_semi").select("a", "b")


def related_repos(events: DataFrame, k: int = 5, tier_factor: int = 32) -> DataFrame:
    """Return each repository's top `k` neighbors by Jaccard similarity of their audiences.

    Actors are processed in tiers of increasing degree, with bounds that grow by `tier_factor`. Two
    repositories become a candidate pair in the tier of their lowest-degree shared actor. Before
    each tier:

    - A repository stops probing if even a full overlap of its remaining actors could not match the
      similarity of its `k`-th neighbor.
    - Repositories with the same remaining actors are grouped into an equivalence class. Within a
      class, a smaller audience means a higher similarity, so only the `k + 1` smallest members are
      candidates. The extra one allows for a self-match.

    A pair found again in a later tier has fewer shared actors there, so its first count is kept.
    """
    if tier_factor < 2:
        raise ValueError(f"tier_factor must be at least 2, not {tier_factor}")
    edges = _multi_repo_actor_edges(events)
    tier = F.ceil(F.log(float(tier_factor), "reach")).alias("tier")
    tiers = edges.groupBy(tier).agg(F.min("reach"), F.max("reach")).collect()
    top_k = None
    for _, min_degree, max_degree in sorted(tiers) or [(0, 0, 0)]:
        remaining = edges.filter(F.col("reach") >= min_degree)
        repos = _build_audience_classes(remaining, top_k, k)
        matches = _top_k_from_class_overlaps(
            repos, _class_overlaps(remaining, repos, max_degree), k
        )
        if top_k is not None:
            matches = matches.unionByName(top_k.drop("rank")).groupBy(
                "repo", "related_repo"
            )
            matches = matches.agg(
                F.max("shared").alias("shared"), F.max("jaccard").alias("jaccard")
            )
        top_k = materialize(_top_k_by_jaccard(matches, k), "related")
    return top_k.select("repo", "rank", "related_repo", "shared", "jaccard")


def _top_k_by_jaccard(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(candidates, ["repo"], [F.desc("jaccard"), "related_repo"], k)


def _build_audience_classes(
    edges: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    """Group repositories with identical remaining actors into equivalence classes.

    Returns each repository's audience `size`, remaining actor count (`people`), minimum overlap for
    a new neighbor (`needs`) and `class`, labeled with the first repository name in sort order.
    """
    digest = F.struct(*(F.bit_xor(F.xxhash64(F.lit(seed), "actor")) for seed in (0, 1)))
    repos = edges.groupBy("repo", "size").agg(
        F.count("*").alias("people"), digest.alias("digest")
    )
    repos = repos.filter(F.col("people") >= MIN_SHARED_ACTORS)
    classes = repos.groupBy("digest").agg(F.min("repo").alias("class"))
    repos = join_lookup(repos, classes, ["digest"])
    min_overlap = F.lit(MIN_SHARED_ACTORS)
    if top_k is not None:
        repos = repos.join(top_k.filter(F.col("rank") == k), "repo", "left")
        min_overlap = F.greatest(
            min_overlap,
            F.ceil(F.col("jaccard") * F.col("size") * _FLOAT_TOLERANCE_FACTOR),
        )
    repos = repos.select("repo", "size", "people", "class", min_overlap.alias("needs"))
    return materialize(repos, "audience-classes")


def _class_overlaps(edges: DataFrame, repos: DataFrame, max_degree: int) -> DataFrame:
    """Count `shared` actors for this tier's (`class`, `other`) candidates, including self-pairs.

    Candidates are generated from each class's prefix: its actors in this tier, excluding the
    class's highest-degree actor, who can never be the lower of two shared actors. The suffix
    (`rest`) is only checked for pairs that can still reach the minimum overlap.
    """
    classes = (
        repos.groupBy("class", "people")
        .agg(F.min("needs"))
        .toDF("repo", "people", "needs")
    )
    edges = join_lookup(edges.drop("size"), classes, ["repo"])
    actor_key = F.struct("reach", "actor")
    is_above_tier = F.col("reach") > max_degree
    suffix_stats = edges.groupBy("repo").agg(
        F.max(actor_key), F.count_if(is_above_tier)
    )
    edges = join_lookup(edges, suffix_stats.toDF("repo", "last", "wider"), ["repo"])
    edges = materialize(
        edges.withColumn("rest", is_above_tier | (actor_key == F.col("last"))), "tier"
    )

    # Column order matters: it sorts each pair so that the suffix of `a` contains every shared actor
    # not counted by the prefix join.
    prefixes = edges.filter("NOT rest").select(
        "actor", "wider", "last", "repo", "people", "needs"
    )
    dedup_condition = (F.col("a.repo") < F.col("b.repo")) | (
        F.col("b.people") < F.col("b.needs")
    )
    pairs = materialize(
        match_within_groups(
            prefixes,
            ["actor"],
            dedup_condition,
            seekers=F.col("people") >= F.col("needs"),
        )
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .count()
        .filter("count + greatest(a.wider, 1) >= least(a.needs, b.needs)")
        .select(F.struct("a.repo").alias("a"), F.struct("b.repo").alias("b"), "count"),
        "class-pairs",
    )
    suffix_matches = _join_shared_actors(pairs, edges.filter("rest"), edges).withColumn(
        "count", F.lit(1)
    )
    overlaps = (
        pairs.union(suffix_matches)
        .groupBy("a", "b")
        .agg(F.sum("count").alias("shared"))
    )
    both_directions = F.stack(F.lit(2), "a.repo", "b.repo", "b.repo", "a.repo").alias(
        "class", "other"
    )
    cross_class = overlaps.filter(F.col("shared") >= MIN_SHARED_ACTORS).select(
        both_directions, "shared"
    )
    return cross_class.union(classes.select("repo", "repo", "people"))


def _top_k_from_class_overlaps(
    repos: DataFrame, overlaps: DataFrame, k: int
) -> DataFrame:
    """Select each repo's top `k` neighbors from the smallest members of overlapping classes."""
    size_order = ["other_size", "related_repo"]
    members = repos.select("class", "size", "repo").toDF("other", *size_order)
    candidates = join_lookup(
        overlaps, top_k_per_group(members, ["other"], size_order, k + 1), ["other"]
    )
    candidates = top_k_per_group(candidates, ["class", "shared"], size_order, k + 1)
    jaccard = _jaccard(F.col("shared"), F.col("size"), F.col("other_size")).alias(
        "jaccard"
    )
    matches = join_lookup(repos, candidates, ["class"]).filter(
        "repo != related_repo AND shared >= needs"
    )
    return _top_k_by_jaccard(
        matches.select("repo", "related_repo", "shared", jaccard), k
    ).drop("rank")


def similar_repos(
    events: DataFrame, min_jaccard: float = 0.3, min_actors: int = 5
) -> DataFrame:
    """Find all repository pairs with audiences >= `min_actors` and similarity >= `min_jaccard`.

    Uses a partition-and-enumerate set similarity join (Arasu, Ganti and Kaushik, VLDB 2006). Actors
    are split into few enough partitions that two similar audiences must share three actors in one
    of them. Each such triple is a signature, and only repositories sharing a signature are
    compared. A partition holds about a dozen of an audience's actors regardless of its size, so the
    signature count is linear in the edge count. Very high-degree actors form a signature only when
    they alone account for most of the required overlap.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, not {min_jaccard}"
        )
    edges = _multi_repo_actor_edges(events).filter(F.col("size") >= min_actors)
    size_a, size_b = F.col("a.size"), F.col("b.size")
    is_candidate = (F.col("a") < F.col("b")) & (size_a / size_b >= min_jaccard)
    signatures = _build_audience_signatures(
        _rank_actors_by_degree(edges), min_jaccard, min_actors
    )
    candidates = match_within_groups(
        signatures, ["team"], is_candidate, F.col("seeks"), F.col("sought")
    )
    pair_cols = (F.struct(f"{side}.size", f"{side}.repo").alias(side) for side in "ab")
    return (
        _join_shared_actors(candidates.select(*pair_cols).distinct(), edges, edges)
        .groupBy("a", "b")
        .count()
        .select(
            F.least("a.repo", "b.repo").alias("repo_a"),
            F.greatest("a.repo", "b.repo").alias("repo_b"),
            _jaccard(F.col("count"), size_a, size_b).alias("jaccard"),
        )
        .filter(F.col("jaccard") >= min_jaccard)
    )


def _rank_actors_by_degree(edges: DataFrame) -> DataFrame:
    """Rank actors using one global ordering, by approximately descending degree.

    Adds each actor's zero-based position within the repository's audience (`wider`) and among all
    actors in the same log2 degree bucket (`turn`).
    """
    edges = edges.withColumn("octave", F.floor(F.log2("reach")))
    block = (
        F.pmod(F.xxhash64("actor"), F.lit(_NUM_BLOCKS)) - F.col("octave") * _NUM_BLOCKS
    )
    actors = edges.select("actor", "octave").distinct()
    actor_ranks = with_exclusive_prefix_sum(
        actors, "turn", F.lit(1), ["octave"], ["actor"], block
    ).drop("octave")
    ranked_edges = with_exclusive_prefix_sum(
        edges, "wider", F.lit(1), ["repo"], ["actor"], block
    )
    return materialize(join_lookup(ranked_edges, actor_ranks, ["actor"]), "by-reach")


def _build_audience_signatures(
    edges: DataFrame, min_jaccard: float, min_actors: int
) -> DataFrame:
    """Generate each repository's signatures (`team`) by hashing combinations of its actors.

    A signature covers three actors from one partition, or fewer if a similar pair may share fewer.
    The partition count is a power of two determined by the larger audience in a pair. An audience
    is therefore indexed (`sought`) at its own partition count, and probes (`seeks`) at that of
    every larger audience it could match.

    When the required overlap exceeds what guarantees a shared signature, the excess is pruned from
    the highest-degree actors. Actors are assigned to partitions round-robin, so the highest-degree
    ones never cluster in one partition by chance.
    """
    overlap_ratio = min_jaccard / (1 + min_jaccard) * _FLOAT_TOLERANCE_FACTOR
    signature_size = min(math.ceil(2 * max(min_actors, 1) * overlap_ratio), 3)
    size = F.col("size")
    num_partitions = F.expr("shiftleft(1L, int(level))")
    pigeonhole_bound = (signature_size - 1) * num_partitions

    def partition_level(overlap: Column) -> Column:
        max_partitions = (F.ceil(overlap) - 1) / max(signature_size - 1, 1)
        return F.floor(F.log2(F.greatest(F.floor(max_partitions), F.lit(1)) + 0.5))

    def is_in_prefix(min_other_size: Column) -> Column:
        return (
            F.col("wider")
            >= F.ceil((size + min_other_size) * overlap_ratio) - pigeonhole_bound - 1
        )

    index_level = partition_level(size * min_jaccard * _FLOAT_TOLERANCE_FACTOR)
    is_index_level = F.col("level") == index_level
    is_probe = is_in_prefix(
        F.greatest(size, F.when(~is_index_level, pigeonhole_bound / min_jaccard))
    )
    is_indexed = is_index_level & is_in_prefix(
        F.greatest(size * min_jaccard, F.lit(min_actors))
    )
    actor = F.struct(
        F.xxhash64("actor").alias("id"),
        is_probe.alias("seeks"),
        is_indexed.alias("sought"),
    )
    partition_id = F.pmod(F.col("turn") + F.hash("octave"), num_partitions)
    signatures = (
        edges.withColumn(
            "level", F.explode(F.sequence(index_level, partition_level(size)))
        )
        .filter(is_probe | is_indexed)
        .groupBy("size", "repo", F.col("level").alias("team"), partition_id)
        .agg(F.sort_array(F.collect_list(actor)).alias("people"))
        .withColumns({"seeks": F.lit(True), "sought": F.lit(True)})
    )
    for _ in range(signature_size):
        signatures = signatures.select("*", F.posexplode("people")).select(
            "size",
            "repo",
            F.xxhash64("team", "col.id").alias("team"),
            *(
                (F.col(role) & F.col("col")[role]).alias(role)
                for role in ("seeks", "sought")
            ),
            F.slice("people", F.col("pos") + 2, F.size("people")).alias("people"),
        )
    return signatures.drop("people")
