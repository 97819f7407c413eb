"""Recommend repositories to users based on the activity of per-owner user cohorts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.analytics.audiences import audience_edges
from forgepulse.functions.names import is_person
from forgepulse.functions.times import event_day, time_literal
from forgepulse.models.fitting import ModelResult
from forgepulse.operators.skew import (
    repartition_for_fan_out,
    join_lookup,
    top_k_per_group,
    with_exclusive_prefix_sum,
)
from forgepulse.sources.scratch import materialize

# Added to each cohort's interaction total, because a few interactions are weak evidence.
_SMOOTHING = 20

# Rankings are split into chunks of this many repositories for the join.
_RANKING_CHUNK_SIZE = 32

_INTERACTION_KEY = ["actor", "repo"]


def recommend_repos(events: DataFrame, cutoff: datetime, k: int = 10) -> ModelResult:
    """Recommend the top `k` unseen repositories to each user active before `cutoff`.

    Each user is assigned to the cohort (`circle`) of the owner where they have the most active
    days, and all their interactions count towards that cohort. A user gets candidates from the
    cohort of every owner they have interacted with: `k` per active day, scored by active days
    times the repository's share of the cohort's interactions. Every training pair thus contributes
    to both the cohorts and its user's scores, at linear cost. A global popularity score is added,
    which also backfills every list.

    The report counts hits from `cutoff` onwards for the model and for a popularity baseline.
    """
    is_training = F.col("created_at") < time_literal(cutoff)
    interactions = materialize(
        build_interactions(events.filter(is_training)), "training-pairs"
    )
    popular = _generate_popular_candidates(interactions, k).join(
        interactions, _INTERACTION_KEY, "left_anti"
    )
    popular = top_k_per_group(popular, ["actor"], ["place"], k).select(
        *_INTERACTION_KEY, "score"
    )
    popular = materialize(popular, "popular-offers")

    candidates = popular.union(
        generate_cohort_candidates(interactions, k).join(
            interactions, _INTERACTION_KEY, "left_anti"
        )
    )
    scored = candidates.groupBy(*_INTERACTION_KEY).agg(F.sum("score").alias("score"))
    top_k = top_k_per_group(scored, ["actor"], [F.desc("score"), "repo"], k)
    top_k = materialize(top_k.select("actor", "rank", "repo"), "recommendations")

    combined = top_k.select(*_INTERACTION_KEY, "rank").union(
        popular.select(*_INTERACTION_KEY, F.lit(None))
    )
    report = combined.join(
        audience_edges(events.filter(~is_training)), _INTERACTION_KEY, "left_semi"
    ).agg(
        F.count("rank").alias("hits"),
        F.count_if(F.isnull("rank")).alias("baseline_hits"),
    )
    return ModelResult(top_k, report)


def build_interactions(events: DataFrame) -> DataFrame:
    """Count the distinct active `days` for each human `actor` and `repo`."""
    user_events = events.filter(is_person(F.col("actor")) & F.col("repo").isNotNull())
    active_days = F.count_distinct("day").alias("days")
    return (
        user_events.select(*_INTERACTION_KEY, event_day())
        .groupBy(*_INTERACTION_KEY)
        .agg(active_days)
    )


def _to_fixed_point(share: Column) -> Column:
    """Convert a share to a fixed-point integer so sums do not depend on the order of addition."""
    return (share * 1e10).cast("long").alias("score")


def generate_cohort_candidates(interactions: DataFrame, k: int) -> DataFrame:
    """Generate candidates (`actor`, `repo`, `score`) from each owner cohort in a user's history."""
    owner = F.substring_index("repo", "/", 1).alias("circle")
    affinities = interactions.groupBy("actor", owner).agg(
        F.sum("days").alias("weight"), (F.count("*") + k * F.sum("days")).alias("depth")
    )
    sort_key = F.struct("weight", F.xxhash64("actor", "circle"))
    user_cohorts = affinities.groupBy("actor").agg(
        F.max_by("circle", sort_key).alias("circle")
    )
    rankings = _rank_cohort_repos(join_lookup(interactions, user_cohorts, ["actor"]))
    return _expand_candidates(affinities, rankings).select(*_INTERACTION_KEY, "score")


def _generate_popular_candidates(interactions: DataFrame, k: int) -> DataFrame:
    """For a user with n repositories, return the n + `k` most popular, so that `k` are unseen."""
    global_cohort = interactions.withColumn("circle", F.lit(""))
    affinities = global_cohort.groupBy("actor", "circle").agg(
        (F.count("*") + k).alias("depth")
    )
    return _expand_candidates(
        affinities.withColumn("weight", F.lit(1)), _rank_cohort_repos(global_cohort)
    )


def _expand_candidates(affinities: DataFrame, rankings: DataFrame) -> DataFrame:
    """Expand each user-cohort pair into one row per repository in the cohort's top `depth`."""
    chunk_ids = F.explode(
        F.sequence(F.lit(0), F.floor((F.col("depth") - 1) / _RANKING_CHUNK_SIZE))
    )
    user_chunks = repartition_for_fan_out(
        affinities.withColumn("piece", chunk_ids), ["actor", "circle", "piece"]
    )
    # A left join keeps the user side partitioned rather than broadcast, however small it is.
    joined = join_lookup(user_chunks, rankings, ["circle", "piece"], "left")
    candidates = joined.select(*affinities.columns, F.inline_outer("repos")).filter(
        "place < depth"
    )
    return candidates.select(
        *_INTERACTION_KEY, "place", _to_fixed_point(F.col("weight") * F.col("share"))
    )


def _rank_cohort_repos(interactions: DataFrame) -> DataFrame:
    """Rank each cohort's repositories by interactions, in chunks, avoiding a single-task sort."""
    sort_cols = ["rarity", "repo"]
    counts = interactions.groupBy("circle", "repo").agg((-F.count("*")).alias("rarity"))
    partitioned = counts.repartitionByRange("circle", *sort_cols).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "visits")
    ranked = with_exclusive_prefix_sum(
        partitioned, "place", F.lit(1), ["circle"], sort_cols, F.col("range")
    )
    totals = partitioned.groupBy("circle").agg(
        (_SMOOTHING - F.sum("rarity")).alias("total")
    )
    entry = F.struct(
        "repo", "place", (-F.col("rarity") / F.col("total")).alias("share")
    )
    return (
        join_lookup(ranked, totals, ["circle"])
        .groupBy("circle", F.floor(F.col("place") / _RANKING_CHUNK_SIZE).alias("piece"))
        .agg(F.collect_list(entry).alias("repos"))
    )
