"""Detect accounts that star repositories in coordination, which distorts the rankings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.times import time_slot
from forgepulse.operators.charts import drop_null_keys
from forgepulse.operators.pairs import match_within_groups
from forgepulse.operators.skew import join_lookup, top_k_per_group
from forgepulse.sources.scratch import materialize

STAR_WINDOW = timedelta(minutes=15)

_ACTOR_PAIR_COLUMNS = ["actor", "other"]


def coordinated_stars(
    events: DataFrame, window: timedelta = STAR_WINDOW, min_repos: int = 3
) -> DataFrame:
    """Find account pairs whose first stars co-occur within `window` on at least `min_repos` repos.

    Each account uses the candidate generation strategy that yields fewer rows. The result is exact:

    - Single-repo matching, against all accounts. A qualifying pair must also co-occur outside the
      account's `min_repos - 1` stars with the most neighbours, so those are checked only for
      candidate pairs.
    - Two-repo matching, against accounts that use the same strategy. Hot time slots then add no
      cost, unless the same accounts share two of them.
    """
    stars = _first_stars_with_neighbours(events, window)
    hot_stars = top_k_per_group(
        stars, ["actor"], [F.desc("crowd"), "repo"], min_repos - 1
    )
    stars = stars.join(
        hot_stars.select("actor", "repo", "rank"), ["actor", "repo"], "left"
    )
    stars = stars.withColumn("quiet", F.isnull("rank")).drop("rank")

    star_count = F.count("*")
    use_repo_pairs = F.sum(F.when(F.col("quiet"), F.col("crowd"))) > 2 * star_count * (
        star_count - 1
    )
    accounts = stars.groupBy("actor").agg(
        star_count.alias("stars"),
        (use_repo_pairs & F.lit(min_repos > 1)).alias("by_twos"),
    )
    stars = join_lookup(stars, accounts.filter(F.col("stars") >= min_repos), ["actor"])
    stars = materialize(
        stars.withColumn("seeks", F.expr("quiet AND NOT by_twos")), "star-plans"
    )

    single_repo_pairs = (
        _single_repo_candidates(stars, window).groupBy(*_ACTOR_PAIR_COLUMNS).count()
    )
    two_repo_pairs = _two_repo_candidates(stars.filter("by_twos"), window, min_repos)
    candidates = materialize(
        single_repo_pairs.union(two_repo_pairs.withColumn("count", F.lit(0))),
        "star-pairs",
    )

    actor_stars = stars.filter("NOT seeks").select("actor", "repo", "at")
    other_stars = stars.select("actor", "repo", "at").toDF("other", "repo", "other_at")
    extra_matches = join_lookup(
        join_lookup(candidates, actor_stars, ["actor"]), other_stars, ["other", "repo"]
    )
    extra_matches = extra_matches.filter(
        F.abs(F.col("at") - F.col("other_at")) <= F.lit(window)
    )
    return (
        candidates.union(extra_matches.select(*_ACTOR_PAIR_COLUMNS, F.lit(1)))
        .groupBy(
            F.least(*_ACTOR_PAIR_COLUMNS).alias("actor_a"),
            F.greatest(*_ACTOR_PAIR_COLUMNS).alias("actor_b"),
        )
        .agg(F.sum("count").alias("repos"))
        .filter(F.col("repos") >= min_repos)
    )


def _first_stars_with_neighbours(events: DataFrame, window: timedelta) -> DataFrame:
    """Return the first star per repo and actor, with its time `slot` and neighbour count.

    `crowd` counts the repo's other stars in the same or an adjacent slot. Stars without
    neighbours are dropped.
    """
    stars = materialize(
        drop_null_keys(events, "repo", "actor", "created_at")
        .filter(F.col("type") == "WatchEvent")
        .groupBy("repo", "actor")
        .agg(F.min("created_at").alias("at"))
        .withColumn("slot", time_slot(F.col("at"), window)),
        "stars",
    )
    neighbour_slots = F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
    slot_counts = (
        stars.groupBy("repo", "slot").count().withColumn("slot", neighbour_slots)
    )
    neighbour_counts = slot_counts.groupBy("repo", "slot").agg(
        (F.sum("count") - 1).alias("crowd")
    )
    return join_lookup(stars, neighbour_counts.filter("crowd > 0"), ["repo", "slot"])


def _explode_join_slots(stars: DataFrame) -> DataFrame:
    """Explode each star into its own slot and the next, since a pair joins on the later slot."""
    return stars.withColumn("meeting", F.explode(F.array("slot", F.col("slot") + 1)))


def _co_occurrence_condition(
    a: Column, b: Column, join_slot: Column, window: timedelta
) -> Column:
    is_later_slot = F.greatest(a["slot"], b["slot"]) == join_slot
    return is_later_slot & (F.abs(a["at"] - b["at"]) <= F.lit(window))


def _single_repo_candidates(stars: DataFrame, window: timedelta) -> DataFrame:
    """Return one row per probe-side star (flagged by `seeks`) and co-occurring account."""
    exploded = _explode_join_slots(
        stars.select("repo", "actor", "at", "slot", "seeks", "by_twos")
    )
    dedup_condition = (F.col("a.actor") < F.col("b.actor")) | F.col("b.by_twos")
    condition = dedup_condition & _co_occurrence_condition(
        F.col("a"), F.col("b"), F.col("meeting"), window
    )
    pairs = match_within_groups(
        exploded, ["repo", "meeting"], condition, seekers=F.col("seeks")
    )
    return pairs.select("a.actor", "b.actor").toDF(*_ACTOR_PAIR_COLUMNS)


def _two_repo_candidates(
    stars: DataFrame, window: timedelta, min_repos: int
) -> DataFrame:
    """Return the distinct account pairs that co-occur on two repositories.

    Uses prefix filtering: with repositories ordered by star count, a qualifying pair's first two
    matches are never among either account's last `min_repos - 2`, so those are pruned.
    """
    totals = stars.groupBy("repo").agg(F.count("*").alias("total"))
    popularity_order = [F.desc("total"), "repo"]
    suffix_stars = top_k_per_group(
        join_lookup(stars, totals, ["repo"]), ["actor"], popularity_order, min_repos - 2
    )
    prefix_stars = stars.join(suffix_stars, ["actor", "repo"], "left_anti").select(
        "actor", "repo", "at", "slot"
    )
    star_pairs = match_within_groups(
        _explode_join_slots(prefix_stars), ["actor"], F.col("a.repo") < F.col("b.repo")
    )
    join_keys = F.struct("a.repo", "a.meeting"), F.struct("b.repo", "b.meeting")
    star_pairs = star_pairs.select("actor", "a", "b", F.array(*join_keys)).toDF(
        "actor", "one", "two", "places"
    )

    condition = F.col("a.actor") < F.col("b.actor")
    for a, b in ((F.col("a.one"), F.col("b.one")), (F.col("a.two"), F.col("b.two"))):
        condition &= _co_occurrence_condition(a, b, a["meeting"], window)
    pairs = match_within_groups(
        materialize(star_pairs, "star-twos"), ["places"], condition
    )
    return pairs.select("a.actor", "b.actor").toDF(*_ACTOR_PAIR_COLUMNS).distinct()
