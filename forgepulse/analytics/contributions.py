"""Contribution reports: backlog flow, contributor concentration and the contribution funnel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.times import week_start
from forgepulse.operators.charts import drop_null_keys
from forgepulse.operators.skew import join_lookup
from forgepulse.sources.scratch import materialize

_BACKLOG_ACTIONS = ["opened", "reopened", "closed"]


def issue_and_pull_flow(events: DataFrame) -> DataFrame:
    """Count issues and pull requests opened, reopened and closed per repository and week.

    `backlog_change` is cumulative from the first observed week, so it can be negative.
    """
    weekly_counts = (
        drop_null_keys(events, "repo", "id", "created_at")
        .filter(F.col("type").isin("IssuesEvent", "PullRequestEvent"))
        .filter(F.col("action").isin(_BACKLOG_ACTIONS))
        .select(
            "repo",
            "type",
            week_start(F.col("created_at")).alias("week"),
            "action",
            "id",
        )
        .distinct()
        .groupBy("repo", "type", "week")
        .agg(
            *[
                F.count_if(F.col("action") == action).alias(action)
                for action in _BACKLOG_ACTIONS
            ]
        )
    )
    net_change = F.col("opened") + F.col("reopened") - F.col("closed")
    cumulative_window = Window.partitionBy("repo", "type").orderBy("week")
    return weekly_counts.withColumn(
        "backlog_change", F.sum(net_change).over(cumulative_window)
    )


def contributor_concentration(events: DataFrame) -> DataFrame:
    """Return each repository's top pusher and bus factor.

    The bus factor is the smallest number of accounts responsible for over half of the pushes.
    Accounts with the same push count are grouped into one tier. A repository with n pushes has
    fewer than sqrt(2n) tiers, which keeps window partitions small.
    """
    tiers = (
        drop_null_keys(events, "repo", "actor", "id")
        .filter(F.col("type") == "PushEvent")
        .groupBy("repo", "actor")
        .agg(F.count_distinct("id").alias("each"))
        .groupBy("repo", "each")
        .agg(F.count("*").alias("actors"), F.min("actor").alias("actor"))
    )
    repo_window = Window.partitionBy("repo")
    tier_pushes = F.col("each") * F.col("actors")
    higher_tier_pushes = (
        F.sum(tier_pushes).over(repo_window.orderBy(F.desc("each"))) - tier_pushes
    )
    majority = F.shiftright(F.sum(tier_pushes).over(repo_window), 1) + 1
    actors_needed = F.least(
        "actors",
        F.greatest(F.lit(0), F.ceil((majority - higher_tier_pushes) / F.col("each"))),
    )
    return (
        tiers.withColumn("needed", actors_needed)
        .groupBy("repo")
        .agg(
            F.sum("actors").alias("pushers"),
            F.sum(tier_pushes).alias("pushes"),
            F.max_by("actor", "each").alias("top_actor"),
            (F.max("each") / F.sum(tier_pushes)).alias("top_share"),
            F.sum("needed").alias("bus_factor"),
        )
    )


def contribution_funnel(events: DataFrame) -> DataFrame:
    """Count the accounts per repository that starred, then forked, then opened a pull request."""
    key_cols = ["repo", "actor"]
    event_type = F.col("type")
    event_time = F.col("created_at")
    is_star = event_type == "WatchEvent"
    is_pr_opened = (event_type == "PullRequestEvent") & (F.col("action") == "opened")
    valid_events = drop_null_keys(events, *key_cols, "created_at")

    stars = (
        valid_events.filter(is_star | is_pr_opened)
        .groupBy(*key_cols)
        .agg(
            F.min(F.when(is_star, event_time)).alias("starred_at"),
            F.max(F.when(is_pr_opened, event_time)).alias("last_pull_at"),
        )
        .filter(F.col("starred_at").isNotNull())
    )
    stars = materialize(stars, "stars")
    conversion_counts = (
        join_lookup(valid_events.filter(event_type == "ForkEvent"), stars, key_cols)
        .filter(event_time >= F.col("starred_at"))
        .groupBy(*key_cols)
        .agg(F.bool_or(event_time <= F.col("last_pull_at")).alias("pulled"))
        .groupBy("repo")
        .agg(F.count("*").alias("forked"), F.count_if("pulled").alias("contributed"))
    )
    star_counts = stars.groupBy("repo").agg(F.count("*").alias("starred"))
    return star_counts.join(conversion_counts, "repo", "left").fillna(0)
