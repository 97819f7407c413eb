"""Branch and tag history reports.

Both reports first aggregate ref events by timestamp, then apply window functions in hourly
blocks, so that a busy branch or a burst of events does not skew the work onto a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.times import HOUR, seconds_between, time_slot
from forgepulse.operators.charts import drop_null_keys
from forgepulse.operators.skew import join_lookup, with_previous_value
from forgepulse.sources.scratch import materialize

BRANCH_PREFIX = "refs/heads/"


def branch_lifetimes(events: DataFrame) -> DataFrame:
    """Pair each branch creation with its deletion, if that came next, and count pushes between."""
    timeline_key = ["repo", "ref", "at"]
    lifetime_key = ["repo", "ref", "created_at"]
    actions = _branch_actions(events)
    timeline = materialize(_branch_timeline(actions), "branch-timeline")

    deletions = timeline.filter("deleted").select(
        *lifetime_key, F.col("at").alias("deleted_at")
    )
    active_timeline = timeline.filter(~F.col("deleted")).select(
        *timeline_key, "created_at"
    )
    push_counts = (
        join_lookup(
            actions.filter(F.col("type") == "PushEvent"), active_timeline, timeline_key
        )
        .groupBy(*lifetime_key)
        .agg(F.count_distinct("id").alias("pushes"))
    )
    lifetime = seconds_between(F.col("created_at"), F.col("deleted_at")).cast("long")
    return (
        timeline.filter("created")
        .join(deletions, lifetime_key, "left")
        .join(push_counts, lifetime_key, "left")
        .select(
            *lifetime_key,
            "deleted_at",
            lifetime.alias("lifetime_seconds"),
            F.zeroifnull("pushes").alias("pushes"),
        )
    )


def _branch_actions(events: DataFrame) -> DataFrame:
    """Select branch create, delete and push events, normalizing `ref` to the short branch name."""
    event_type, ref = F.col("type"), F.col("ref")
    is_create_or_delete = event_type.isin("CreateEvent", "DeleteEvent") & (
        F.col("ref_type") == "branch"
    )
    is_push = (event_type == "PushEvent") & ref.startswith(BRANCH_PREFIX)
    branch_name = F.when(
        is_push, F.substr(ref, F.lit(len(BRANCH_PREFIX) + 1))
    ).otherwise(ref)
    return (
        drop_null_keys(events, "repo", "ref", "created_at")
        .filter(is_create_or_delete | is_push)
        .select(
            "repo",
            branch_name.alias("ref"),
            F.col("created_at").alias("at"),
            "type",
            "id",
        )
    )


def _branch_timeline(actions: DataFrame) -> DataFrame:
    """Return the timestamps when a branch was known to exist, with its `created_at` as of each."""
    change_flags = actions.groupBy("repo", "ref", "at").agg(
        F.bool_or(F.col("type") == "CreateEvent").alias("created"),
        F.bool_or(F.col("type") == "DeleteEvent").alias("deleted"),
    )
    state_change = F.when(
        F.col("created") | F.col("deleted"), F.struct("at", "deleted")
    )
    lagged = with_previous_value(
        change_flags,
        "last_change",
        state_change,
        ["repo", "ref"],
        ["at"],
        time_slot(F.col("at"), HOUR),
    )
    created_at = F.when(F.col("created"), F.col("at")).when(
        ~F.col("last_change.deleted"), F.col("last_change.at")
    )
    timeline = lagged.select(*change_flags.columns, created_at.alias("created_at"))
    return drop_null_keys(timeline, "created_at")


def tag_cadence(events: DataFrame) -> DataFrame:
    """Return each repository's tag count, latest tag and exact median gap between consecutive tags.

    The median is computed from distinct gaps and their frequencies. Gaps sum to the total time
    span, so the number of distinct gaps is O(sqrt(span)) regardless of the tag count.
    """
    tags_by_time = (
        drop_null_keys(events, "repo", "ref", "created_at")
        .filter((F.col("type") == "CreateEvent") & (F.col("ref_type") == "tag"))
        .groupBy("repo", "ref")
        .agg(F.min("created_at").alias("at"))
        .groupBy("repo", "at")
        .agg(F.count("*").alias("tags"), F.max("ref").alias("ref"))
    )
    tagged_at = F.col("at")
    lagged = with_previous_value(
        tags_by_time,
        "previous_at",
        tagged_at,
        ["repo"],
        ["at"],
        time_slot(tagged_at, HOUR),
    )

    # The first tag at a timestamp gets the gap since the previous timestamp; ties get a zero gap.
    gap = seconds_between(F.col("previous_at"), tagged_at).cast("double")
    gap_frequencies = F.array(
        F.struct(gap.alias("gap"), F.lit(1).cast("long").alias("times")),
        F.struct(F.lit(0.0).alias("gap"), (F.col("tags") - 1).alias("times")),
    )
    return (
        lagged.select("repo", "ref", "at", F.inline(gap_frequencies))
        .groupBy("repo")
        .agg(
            F.sum("times").alias("tags"),
            F.max_by("ref", "at").alias("latest_tag"),
            F.max("at").alias("latest_tag_at"),
            F.percentile("gap", 0.5, F.col("times")).alias("median_gap_seconds"),
        )
    )
