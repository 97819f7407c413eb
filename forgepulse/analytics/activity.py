"""Activity reports: rollups, rankings, time series and spike detection.

Reports that accompany the dashboard count stored rows, for consistency with it. Reports that detect
changes in activity count distinct ids, so re-fetched events are not mistaken for new activity.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.times import (
    EPOCH,
    HOUR,
    HOURS_PER_WEEK,
    MINUTE,
    in_period,
    slot_start,
    time_literal,
    time_slot,
    resolve_utc_time,
)
from forgepulse.operators.charts import (
    LOOKBACK,
    TOP_K,
    drop_null_keys,
    count_desc_order,
)
from forgepulse.operators.skew import top_k_per_group


def activity_rollup(events: DataFrame) -> DataFrame:
    """Roll up row count, distinct accounts and latest event time by org, repository and type.

    `level` distinguishes subtotals and the grand total from groups whose key is null in the data.
    """
    level = (
        F.when(F.grouping("type") == 0, "type")
        .when(F.grouping("repo") == 0, "repo")
        .when(F.grouping("org") == 0, "org")
        .otherwise("all")
    )
    aggregated = events.rollup("org", "repo", "type").agg(
        level.alias("level"),
        F.count("*").alias("count"),
        F.count_distinct("actor").alias("actors"),
        F.max("created_at").alias("latest_created_at"),
    )
    return aggregated.select(
        "level", "org", "repo", "type", "count", "actors", "latest_created_at"
    )


def top_repos_per_org(events: DataFrame, k: int = 3) -> DataFrame:
    """Return each org's top `k` repositories by row count, with their share of the org total."""
    counts = drop_null_keys(events, "org", "repo").groupBy("org", "repo").count()
    totals = counts.groupBy("org").agg(F.sum("count").alias("total"))
    return (
        top_k_per_group(counts, ["org"], count_desc_order("repo"), k)
        .join(totals, "org")
        .select(
            "org",
            "rank",
            "repo",
            "count",
            (F.col("count") / F.col("total")).alias("share"),
        )
    )


def trending_repos(
    events: DataFrame,
    as_of: datetime | None = None,
    period: timedelta = LOOKBACK,
    k: int = TOP_K,
) -> DataFrame:
    """Return the `k` repositories with the largest period-over-period increase in events."""
    end = resolve_utc_time(as_of)
    is_recent = F.col("created_at") >= time_literal(end - period)
    sort_order = [F.desc("gain"), "repo"]
    return (
        drop_null_keys(events, "repo", "id")
        .filter(in_period(F.col("created_at"), end - 2 * period, end))
        .select("repo", "id", is_recent.alias("is_recent"))
        .distinct()
        .groupBy("repo")
        .agg(
            F.count_if("is_recent").alias("recent"),
            F.count_if(~F.col("is_recent")).alias("earlier"),
        )
        .withColumn("gain", F.col("recent") - F.col("earlier"))
        .filter(F.col("gain") > 0)
        .orderBy(*sort_order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*sort_order)).alias("rank"), "*")
    )


def minute_series_filled(
    events: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    k: int = TOP_K,
) -> DataFrame:
    """Return zero-filled per-minute counts for the top `k` repositories in the lookback period.

    The period ends at `as_of`, truncated to the minute. Each series includes a one-hour moving
    average and a running total.
    """
    end = resolve_utc_time(as_of).replace(second=0, microsecond=0)
    start = end - lookback
    counts = (
        drop_null_keys(events, "repo")
        .filter(in_period(F.col("created_at"), start, end))
        .groupBy("repo", time_slot(F.col("created_at"), MINUTE).alias("slot"))
        .count()
        # The join below implies this filter; making it explicit lets all branches reuse one scan.
        .filter(F.col("slot").isNotNull())
    )
    totals = counts.groupBy("repo").agg(F.sum("count").alias("count"))
    slots = F.sequence(
        F.lit((start - EPOCH) // MINUTE), F.lit((end - EPOCH) // MINUTE - 1)
    )
    top_repos = totals.orderBy(*count_desc_order("repo")).limit(k).select("repo")
    grid = top_repos.select("repo", F.explode(slots).alias("slot"))

    repo_window = Window.partitionBy("repo").orderBy("slot")
    count = F.zeroifnull("count")
    return grid.join(
        counts.join(F.broadcast(top_repos), "repo"), ["repo", "slot"], "left"
    ).select(
        "repo",
        slot_start(F.col("slot"), MINUTE).alias("minute"),
        count.alias("count"),
        F.avg(count).over(repo_window.rowsBetween(-59, 0)).alias("moving_average"),
        F.sum(count).over(repo_window).alias("running_total"),
    )


def activity_by_weekday_hour(events: DataFrame) -> DataFrame:
    """Return each org's row count and share by UTC weekday (1 is Monday) and hour."""
    weekday = F.weekday(F.col("created_at").cast("date")) + 1
    counts = (
        drop_null_keys(events, "org", "created_at")
        .groupBy("org", weekday.alias("weekday"), F.hour("created_at").alias("hour"))
        .count()
    )
    org_total = F.sum("count").over(Window.partitionBy("org"))
    return counts.withColumn("share", F.col("count") / org_total)


def activity_spikes(
    events: DataFrame, min_events: int = 10, factor: int = 10
) -> DataFrame:
    """Find hours in which a repository reached `factor` times its hourly mean for the prior week.

    A repository's first week is skipped because it has no baseline. Events are pre-aggregated, so
    the window processes one row per hour regardless of the repository's event volume.
    """
    hourly_counts = (
        drop_null_keys(events, "repo", "id", "created_at")
        .groupBy("repo", time_slot(F.col("created_at"), HOUR).alias("slot"))
        .agg(F.count_distinct("id").alias("events"))
    )
    repo_window = Window.partitionBy("repo").orderBy("slot")

    def cumulative_events(hours_ago: int) -> Column:
        frame = repo_window.rangeBetween(Window.unboundedPreceding, -hours_ago)
        return F.zeroifnull(F.sum("events").over(frame))

    # Cumulative sums cost one addition per row; a sliding frame would re-sum a week for every row.
    prior_week_total = cumulative_events(1) - cumulative_events(HOURS_PER_WEEK + 1)
    count = F.col("events")
    return (
        hourly_counts.withColumns(
            {"week": prior_week_total, "first": F.min("slot").over(repo_window)}
        )
        .filter(F.col("slot") - F.col("first") >= HOURS_PER_WEEK)
        .filter(
            (count >= min_events) & (count * HOURS_PER_WEEK >= factor * F.col("week"))
        )
        .select(
            "repo",
            slot_start(F.col("slot"), HOUR).alias("hour"),
            "events",
            (F.col("week") / HOURS_PER_WEEK).alias("baseline"),
        )
    )
