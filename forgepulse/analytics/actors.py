"""Account analytics: profiles, active account counts, sessions and cohort retention.

Rows are pre-aggregated to one per account and day, week or half hour before any window function
runs. Window partition size is therefore bounded by the time range, even for a heavily skewed
account with a third of all events.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.times import event_day, time_slot, week_start
from forgepulse.operators.charts import drop_null_keys
from forgepulse.operators.skew import join_lookup

SESSION_TIMEOUT = timedelta(minutes=30)

# Lookback in days for each active account metric, including the current day.
ACTIVE_WINDOW_DAYS = {"daily": 1, "weekly": 7, "monthly": 28}


def actor_profiles(events: DataFrame) -> DataFrame:
    """Summarize each account's events, repositories, active days, longest streak and top repo."""
    events = drop_null_keys(events, "actor", "id", "created_at")
    event_stats = events.groupBy("actor").agg(
        F.count_distinct("id").alias("events"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    repo_stats = (
        drop_null_keys(events, "repo")
        .groupBy("actor", "repo")
        .agg(F.count_distinct("id").alias("events"))
        .groupBy("actor")
        .agg(
            F.count("*").alias("repos"),
            F.min(F.struct(-F.col("events"), "repo"))["repo"].alias("top_repo"),
        )
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    day_number = F.row_number().over(Window.partitionBy("actor").orderBy("day"))
    day_stats = (
        events.select("actor", event_day())
        .distinct()
        .withColumn("streak", F.unix_date("day") - day_number)
        .groupBy("actor", "streak")
        .count()
        .groupBy("actor")
        .agg(
            F.sum("count").alias("active_days"), F.max("count").alias("longest_streak")
        )
    )
    return (
        event_stats.join(day_stats, "actor")
        .join(repo_stats, "actor", "left")
        .select(
            "actor",
            "events",
            F.zeroifnull("repos").alias("repos"),
            "first_at",
            "last_at",
            "active_days",
            "longest_streak",
            "top_repo",
        )
    )


def rolling_active_actors(events: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU and new account counts for each day with events.

    For a given day, an account is counted only through its most recent active day, which avoids
    double counting. Active days are aggregated by the gap to the account's next active day, and
    only these aggregates are exploded over the following days.
    """
    max_days = max(ACTIVE_WINDOW_DAYS.values())
    actor_window = Window.partitionBy("actor").orderBy("day")
    counts_by_gap = (
        drop_null_keys(events, "actor", "created_at")
        .select("actor", event_day())
        .distinct()
        .select(
            "day",
            F.least(
                F.datediff(F.lead("day").over(actor_window), "day"), F.lit(max_days)
            ).alias("lasts"),
            F.lag("day").over(actor_window).isNull().alias("is_first"),
        )
        .groupBy("day", "lasts")
        .agg(F.count("*").alias("actors"), F.count_if("is_first").alias("newcomers"))
    )
    age = F.col("age")
    active_counts = [
        F.sum(F.when(age < window_days, F.col("actors"))).alias(name)
        for name, window_days in ACTIVE_WINDOW_DAYS.items()
    ]
    return (
        counts_by_gap.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1))
        )
        .groupBy(F.date_add("day", age).alias("day"))
        .agg(
            *active_counts,
            F.sum(F.when(age == 0, F.col("newcomers"))).alias("newcomers")
        )
        .filter(F.col("daily").isNotNull())
    )


def actor_sessions(
    events: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Sessionize each account's events, splitting on inactivity gaps longer than `timeout`.

    A time slot of length `timeout` cannot contain a session break. Sessions are therefore computed
    on per-slot aggregates and joined back to the events by account and slot.
    """
    slotted_events = drop_null_keys(events, "actor", "id", "created_at").withColumn(
        "slot", time_slot(F.col("created_at"), timeout)
    )
    slot_bounds = slotted_events.groupBy("actor", "slot").agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
    )
    actor_window = Window.partitionBy("actor").orderBy("slot")
    gap = F.col("first_at") - F.lag("last_at").over(actor_window)
    session_start = F.when(gap.isNull() | (gap > F.lit(timeout)), F.col("first_at"))
    sessions = (
        slot_bounds.withColumn("opening", session_start)
        .withColumn("started_at", F.max("opening").over(actor_window))
        .withColumn(
            "ended_at", F.max("last_at").over(Window.partitionBy("actor", "started_at"))
        )
    )
    return (
        join_lookup(slotted_events, sessions, ["actor", "slot"])
        .groupBy("actor", "started_at", "ended_at")
        .agg(
            F.count_distinct("id").alias("events"),
            F.count_distinct("repo").alias("repos"),
        )
    )


def actor_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of accounts grouped by their first active week."""
    cohort_week = F.min("week").over(Window.partitionBy("actor"))
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    # The whole cohort is active in its first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active").over(Window.partitionBy("cohort_week"))
    return (
        drop_null_keys(events, "actor", "created_at")
        .select("actor", week_start(F.col("created_at")).alias("week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active") / F.col("cohort_size"))
    )
