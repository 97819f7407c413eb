"""Account classifiers for bot detection and retention prediction."""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.analytics.refs import BRANCH_PREFIX
from forgepulse.functions.names import is_marked_bot, is_person
from forgepulse.functions.times import DAY, HOUR, SECOND, epoch_seconds, time_literal
from forgepulse.models.fitting import ModelResult, cross_fit

RETURN_HORIZON = timedelta(days=14)

_COMMON_TYPES = [
    "PushEvent",
    "PullRequestEvent",
    "PullRequestReviewEvent",
    "IssuesEvent",
    "IssueCommentEvent",
    "CreateEvent",
    "DeleteEvent",
    "ReleaseEvent",
    "WatchEvent",
    "ForkEvent",
]

# Branch prefixes, such as `fix/`, are hashed into this many features, so no vocabulary is needed.
_REF_FAMILIES = 16

_RECENT_DAYS = [3, 7, 14, 28]


def _fraction_where(condition: Column) -> Column:
    return F.count_if(condition) / F.count("*")


def _periodicity_score(seconds: Column, period: timedelta) -> Column:
    """Score periodicity: near 1 if many events share a phase of `period`, near 0 if spread out."""
    angle = F.pmod(seconds, F.lit(period // SECOND)) * (
        2 * math.pi / (period // SECOND)
    )
    # Smooth the denominator by 2 so that a few events clustered by chance do not look periodic.
    return F.hypot(F.sum(F.sin(angle)), F.sum(F.cos(angle))) / (F.count(seconds) + 2)


def detect_bots(events: DataFrame) -> ModelResult:
    """Score how closely each account's behaviour resembles that of accounts `marked` as bots.

    Features cover event volume, distinct repositories, event type shares, branch prefixes and timing.
    The login is used only for the label; even fold assignment is based on event timestamps.
    """
    branch = F.replace("ref", F.lit(BRANCH_PREFIX))
    prefix_hash = F.when(
        branch.contains("/"), F.xxhash64(F.substring_index(branch, "/", 1))
    )
    actor_events = events.filter(F.col("actor").isNotNull()).withColumns(
        {
            "seconds": epoch_seconds(F.col("created_at")),
            "day": F.col("created_at").cast("date"),
            "family": F.pmod(prefix_hash, F.lit(_REF_FAMILIES)),
        }
    )
    features = {
        "volume": F.log1p(F.count("*")),
        "reach": F.log1p(F.approx_count_distinct("repo", 0.15)),
        "days": F.log1p(F.approx_count_distinct("day", 0.15)),
        "weekends": _fraction_where(F.weekday("day") >= 5),
        "daily_rhythm": _periodicity_score(F.col("seconds"), DAY),
        "hourly_rhythm": _periodicity_score(F.col("seconds"), HOUR),
        "tags": _fraction_where(F.col("ref_type") == "tag"),
        **{
            event_type: _fraction_where(F.col("type") == event_type)
            for event_type in _COMMON_TYPES
        },
        **{
            f"family_{n}": _fraction_where(F.col("family") == n)
            for n in range(_REF_FAMILIES)
        },
    }
    examples = actor_events.groupBy("actor").agg(
        is_marked_bot(F.col("actor")).alias("marked"),
        F.xxhash64(F.min("seconds"), F.max("seconds")).alias("draw"),
        *[feature.alias(name) for name, feature in features.items()],
    )
    return cross_fit(examples, "marked", list(features))


def predict_actor_return(
    events: DataFrame, cutoff: datetime, horizon: timedelta = RETURN_HORIZON
) -> ModelResult:
    """Predict the probability that each human actor is active within `horizon` after `cutoff`.

    Features measure recency, frequency and tenure before the cutoff. Events at or after the cutoff
    are used only for the `returned` label.
    """
    event_time = F.col("created_at")
    before_cutoff = event_time < time_literal(cutoff)
    days_before_cutoff = F.when(
        before_cutoff, F.extract(F.lit("DAY"), time_literal(cutoff) - event_time)
    )
    daily_activity = (
        events.filter(
            is_person(F.col("actor")) & (event_time < time_literal(cutoff + horizon))
        )
        .groupBy("actor", days_before_cutoff.alias("days_ago"))
        .agg(
            F.count_if(before_cutoff).alias("events"),
            F.count_if(before_cutoff & (F.col("type") == "PushEvent")).alias("pushes"),
            F.count_if(before_cutoff & (F.col("type") == "WatchEvent")).alias("stars"),
        )
    )
    days_ago = F.col("days_ago")
    features = {
        "absence": F.log1p(F.min(days_ago)),
        "tenure": F.log1p(F.max(days_ago)),
        "active_days": F.log1p(F.count(days_ago)),
        **{f"days_of_{n}": F.log1p(F.count_if(days_ago < n)) for n in _RECENT_DAYS},
        **{name: F.log1p(F.sum(name)) for name in ("events", "pushes", "stars")},
    }
    examples = daily_activity.groupBy("actor").agg(
        F.bool_or(days_ago.isNull()).alias("returned"),
        F.xxhash64("actor").alias("draw"),
        *[feature.alias(name) for name, feature in features.items()],
    )
    return cross_fit(
        examples.filter(F.col("absence").isNotNull()), "returned", list(features)
    )
