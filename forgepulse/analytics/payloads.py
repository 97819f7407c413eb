"""Tables derived from event payload fields that are dropped during flattening."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.names import is_person, resolve_repo
from forgepulse.functions.ordering import asc_nulls_last_fields
from forgepulse.functions.times import seconds_between
from forgepulse.functions.variants import string_value, typed_value
from forgepulse.operators.charts import drop_null_keys
from forgepulse.operators.normalize import filter_valid, validate_page_events
from forgepulse.operators.pages import assemble_fetches, page_element, unnest_content
from forgepulse.operators.skew import join_lookup
from forgepulse.schemas import POSITION_KEY
from forgepulse.sources.scratch import materialize

# JSON path of the issue or pull request number for each event type.
_NUMBER_PATHS = {
    "IssuesEvent": ".payload.issue.number",
    "PullRequestEvent": ".payload.number",
    "IssueCommentEvent": ".payload.comment.thread",
    "PullRequestReviewCommentEvent": ".payload.comment.thread",
    "PullRequestReviewEvent": ".payload.number",
}
_ITEM_TYPES = ["IssuesEvent", "PullRequestEvent"]
_ITEM_KEY_COLUMNS = ["repo", "type", "number"]


def extract_commits(pages: DataFrame) -> DataFrame:
    """Return one row per commit for each push event in the raw `pages`.

    Pushes are deduplicated by event ID, taking all fields from the earliest fetched record.
    """

    def extra_columns(event_type: Column, position: Column) -> list[Column]:
        raw_commits = F.when(
            event_type == "PushEvent", page_element(position, ".payload.commits")
        )
        commits = F.transform(
            F.try_variant_get(
                raw_commits, "$", "array<struct<message: variant, distinct: variant>>"
            ),
            lambda commit, index: F.struct(
                index.alias("commit_pos"),
                string_value(commit["message"]).alias("message"),
                typed_value(commit["distinct"], "boolean").alias("is_distinct"),
            ),
        )
        return [F.col("fetched_at"), commits.alias("commits")]

    pushes = drop_null_keys(_extract_valid_events(pages, extra_columns), "id").filter(
        "type = 'PushEvent'"
    )
    push_columns = ["repo", "actor", "ref", "created_at"]
    earliest_record = F.min_by(
        F.struct(*push_columns, "commits"), F.struct("fetched_at", *POSITION_KEY)
    )
    return (
        pushes.groupBy(F.col("id").alias("push_id"))
        .agg(earliest_record.alias("push"))
        .select("push_id", "push.*", F.inline("push.commits"))
        .select("push_id", "commit_pos", *push_columns, "message", "is_distinct")
    )


def time_to_close(pages: DataFrame) -> DataFrame:
    """Compute time to first response and first close for each issue and pull request opened in
    the raw `pages`. Only responses from a human other than the author count."""

    def extra_columns(event_type: Column, position: Column) -> list[Column]:
        paths = _NUMBER_PATHS.items()
        candidates = (
            F.when(event_type == name, page_element(position, path))
            for name, path in paths
        )
        return [typed_value(F.coalesce(*candidates), "bigint").alias("number")]

    events = drop_null_keys(
        _extract_valid_events(pages, extra_columns), "created_at", "number"
    )
    events = materialize(
        events.select(*_ITEM_KEY_COLUMNS, "action", "actor", "created_at"),
        "thread-events",
    )
    is_item = F.col("type").isin(_ITEM_TYPES)
    event_time = F.col("created_at")
    first_open = F.min(F.struct(event_time, *asc_nulls_last_fields("actor")))
    items = events.filter(is_item & (F.col("action") == "opened")).groupBy(
        *_ITEM_KEY_COLUMNS
    )
    items = items.agg(
        first_open["actor"].alias("author"), first_open["created_at"].alias("opened_at")
    )

    # Responses reference only a number, so match them against both issues and pull requests.
    item_types = F.when(is_item, F.array("type")).otherwise(F.lit(_ITEM_TYPES))
    events = events.withColumn("is_answer", ~is_item).withColumn(
        "type", F.explode(item_types)
    )
    is_other_person = is_person(F.col("actor")) & ~F.col("actor").eqNullSafe(
        F.col("author")
    )
    end_times = {
        "seconds_to_answer": F.col("answered_at"),
        "seconds_to_close": F.col("closed_at"),
    }
    durations = {
        name: seconds_between(F.col("opened_at"), end)
        for name, end in end_times.items()
    }
    return (
        join_lookup(events, items, _ITEM_KEY_COLUMNS)
        .filter(event_time >= F.col("opened_at"))
        .groupBy(*items.columns)
        .agg(
            F.min(F.when(F.col("is_answer") & is_other_person, event_time)).alias(
                "answered_at"
            ),
            F.min(
                F.when(F.expr("NOT is_answer AND action = 'closed'"), event_time)
            ).alias("closed_at"),
        )
        .withColumns(
            {name: duration.cast("long") for name, duration in durations.items()}
        )
    )


def _extract_valid_events(
    pages: DataFrame, extra_columns: Callable[[Column, Column], list[Column]]
) -> DataFrame:
    """Extract valid events from accepted pages, shuffling only event fields and `extra_columns`."""
    events = filter_valid(
        unnest_content(
            assemble_fetches(pages, content=validate_page_events(extra_columns))
        )
    )
    return events.withColumn("repo", resolve_repo(F.col("repo"), F.col("source_repo")))
