"""Validate feed events and flatten them to the ten columns of the event table.

Events arrive as page elements, one JSON string per row, typed nested records or flat rows with
string timestamps. Each validation function keeps every event and adds a `reject_reason`, null
for valid events, so a job can store and quarantine in a single pass.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.names import repo_owner, resolve_repo
from forgepulse.functions.times import (
    convert_timestamps_to_utc,
    parse_event_time,
    time_literal,
    resolve_utc_time,
)
from forgepulse.functions.variants import document_value, string_value, with_parsed_json
from forgepulse.operators.pages import page_element
from forgepulse.schemas import EVENT_COLUMNS, FETCH_KEY, POSITION_KEY

BAD_TIMESTAMP_REASON = "bad_created_at"

# Read schema for JSON events. Scalars are cast to strings; only the repo name must already be one.
_RAW_EVENT_DDL = """struct<
    id: string, type: string, created_at: string,
    repo: struct<name: variant>,
    actor: struct<login: string>,
    payload: struct<action: string, ref: string, ref_type: string>>"""


def _event_columns(record: Column, repo: Column, created_at: Column) -> list[Column]:
    """Return the event table columns that come directly from the source event."""
    return [
        record["id"].alias("id"),
        record["type"].alias("type"),
        repo.alias("repo"),
        record["actor"]["login"].alias("actor"),
        created_at.alias("created_at"),
        *[
            record["payload"][name].alias(name)
            for name in ("action", "ref", "ref_type")
        ],
    ]


def _convert_record(record: Column) -> Column:
    """Wrap a record with its repo name and timestamp, parsed once for validation and output."""
    return F.struct(
        record.alias("record"),
        string_value(record["repo"]["name"]).alias("name"),
        parse_event_time(record["created_at"]).alias("time"),
    )


def _reject_reason(event: Column, get_json_value: Callable[[str], Column]) -> Column:
    """Return a converted event's reject reason, or null. Reads the JSON only for null structs."""
    record = event["record"]

    def is_non_object(key: str) -> Column:
        return record[key].isNull() & get_json_value(f".{key}").isNotNull()

    return (
        F.when(record.isNull(), "not_object")
        .when(is_non_object("repo"), "bad_repo")
        .when(
            record["repo"]["name"].isNotNull() & event["name"].isNull(), "bad_repo_name"
        )
        .when(is_non_object("actor"), "bad_actor")
        .when(is_non_object("payload"), "bad_payload")
        .when(
            record["created_at"].isNotNull() & event["time"].isNull(),
            BAD_TIMESTAMP_REASON,
        )
    )


def validate_page_events(
    extra_fields: Callable[[Column, Column], list[Column]] | None = None,
) -> Column:
    """Build page content: each element's fields, `reject_reason` and, if rejected, `event_json`.

    Most of the payload is pruned here, before any shuffle. `extra_fields` takes an event's type
    and its position on the page and returns additional fields to keep.
    """

    def validate_event(event: Column, position: Column) -> Column:
        reason = _reject_reason(event, partial(page_element, position))
        return F.struct(
            *_event_columns(event["record"], event["name"], event["time"]),
            reason.alias("reject_reason"),
            F.when(reason.isNotNull(), F.to_json(page_element(position))).alias(
                "event_json"
            ),
            *(extra_fields(event["record"]["type"], position) if extra_fields else []),
        )

    return F.transform(
        F.transform(
            document_value(as_type=f"array<{_RAW_EVENT_DDL}>"), _convert_record
        ),
        validate_event,
    )


def parse_and_validate_raw_events(raw_events: DataFrame) -> DataFrame:
    """Parse the `event_json` string and add the event's fields and `reject_reason`."""
    event = F.col("event")
    validated = F.struct(
        *_event_columns(event["record"], event["name"], event["time"]),
        _reject_reason(event, document_value).alias("reject_reason"),
    )
    return (
        with_parsed_json(raw_events, F.col("event_json"))
        .withColumn("event", document_value(as_type=_RAW_EVENT_DDL))
        .withColumn("event", _convert_record(event))
        # Unpacking through a generator blocks filter pushdown, which would parse the JSON twice.
        .select(*raw_events.columns, F.inline(F.array(validated)))
    )


def validate_timestamps(df: DataFrame) -> DataFrame:
    """Parse `created_at`, keep the original as `created_at_text`, and add `reject_reason`."""
    text = F.col("created_at_text")
    return (
        df.withColumn("created_at_text", F.col("created_at"))
        .withColumn("created_at", parse_event_time(text))
        .withColumn(
            "reject_reason",
            F.when(text.isNotNull() & F.isnull("created_at"), BAD_TIMESTAMP_REASON),
        )
    )


def validate_nested_events(nested_events: DataFrame) -> DataFrame:
    """Flatten typed nested events, add `reject_reason`, and keep the input row as `received`."""
    validated = validate_timestamps(
        nested_events.withColumn("received", F.struct(*nested_events.columns))
    )
    fields = _event_columns(F.col("received"), F.col("repo.name"), F.col("created_at"))
    return validated.select(
        *FETCH_KEY, "source_repo", *fields, "reject_reason", "received"
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(F.col("reject_reason").isNull())


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated.filter(F.col("reject_reason").isNotNull())


def stamp_ingest_time(df: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Set `inserted_at` to `clock`, resolved once so that retried tasks write the same rows."""
    return df.withColumn("inserted_at", time_literal(resolve_utc_time(clock)))


def flatten_events(
    validated: DataFrame, passthrough_cols: list[str], clock: datetime | None = None
) -> DataFrame:
    """Return `passthrough_cols` and the ten event columns for each valid row of `validated`."""
    repo = resolve_repo(F.col("repo"), F.col("source_repo"))
    flat_events = filter_valid(validated).withColumns(
        {"repo": repo, "org": repo_owner(repo)}
    )
    return stamp_ingest_time(flat_events, clock).select(
        *passthrough_cols, *EVENT_COLUMNS
    )


def validate_events(raw_events: DataFrame) -> DataFrame:
    """Add `reject_reason` to raw JSON events. It is null for valid events.

    The reason is the first match among `not_object`, `bad_repo`, `bad_repo_name`, `bad_actor`,
    `bad_payload` and `bad_created_at`. Missing keys are allowed, but a JSON null in place of an
    object or the repository name is rejected.
    """
    return parse_and_validate_raw_events(raw_events).select(
        *raw_events.columns, "reject_reason"
    )


def normalize_events(raw_events: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Return the position key and the ten event columns for each valid raw JSON event."""
    return flatten_events(
        parse_and_validate_raw_events(raw_events), POSITION_KEY, clock
    )


def conform_events(flat_events: DataFrame) -> DataFrame:
    """Coerce flat rows to the event table's types, and add `reject_reason` where that fails."""
    string_casts = {
        name: F.col(name).cast("string")
        for name in EVENT_COLUMNS
        if name != "inserted_at"
    }
    return validate_timestamps(
        convert_timestamps_to_utc(flat_events).withColumns(string_casts)
    )
