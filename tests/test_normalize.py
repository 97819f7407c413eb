"""Validation and flattening of individual events. The malformed events are synthetic test data."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from forgepulse.functions.times import (
    HOUR,
    floor_time,
    parse_event_time,
    resolve_utc_time,
)
from forgepulse.operators.normalize import (
    conform_events,
    normalize_events,
    stamp_ingest_time,
    validate_events,
    validate_page_events,
)
from forgepulse.operators.pages import assemble_fetches, unnest_content
from forgepulse.plans.store import EventStore, append_events
from forgepulse.schemas import EVENT_COLUMNS, EVENT_SCHEMA, STRING, schema
from tests import builders
from tests.builders import CLOCK, parse_timestamp
from tests.compare import rows, values

EXPECTED_REJECT_REASONS = {
    "{}": None,
    '{"repo":{},"actor":{"login":null},"payload":{"ref":null},"created_at":null}': None,
    '{"Repo":5,"org":null,"payload":{"repo":null}}': None,
    '{"repo":5,"repo":{"name":"a/b"}}': None,
    "3": "not_object",
    "null": "not_object",
    '"{}"': "not_object",
    "[{}]": "not_object",
    '{"repo":null}': "bad_repo",
    '{"repo":{},"\\u0072epo":"a/b","actor":1}': "bad_repo",
    '{"repo":{"name":null}}': "bad_repo_name",
    '{"repo":{"name":5},"actor":1}': "bad_repo_name",
    '{"repo":{"name":["a/b"]}}': "bad_repo_name",
    '{"actor":"u1","payload":1}': "bad_actor",
    '{"payload":"{}","created_at":1}': "bad_payload",
    '{"created_at":"junk"}': "bad_created_at",
    '{"created_at":1706000000}': "bad_created_at",
    '{"created_at":{}}': "bad_created_at",
}

INVALID_JSON = [None, "", '{"id":', "{} x", "{}}", "{},{}", "{}]", "{'id':1}"]

VALID_TIMESTAMPS = {
    "2024-01-30T10:00:59Z": "2024-01-30 10:00:59",
    "2024-03-10 02:30:00": "2024-03-10 02:30:00",
    "2024-01-01T01:00:00+05:30": "2023-12-31 19:30:00",
    "2024-01-01T01:00:00.5-00:30": "2024-01-01 01:30:00.500000",
    "2024-02-29T00:00:00.1234569999Z": "2024-02-29 00:00:00.123456",
}

INVALID_TIMESTAMPS = [
    "",
    "now",
    "2024-01-30",
    "2024-01-30T10:00Z",
    "2023-02-29T00:00:00Z",
    "0000-01-01T00:00:00Z",
    "2024-01-30T24:00:00Z",
    "2024-01-30t10:00:00z",
    "2024-01-30T10:00:00+0200",
    "2024-01-30T10:00:00+02:60",
    " 2024-01-30T10:00:00Z",
    "2024-01-30T10:00:00Z\n",
]


def test_validation_reports_first_matching_reject_reason(spark):
    validated_df = validate_events(
        builders.raw_events(spark, [*EXPECTED_REJECT_REASONS, *INVALID_JSON])
    )
    expected = EXPECTED_REJECT_REASONS | dict.fromkeys(INVALID_JSON, "not_object")
    assert dict(rows(validated_df, "event_json", "reject_reason")) == expected


def test_page_validation_matches_single_event_validation(spark):
    pages = builders.make_pages_df(
        spark, [builders.make_page(text=f"[{','.join(EXPECTED_REJECT_REASONS)}]")]
    )
    validated_df = unnest_content(
        assemble_fetches(pages, content=validate_page_events())
    )
    assert rows(validated_df, "pos", "reject_reason") == list(
        enumerate(EXPECTED_REJECT_REASONS.values())
    )
    assert validated_df.filter(
        "(reject_reason IS NULL) <> (event_json IS NULL)"
    ).isEmpty()


def test_repo_falls_back_to_source_only_when_name_is_missing(spark):
    expected = {
        '{"repo":{"name":"acme/web"},"org":{"login":"other"}}': ("acme/web", "acme"),
        "{}": ("src/feed", "src"),
        '{"repo":{}}': ("src/feed", "src"),
        '{"repo":{"name":"solo"}}': ("solo", None),
        '{"repo":{"name":"a/b/c"}}': ("a/b/c", "a"),
        '{"repo":{"name":"\\/x"}}': ("/x", ""),
        '{"repo":{"name":""}}': ("", None),
    }
    actual = rows(
        normalize_events(builders.raw_events(spark, expected)), "pos", "repo", "org"
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_normalize_casts_scalars_to_strings_and_ignores_deeply_nested_keys(spark):
    event_json = """{"id": 7, "type": " Push\\u00c9vent", "actor": {"login": "u1"},
        "created_at": "2024-01-30T12:00:00+02:00",
        "payload": {"action": true, "ref": 2024, "pull_request": {"ref_type": "tag"}}}"""
    normalized_df = normalize_events(builders.raw_events(spark, [event_json]), CLOCK)
    created_at = parse_timestamp("2024-01-30 10:00")
    assert rows(normalized_df, *EVENT_COLUMNS) == [
        (
            "7",
            " PushÉvent",
            "src/feed",
            "u1",
            "src",
            created_at,
            "true",
            "2024",
            None,
            CLOCK,
        )
    ]


def test_parses_only_valid_iso_timestamps(spark):
    input_df = builders.make_df(
        spark,
        [{"text": t} for t in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]],
        schema(text=STRING),
    )
    parsed = dict(rows(input_df, "text", parse_event_time(F.col("text"))))
    assert parsed == {
        text: parse_timestamp(expected) for text, expected in VALID_TIMESTAMPS.items()
    } | dict.fromkeys(INVALID_TIMESTAMPS)


def test_floor_time_handles_pre_epoch_and_dst_gap_timestamps(spark):
    events = [
        {"created_at": parse_timestamp("1969-12-31 23:59:59.500")},
        {"created_at": parse_timestamp("2024-03-10 02:30")},
    ]
    hours = values(
        builders.events(spark, events), floor_time(F.col("created_at"), HOUR)
    )
    assert hours == [
        parse_timestamp("1969-12-31 23:00"),
        parse_timestamp("2024-03-10 02:00"),
    ]


def test_ingest_time_is_utc_and_defaults_to_now(spark):
    tz_aware_time = datetime(2024, 1, 31, 2, tzinfo=timezone(timedelta(hours=2)))
    assert values(stamp_ingest_time(spark.range(1), tz_aware_time), "inserted_at") == [
        CLOCK
    ]
    start_time = resolve_utc_time()
    assert (
        start_time
        <= stamp_ingest_time(spark.range(1)).first().inserted_at
        <= resolve_utc_time()
    )


def test_conform_events_casts_to_table_schema(spark):
    batches = builders.make_flat_batches_df(
        spark, [{"created_at": "2024-01-31 00:00:00"}]
    )
    conformed_df = conform_events(batches.withColumn("id", F.lit(7))).select(
        *EVENT_COLUMNS
    )
    assert conformed_df.schema.simpleString() == EVENT_SCHEMA.simpleString()
    assert rows(conformed_df, "id", "created_at") == [("7", CLOCK)]


def test_tz_aware_timestamps_are_stored_as_utc_regardless_of_session_timezone(
    spark, tmp_path
):
    utc_time = parse_timestamp("2024-01-30 10:00:00.000001")
    tz_aware_time = F.expr(f"TIMESTAMP '{utc_time}Z'")
    batches = builders.make_flat_batches_df(spark, [{}]).withColumns(
        {"created_at": tz_aware_time, "inserted_at": tz_aware_time}
    )
    table = EventStore(spark, str(tmp_path)).events
    append_events(batches, table)
    for df in (conform_events(batches), table.read()):
        assert rows(df, "created_at", "inserted_at") == [(utc_time, utc_time)]


def test_rejects_input_that_mimics_end_sentinel(spark):
    # Synthetic input, deliberately malformed.
    raw_df = builders.raw_events(spark, ['{},"forgepulse: end of text"'])
    assert rows(validate_events(raw_df), "reject_reason") == [("not_object",)]
