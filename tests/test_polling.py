"""Ingest outages and poll intervals on hand-computed cases."""

from datetime import timedelta

from forgepulse.analytics.polling import ingest_outages, poll_intervals
from tests import builders
from tests.builders import CLOCK, parse_timestamp
from tests.compare import rows


def test_sub_hour_burst_determines_poll_interval(spark):
    start = parse_timestamp("2024-01-20 10:59:30")
    burst_events = [
        {
            "repo": "a/burst",
            "id": str(n),
            "created_at": start + n * timedelta(milliseconds=100),
        }
        for n in range(900)
    ]
    single_fetch_events = [event | {"repo": "a/full"} for event in burst_events[:500]]
    source_repos = spark.createDataFrame(
        [("a/burst",), ("a/full",), ("a/silent",)], ["source_repo"]
    )
    intervals = poll_intervals(
        source_repos,
        builders.events(spark, burst_events * 2 + single_fetch_events),
        CLOCK,
    )
    assert rows(intervals) == [
        ("a/burst", 900, 50),
        ("a/full", 500, 86400),
        ("a/silent", 0, 86400),
    ]


def test_ongoing_outage_has_null_end_time(spark):
    ingest_times = [
        parse_timestamp(f"2024-01-30 {hour}:00") for hour in ("01", "04", "09")
    ] + [parse_timestamp("2024-02-09"), None]
    events = builders.events(
        spark, [{"inserted_at": inserted_at} for inserted_at in ingest_times]
    )
    resolved_outage = (ingest_times[1], ingest_times[2], 5 * 3600)
    assert rows(ingest_outages(events, CLOCK)) == [
        resolved_outage,
        (ingest_times[2], None, 15 * 3600),
    ]
    assert rows(ingest_outages(events, parse_timestamp("2024-01-30 12:00"))) == [
        resolved_outage
    ]
