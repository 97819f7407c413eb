"""Tests for streaming jobs across new input files, restarts and replayed micro-batches."""

import shutil
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from forgepulse.operators import charts
from forgepulse.operators.panels import dashboard_panels
from forgepulse.plans.upkeep import compact_events
from forgepulse.schemas import EVENT_SCHEMA, FEED_PAGE_SCHEMA
from forgepulse.session import scoped_settings
from forgepulse.sources.datasets import read_events, table_path
from forgepulse.sources.exports import scan_events
from forgepulse.sources.landing import (
    write_landing_lines,
    serialize_pages,
    stream_landed_files,
)
from forgepulse.sources.tables import Table
from forgepulse.streaming import queries
from forgepulse.streaming.activity import BoundedLiveMinutes, FeedErrors, LiveMinutes
from forgepulse.streaming.dashboard import LiveDashboard, create_summary_jobs
from forgepulse.streaming.ingest import FeedIngest
from forgepulse.streaming.job import LARGE_STATE_SETTINGS, stream_events
from forgepulse.streaming.state import FirstCopies, RefState
from tests import builders
from tests.builders import CLOCK, parse_timestamp, make_page_body, make_page, write_file
from tests.compare import rows, values


@pytest.fixture(autouse=True)
def little_state(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes an event file and returns a stream over all such files."""
    input_dir = tmp_path / "inbox"

    def write_and_stream(*events):
        file_index = len(list(input_dir.glob("*")))
        return stream_events(
            spark, write_file(input_dir, file_index, events, EVENT_SCHEMA)
        )

    return write_and_stream


def crash_before_checkpoint_commit(job, stream):
    """Fail the job after it writes its micro-batch but before Spark commits the checkpoint."""
    original_store = job.store

    def store_then_fail(batch, tag):
        original_store(batch, tag)
        raise OSError("stopped by the test")

    with patch.object(job, "store", store_then_fail):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job.catch_up(stream)


def test_replayed_or_redelivered_run_appears_once_in_table_export_and_charts(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    ingest = FeedIngest(spark, f"{tmp_path}/store", f"{tmp_path}/export")
    dashboard = LiveDashboard(spark, f"{tmp_path}/dashboard")
    page_stream = stream_landed_files(
        spark,
        write_file(
            landing_dir, 1, [make_page(1, text=make_page_body(2))], FEED_PAGE_SCHEMA
        ),
    )

    crash_before_checkpoint_commit(ingest, page_stream)
    crash_before_checkpoint_commit(dashboard, dashboard.follow(ingest.tables.events))
    write_file(
        landing_dir,
        2,
        [make_page(1, text=make_page_body(2)), make_page(2, text=make_page_body(3))],
        FEED_PAGE_SCHEMA,
    )
    write_file(landing_dir, 3, [make_page(2, text=make_page_body(3))], FEED_PAGE_SCHEMA)
    ingest.catch_up(page_stream)
    dashboard.catch_up(dashboard.follow(ingest.tables.events))

    assert values(ingest.read(), "run_id") == [1, 1, 2, 2, 2]
    assert scan_events(spark, f"{tmp_path}/export").count() == 5
    assert rows(dashboard.read().filter("panel = 'types'"), "label", "count") == [
        ("PushEvent", 5)
    ]


def test_ingest_and_error_monitor_both_consume_json_lines(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_lines(
        serialize_pages(
            builders.make_pages_df(spark, [make_page(1), make_page(2, status=403)])
        ),
        str(landing_dir),
    )
    # Simulate a truncated JSON line.
    (landing_dir / "torn.jsonl").write_text('{"run_id":')
    ingest = FeedIngest(spark, f"{tmp_path}/store")
    monitor = FeedErrors(spark, f"{tmp_path}/errors")
    for job in (ingest, monitor):
        job.catch_up(stream_landed_files(spark, str(landing_dir), "jsonl"))

    assert values(ingest.read(), "run_id") == [1]
    assert ingest.tables.torn_lines.read().count() == 1
    assert rows(monitor.read()) == [(CLOCK, 2, 1, 0, 0, 0, 0.5)]


def test_repository_enters_top_k_with_cumulative_count(spark, tmp_path, arrive):
    job = LiveDashboard(spark, f"{tmp_path}/job", k=1)
    stream = arrive(*[{"repo": "a"}] * 3, *[{"repo": "b"}] * 2)
    query = job.start(stream, refresh=timedelta(milliseconds=200))
    try:
        query.processAllAvailable()
        assert rows(job.read().filter("panel = 'repos'"), "label", "count") == [
            ("a", 3)
        ]
    finally:
        query.stop()
    job.catch_up(arrive(*[{"repo": "b"}] * 2))
    assert rows(job.read().filter("panel = 'repos'"), "label", "count") == [("b", 4)]


def test_summary_job_is_idempotent_on_batch_replay(spark, tmp_path, arrive):
    job = create_summary_jobs(spark, f"{tmp_path}/charts")["repos"]
    crash_before_checkpoint_commit(job, arrive({"repo": "a"}, {}))
    job.catch_up(arrive({}))
    assert rows(job.read()) == [("a", 1), (None, 2)]


def test_late_events_are_counted_once_despite_future_timestamps(
    spark, tmp_path, arrive
):
    job = LiveMinutes(spark, f"{tmp_path}/job")
    window_start = CLOCK - charts.LOOKBACK
    future_time = parse_timestamp("2030-01-01")
    job.catch_up(arrive({"created_at": window_start}, {"created_at": future_time}))
    crash_before_checkpoint_commit(
        job,
        arrive(
            {"created_at": window_start}, {"created_at": parse_timestamp("2024-01-01")}
        ),
    )
    job.catch_up(arrive({"created_at": window_start}))
    assert job.recent(CLOCK).collect() == [(window_start, 3), (future_time, 1)]


def test_watermarked_counts_evict_old_state_and_ignore_future_events(
    spark, tmp_path, arrive
):
    def stream_events_created_at(*timestamps):
        return arrive(
            *[
                {"created_at": parse_timestamp(ts), "inserted_at": CLOCK}
                for ts in timestamps
            ]
        )

    job = BoundedLiveMinutes(spark, f"{tmp_path}/job", lateness=timedelta(days=1))
    job.catch_up(stream_events_created_at("2024-01-01", "2024-01-20", "2030-01-01"))
    job.catch_up(stream_events_created_at("2024-01-20"))
    query = job.start(
        stream_events_created_at("2024-01-01", "2024-01-19 12:00"), refresh=None
    )
    query.awaitTermination()

    expected = [
        (parse_timestamp("2024-01-01"), 1),
        (parse_timestamp("2024-01-19 12:00"), 1),
        (parse_timestamp("2024-01-20"), 2),
    ]
    assert rows(job.read()) == expected
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_watermarked_counts_are_between_on_time_and_total_counts(spark, any_data):
    valid_df = read_events(spark, any_data).filter("created_at <= inserted_at")
    on_time_counts = {}
    total_counts = {}
    max_event_time = None
    for row in valid_df.orderBy("inserted_at", valid_df.created_at.desc()).collect():
        max_event_time = max(max_event_time or row.created_at, row.created_at)
        minute = row.created_at.replace(second=0, microsecond=0)
        on_time_counts[minute] = on_time_counts.get(minute, 0) + (
            max_event_time - row.created_at < timedelta(days=2)
        )
        total_counts[minute] = total_counts.get(minute, 0) + 1

    counts = dict(rows(queries.live_minutes_with_lateness(spark, any_data)))
    assert counts.keys() <= total_counts.keys()
    assert all(
        on_time_counts[minute] <= counts.get(minute, 0) <= total
        for minute, total in total_counts.items()
    )


def test_deduplicates_by_id_across_restarts_and_replays(spark, tmp_path, arrive):
    job = FirstCopies(spark, f"{tmp_path}/job")
    crash_before_checkpoint_commit(job, arrive({"id": "1", "repo": "old"}, {}, {}))
    job.catch_up(arrive({"id": "1", "repo": "new"}, {"id": "", "repo": "new"}))
    job.catch_up(arrive({"id": "1"}))
    assert rows(job.read(), "id", "repo") == [("", "new"), ("1", "old")]
    assert job.without_id.read().count() == 2


def test_deduplication_keeps_one_unmodified_row_per_id(spark, any_data):
    source_rows = set(rows(read_events(spark, any_data).filter("id IS NOT NULL")))
    deduplicated_rows = rows(queries.stream_dedupe_events(spark, any_data))
    assert set(deduplicated_rows) <= source_rows
    assert [row[0] for row in deduplicated_rows] == sorted(
        {row[0] for row in source_rows}
    )


def test_late_create_event_does_not_restore_deleted_branch(spark, tmp_path, arrive):
    def make_branch_event(event_type, created_at, actor):
        branch = {"repo": "a/b", "ref_type": "branch", "ref": "fix"}
        return branch | {"type": event_type, "created_at": created_at, "actor": actor}

    job = RefState(spark, f"{tmp_path}/job")
    crash_before_checkpoint_commit(
        job, arrive(make_branch_event("DeleteEvent", CLOCK, "zed"))
    )
    create_events = [
        make_branch_event("CreateEvent", ts, "amy")
        for ts in (parse_timestamp("2024-01-01"), CLOCK)
    ]
    job.catch_up(arrive(*create_events))
    assert rows(job.read(), "alive", "changed_at", "changed_by") == [
        (False, CLOCK, "zed")
    ]


@pytest.mark.parametrize("compact_first", [False, True])
def test_streaming_panels_match_batch_panels(
    spark, tmp_path, awkward_data, compact_first
):
    table = Table(spark, f"{tmp_path}/events", EVENT_SCHEMA)
    new_events_df = builders.events(
        spark, [{"repo": "a/b", "type": "PushEvent", "created_at": CLOCK}] * 5
    )

    def assert_matches_batch_after_restart():
        job = LiveDashboard(
            spark, f"{tmp_path}/job", lookback=charts.LOOKBACK, clock=CLOCK
        )
        job.catch_up(job.follow(table))
        assert rows(job.read()) == rows(dashboard_panels(table.read(), CLOCK))

    def compact_and_vacuum():
        compact_events(table)
        for folder in table.unused_folders():
            shutil.rmtree(tmp_path / "events" / folder)

    table.adopt(table_path(awkward_data, "repo_events"))
    for _ in range(2):
        table.append(new_events_df)
    if compact_first:
        compact_and_vacuum()
    assert_matches_batch_after_restart()
    table.append(new_events_df)
    compact_and_vacuum()
    assert_matches_batch_after_restart()


def test_state_store_has_one_row_per_key_and_updates_only_incoming_keys(
    spark, tmp_path, arrive
):
    jobs = [
        FirstCopies(spark, f"{tmp_path}/ids"),
        create_summary_jobs(spark, str(tmp_path))["repos"],
    ]
    skewed_events = [{"id": str(n), "repo": str(n)} for n in [*range(40), *[0] * 500]]
    row_tracking_settings = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    for events, expected_updates in ((skewed_events, 40), (skewed_events[:2], 2)):
        stream = arrive(*events)
        for job in jobs:
            with patch.dict(LARGE_STATE_SETTINGS, row_tracking_settings):
                query = job.start(stream, refresh=None)
            query.awaitTermination()
            (state_metrics,) = query.lastProgress["stateOperators"]
            assert (state_metrics["numRowsTotal"], state_metrics["numRowsUpdated"]) == (
                40,
                expected_updates,
            )
            assert "partial_" in query._jsq.explainInternal(False)
