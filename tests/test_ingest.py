"""Test the output and failure recovery of the ingest and store jobs.

The invalid events and malformed lines are synthetic test data.
"""

from unittest.mock import patch

import pytest

from forgepulse.plans.ingest import (
    BACKFILL_RULES,
    IngestRules,
    InvalidEventError,
    ingest_feed,
    ingest_pages,
    compute_run_totals,
)
from forgepulse.plans.store import EventStore, append_and_export
from forgepulse.schemas import FEED_PAGE_SCHEMA
from forgepulse.sources.datasets import read_table
from forgepulse.sources.exports import Export, scan_events
from forgepulse.sources.folders import Folder
from forgepulse.sources.landing import (
    write_landing_lines,
    serialize_pages,
    read_landed_pages,
)
from forgepulse.sources.tables import batch_folders
from tests import builders
from tests.builders import make_page_body, make_page
from tests.compare import rows, values

PAGES = [
    make_page(1, 0, text=make_page_body(2)),
    make_page(1, 1, text=make_page_body(1, {"actor": 7}, 3)),
    make_page(1, 2, text=make_page_body(4)),
    make_page(2, 0, text="[]"),
    make_page(3, 0, text=make_page_body(3)),
]


@pytest.fixture
def store(spark, tmp_path):
    return EventStore(spark, f"{tmp_path}/store")


def test_failed_fetch_is_logged_with_first_reject_reason(spark, store):
    report = ingest_pages(builders.make_pages_df(spark, PAGES), store)
    failed_fetches = report.filter("outcome = 'failed'")
    assert rows(failed_fetches, "run_id", "source_ord", "invalid", "reject_reason") == [
        (1, 1, 2, "bad_actor")
    ]
    assert rows(compute_run_totals(store), "run_id", "stored_rows") == [
        (1, 2),
        (2, 0),
        (3, 3),
    ]


def test_fail_policy_writes_nothing_on_invalid_event(spark, store):
    with pytest.raises(InvalidEventError, match="bad_actor"):
        ingest_pages(
            builders.make_pages_df(spark, PAGES), store, IngestRules(on_invalid="fail")
        )
    assert store.events.read().isEmpty() and store.run_log.read().isEmpty()


@pytest.mark.parametrize("table", ["events", "rejected_events", "run_log"])
def test_restart_recovers_from_any_failed_commit(spark, store, table):
    with patch.object(getattr(store, table), "commit", side_effect=OSError):
        with pytest.raises(OSError):
            ingest_pages(
                builders.make_pages_df(spark, PAGES[:4]), store, BACKFILL_RULES
            )
    ingest_pages(builders.make_pages_df(spark, PAGES), store, BACKFILL_RULES)

    assert rows(compute_run_totals(store), "run_id", "stored_rows") == [
        (1, 7),
        (2, 0),
        (3, 3),
    ]
    assert store.run_log.read().count() == len(PAGES)
    assert rows(store.rejected_events.read(), "pos", "reject_reason", "event_json") == [
        (1, "bad_actor", '{"actor":7}'),
        (2, "not_object", "3"),
    ]


def test_ingest_skips_completed_runs_regardless_of_arrival_order(spark, store):
    ingest_pages(builders.make_pages_df(spark, PAGES[3:4]), store)
    report = ingest_pages(builders.make_pages_df(spark, PAGES), store)
    assert set(values(report, "run_id")) == {1, 3}

    state_before = store.events.state(), store.run_log.state()
    assert ingest_pages(builders.make_pages_df(spark, PAGES), store).isEmpty()
    assert (store.events.state(), store.run_log.state()) == state_before


def test_run_log_compaction_preserves_all_runs(spark, store):
    with patch("forgepulse.sources.ledger.MAX_LOG_FOLDERS", 1):
        for num_pages in (3, 4, 5):
            report = ingest_pages(
                builders.make_pages_df(spark, PAGES[:num_pages]), store
            )
    assert values(report, "run_id") == [3]
    assert len(store.run_log.state().folders) == 1
    assert rows(compute_run_totals(store), "run_id", "stored_rows") == [
        (1, 2),
        (2, 0),
        (3, 3),
    ]


def test_jsonl_round_trips_pages_and_quarantines_malformed_lines(
    spark, store, tmp_path, awkward_data
):
    landing = tmp_path / "landing"
    pages = read_table(spark, awkward_data, "feed_pages")
    pages = pages.union(
        builders.make_pages_df(spark, [make_page(99, text='[\r\n" \U0001f600"]')])
    )
    write_landing_lines(serialize_pages(pages), str(landing))
    malformed_lines = ["[]", "junk", '{"run_id":', '{"run_id":1}']
    (landing / "torn.jsonl").write_text("\n".join([*malformed_lines, ""]))

    for _ in range(2):
        loaded_pages = read_landed_pages(spark, str(landing), "jsonl", store.torn_lines)
    assert rows(loaded_pages) == rows(pages)
    assert values(store.torn_lines.read(), "line") == malformed_lines


def test_ingest_feed_loads_jsonl_and_publishes_export(spark, tmp_path):
    landing, store, export = (
        f"{tmp_path}/{name}" for name in ("landing", "store", "export")
    )
    write_landing_lines(serialize_pages(builders.make_pages_df(spark, PAGES)), landing)
    ingest_feed(
        spark, landing, store, export, IngestRules(budget=1), file_format="jsonl"
    )
    assert values(scan_events(spark, export), "id") == ["0", "0", "1", "1", "2"]


def test_batch_is_appended_or_rejected_atomically(spark, store, tmp_path):
    flat_batches = builders.make_flat_batches_df(
        spark,
        [{"id": "1"}, {"id": "2", "created_at": ""}, {"id": "3", "source_ord": 1}],
    )
    for _ in range(2):
        rejected = append_and_export(
            flat_batches, store, f"{tmp_path}/export", tag="delivery-1"
        )
    assert (
        rows(rejected)
        == rows(store.refused_batches.read())
        == [(1, 0, 1, "bad_created_at", "")]
    )
    assert values(scan_events(spark, f"{tmp_path}/export"), "id") == ["3"]

    append_and_export(flat_batches, store, f"{tmp_path}/export")
    assert values(scan_events(spark, f"{tmp_path}/export"), "id") == ["3", "3"]


def test_ingest_path_lookups_do_not_scale_with_history_size(spark, tmp_path):
    def count_path_lookups(num_batches):
        base_dir = tmp_path / str(num_batches)
        for folder in batch_folders(0, num_batches):
            (base_dir / "store" / "events" / folder).mkdir(parents=True)
        events = EventStore(spark, f"{base_dir}/store").events
        export_metadata = {
            "table": events.root.location,
            "version": 0,
            "batch": num_batches,
        }
        Export(spark, f"{base_dir}/export").publish(events.read([]), **export_metadata)
        landing = builders.write_file(
            base_dir / "landing",
            1,
            [make_page(1, text=make_page_body(2))],
            FEED_PAGE_SCHEMA,
        )

        listed_entries = []
        original_children = Folder.children

        def children_spy(folder, name=""):
            listed_entries.extend(original_children(folder, name))
            return original_children(folder, name)

        with patch.object(
            Folder, "exists", autospec=True, side_effect=Folder.exists
        ) as exists_spy:
            with patch.object(Folder, "children", children_spy):
                ingest_feed(spark, landing, f"{base_dir}/store", f"{base_dir}/export")
        assert spark.read.parquet(f"{base_dir}/export").count() == 2
        return len(listed_entries) + exists_spy.call_count

    assert count_path_lookups(20_000) < 3 * count_path_lookups(10)
