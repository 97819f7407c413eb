"""Test that erasure deletes only the requested accounts' rows. All logins are fictitious."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from forgepulse.plans import erasure, upkeep
from forgepulse.plans.erasure import erase_accounts, find_obsolete_paths
from forgepulse.plans.export import refresh_export
from forgepulse.plans.store import EventStore, append_events, load_history
from forgepulse.schemas import EVENT_SCHEMA
from forgepulse.sources.exports import scan_events
from tests import builders
from tests.builders import CLOCK, parse_timestamp
from tests.compare import rows, values

HISTORY = [
    {"actor": actor, "repo": repo, "created_at": day and parse_timestamp(day)}
    for actor, repo, day in [
        ("gone", "a/x", "2024-01-10"),
        ("gone", "a/x", "2024-01-10"),
        ("gone", None, None),
        ("Gone", "a/x", "2024-01-10"),
        (None, "a/x", "2024-01-11"),
        (None, "a/x", "2024-01-11"),
    ]
]
ERASED_TEXTS = [
    '{"actor": {"login": "gone"}, "repo": 3}',
    '{"\\u0061ctor": {"login": "g\\u006fne"}}',
    '{"actor": {"login": "other", "login": "gone"}}',
]
KEPT_TEXTS = [
    '[{"actor": {"login": "gone"}}]',
    '{"Actor": {"login": "gone"}}',
    '{"actor": {"login": "gone"}',
    '{"actor": {"login": "gone"}, "actor": null}',
    '{"actor": {"login": 7}}',
    None,
]


@pytest.fixture
def requests(spark):
    return builders.events(
        spark, [{"actor": actor} for actor in ("gone", "gone", "7", None)]
    )


@pytest.fixture
def store(spark, tmp_path):
    return EventStore(spark, f"{tmp_path}/100% odd, né")


@pytest.fixture
def export(spark, tmp_path, store):
    """Load the history and all raw texts into the store; return its day-partitioned export path."""
    load_history(builders.events(spark, HISTORY), store.events)
    store.raw_events.append(
        builders.raw_events(spark, ERASED_TEXTS + KEPT_TEXTS), "texts"
    )
    refresh_export(store.events, f"{tmp_path}/export", by_day=True)
    return f"{tmp_path}/export"


def data_files(folder):
    return {file for file in Path(folder).rglob("[!.]*.parquet*") if file.is_file()}


def test_erasure_purges_requested_rows_and_skips_unaffected_partitions(
    tmp_path, requests, store, export
):
    files_before = data_files(tmp_path)
    report = rows(erase_accounts(requests, store, export))
    files_after = data_files(tmp_path)

    repo_counts = [("a/x", 3, 2), (None, 0, 1)]
    assert report == [
        *(("export", *counts) for counts in repo_counts),
        ("raw", "src/feed", len(KEPT_TEXTS), len(ERASED_TEXTS)),
        *(("table", *counts) for counts in repo_counts),
    ]
    assert values(store.raw_events.read(), "event_json") == KEPT_TEXTS
    rows_on_disk = [
        row for file in files_after for row in pq.ParquetFile(file).read().to_pylist()
    ]
    remaining_values = {
        row.get("actor") or row.get("event_json") for row in rows_on_disk
    }
    assert remaining_values == {"Gone", *KEPT_TEXTS}
    assert [file.parent.name for file in files_before & files_after] == [
        "day=2024-01-11"
    ] * 2
    assert find_obsolete_paths(store, export) == [] and store.raw_events.find("texts")

    assert set(values(erase_accounts(requests, store, export), "erased_rows")) == {0}
    assert data_files(tmp_path) == files_after


def test_retry_completes_erasure_after_export_failure(spark, requests, store, export):
    with patch.object(erasure, "refresh_export", side_effect=OSError), pytest.raises(
        OSError
    ):
        erase_accounts(requests, store, export)
    assert scan_events(spark, export).count() == len(HISTORY)

    erase_accounts(requests, store, export)
    assert values(spark.read.parquet(export), "actor") == ["Gone", None, None]
    assert find_obsolete_paths(store, export) == []


def test_files_from_other_runs_are_reported_but_not_deleted(
    spark, tmp_path, requests, caplog
):
    history = builders.write_file(tmp_path / "history", 1, HISTORY, EVENT_SCHEMA)
    previous_store, store = (EventStore(spark, f"{tmp_path}/store") for _ in range(2))
    previous_store.events.adopt(history)
    append_events(builders.events(spark, HISTORY), previous_store.archive)
    files_before = data_files(tmp_path)

    erase_accounts(requests, store)
    for table in (store.events, store.archive):
        assert values(table.read(), "actor") == ["Gone", None, None]
    obsolete_paths = [
        location.removeprefix("file:") for location in find_obsolete_paths(store)
    ]
    assert set().union(*map(data_files, obsolete_paths)) == files_before
    assert history in caplog.text


def test_erasure_raises_after_interrupted_expiry(spark, requests, store):
    append_events(
        builders.events(spark, [{"created_at": parse_timestamp("2023-01-01")}]),
        store.events,
    )
    with patch.object(store.events, "switch", side_effect=OSError), pytest.raises(
        OSError
    ):
        upkeep.expire_old_events(store.events, store.archive, CLOCK)
    with pytest.raises(RuntimeError, match="expiry was cut short"):
        erase_accounts(requests, store)
