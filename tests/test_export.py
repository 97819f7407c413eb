"""Test publishing, refreshing, querying and auditing the export."""

from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.errors import AnalysisException, ParseException

from forgepulse.plans.export import (
    MERGE_EVERY,
    UnsafeQueryError,
    audit_snapshot,
    export_snapshot,
    query_snapshot,
    refresh_export,
    build_refresh_report,
)
from forgepulse.plans.upkeep import compact_events
from forgepulse.schemas import EVENT_SCHEMA
from forgepulse.sources import exports
from forgepulse.sources.datasets import read_events, table_path
from forgepulse.sources.exports import Export, scan_events
from forgepulse.sources.folders import Folder
from forgepulse.sources.tables import Table
from tests import builders
from tests.builders import parse_timestamp
from tests.compare import sort_rows, rows, values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/events", EVENT_SCHEMA)


@pytest.fixture
def location(tmp_path):
    return f"{tmp_path}/export"


def make_events_on_days(spark, *days):
    return builders.events(
        spark,
        [
            {"id": str(day), "created_at": day and parse_timestamp(f"2024-01-0{day}")}
            for day in days
        ],
    )


def test_export_overwrites_previous_snapshot_and_preserves_values(
    spark, location, awkward_data
):
    events = read_events(spark, awkward_data)
    for snapshot in (make_events_on_days(spark, 1), events, events):
        export_snapshot(snapshot, location)
    assert rows(scan_events(spark, location)) == rows(events)
    assert audit_snapshot(events, location).isEmpty()


def test_plain_parquet_scan_ignores_unrelated_files(spark, tmp_path):
    folder = builders.write_file(
        tmp_path / "plain", "events", [{"id": "1"}], EVENT_SCHEMA
    )
    (tmp_path / "plain" / "notes.txt").write_text("not a table")
    for unrelated_dir in ("data", "batches"):
        (tmp_path / "plain" / unrelated_dir).mkdir()
    assert values(scan_events(spark, folder), "id") == ["1"]


@pytest.mark.parametrize("by_day", [False, True])
@pytest.mark.parametrize("same_run", [False, True])
def test_external_readers_see_only_latest_snapshot(
    spark, location, monkeypatch, by_day, same_run
):
    export_snapshot(make_events_on_days(spark, 1, 2), location, by_day)
    initial_file_count = len(Export(spark, location).files())
    Path(location, "_notes.txt").write_text("the caller's own")
    if not same_run:
        monkeypatch.setattr(exports, "_own_writes", set())
    export_snapshot(make_events_on_days(spark, 2, 3, 3, None), location, by_day)

    expected = [("2",), ("3",), ("3",), ("None",)]
    assert rows(spark.read.parquet(location), "id") == expected
    for pattern in ("**/*.parquet", "day=*/*.parquet" if by_day else "*.parquet"):
        assert (
            sort_rows(duckdb.sql(f"SELECT id FROM '{location}/{pattern}'").fetchall())
            == expected
        )
    assert (
        Path(location, "_notes.txt").exists()
        and not Path(location, "day=2024-01-01").exists()
    )
    assert len(list(Path(location).rglob("*.retired"))) == (
        0 if same_run else initial_file_count
    )


def test_failed_write_leaves_export_missing_or_unchanged(spark, location):
    def run_failing_export():
        events = make_events_on_days(spark, 2, 3).filter(
            "assert_true(id = '2') IS NULL"
        )
        with pytest.raises(Exception, match="is not true"):
            export_snapshot(events, location)

    run_failing_export()
    with pytest.raises((FileNotFoundError, AnalysisException)):
        scan_events(spark, location)
    export_snapshot(make_events_on_days(spark, 1), location)
    run_failing_export()
    assert values(spark.read.parquet(location), "id") == ["1"]


def test_interrupted_swap_is_fully_readable_and_completes_on_next_refresh(
    spark, table, location
):
    table.append(make_events_on_days(spark, 1, 2, 3))
    original_rename = Folder.rename

    def fail_on_second_partition(folder, name, new_name):
        if new_name.startswith("day=2024-01-02"):
            raise OSError("stopped by the test")
        original_rename(folder, name, new_name)

    with patch.object(Folder, "rename", fail_on_second_partition), pytest.raises(
        OSError
    ):
        refresh_export(table, location, by_day=True)
    assert values(scan_events(spark, location), "id") == ["1", "2", "3"]
    assert refresh_export(table, location) == []
    assert values(spark.read.parquet(location), "id") == ["1", "2", "3"]


def test_repeated_refreshes_compact_small_files(spark, table, location):
    for _ in range(MERGE_EVERY + 2):
        table.append(make_events_on_days(spark, 1))
        refresh_export(table, location)
    assert spark.read.parquet(location).count() == MERGE_EVERY + 2
    assert len(Export(spark, location).files()) == 2


def test_scan_raises_on_missing_export(spark, location):
    with pytest.raises(AnalysisException):
        scan_events(spark, location)


def test_refresh_is_incremental_unless_existing_rows_changed(spark, table, location):
    export = Export(spark, location)
    table.append(make_events_on_days(spark, 1))
    refresh_export(table, location)
    table.append(make_events_on_days(spark, 2))
    compact_events(table)
    assert values(export.read(refresh_export(table, location)), "id") == ["2"]
    assert refresh_export(table, location) == []
    assert values(export.read(), "id") == ["1", "2"]

    table.replace(make_events_on_days(spark, 3))
    refresh_export(table, location)
    assert values(export.read(), "id") == ["3"]
    with pytest.raises(ValueError):
        refresh_export(table, table.root.location)


def test_refresh_by_day_rewrites_only_partitions_with_new_rows(spark, table, location):
    table.append(make_events_on_days(spark, 1, 2, None))
    refresh_export(table, location)
    initial_files = refresh_export(table, location, by_day=True)
    late_events = make_events_on_days(spark, 1, 3, None)
    table.append(late_events)
    written_files = refresh_export(table, location)

    unchanged_files = set(initial_files) & set(Export(spark, location).files())
    assert [file.split("/")[0] for file in unchanged_files] == ["day=2024-01-02"]
    assert [
        row[1:]
        for row in rows(build_refresh_report(location, late_events, written_files))
    ] == [
        (2, 1, True),
        (1, 0, False),
        (1, 1, True),
        (2, 1, True),
    ]


def test_audit_detects_missing_and_extra_rows(spark, location):
    make_events_on_days(spark, 1, 2, 2, 4, None).write.parquet(location)
    differences = audit_snapshot(make_events_on_days(spark, 1, 2, 3, None), location)
    assert rows(differences, "id", "table_copies", "export_copies") == [
        ("2", 1, 2),
        ("3", 1, 0),
        ("4", 0, 1),
    ]


def test_query_snapshot_supports_ordering_parameters_and_ctes(spark, location):
    export_snapshot(make_events_on_days(spark, 1, 2, 3), location)
    sql = """WITH late AS (SELECT id FROM events WHERE id > :after)  -- braces: {}
        SELECT id FROM late ORDER BY id DESC;"""
    assert query_snapshot(spark, location, sql, {"after": "1"}).collect() == [
        ("3",),
        ("2",),
    ]


@pytest.mark.parametrize(
    "sql",
    [
        "DROP VIEW events",
        "SET spark.sql.ansi.enabled = false",
        "INSERT INTO events SELECT * FROM events",
        "SELECT 1) INSERT INTO events (SELECT * FROM events",
    ],
)
def test_query_snapshot_is_read_only(spark, empty_data, sql):
    with pytest.raises(ParseException):
        query_snapshot(spark, table_path(empty_data, "repo_events"), sql)


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT java_method('java.lang.System', 'setProperty', 'made.up', 'yes')",
        "SELECT * FROM events WHERE EXISTS (SELECT `Reflect`('java.lang.Math', 'random'))",
        "WITH t AS (SELECT try_reflect('java.lang.Math', 'random')) SELECT * FROM t",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.Math', 'random')",
        "SELECT * FROM VALUES (reflect('java.lang.Math', 'random'))",
        "SELECT rank() OVER w FROM events WINDOW w AS "
        "(ORDER BY reflect('java.lang.Math', 'random'))",
        "SELECT TRANSFORM (id) USING 'cat' AS (id) FROM events",
    ],
)
def test_query_snapshot_rejects_code_execution(spark, empty_data, sql):
    location = table_path(empty_data, "repo_events")
    with pytest.raises(UnsafeQueryError):
        query_snapshot(spark, location, sql)
    assert (
        query_snapshot(spark, location, "SELECT 'reflect(1)' AS reflect").count() == 1
    )
