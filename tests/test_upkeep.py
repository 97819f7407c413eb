"""Compaction, expiry and merges never lose or duplicate rows, even when interrupted or rerun."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from forgepulse.plans import upkeep
from forgepulse.plans.export import refresh_export
from forgepulse.plans.merges import DailyCounts, UniqueEvents
from forgepulse.plans.sql import MERGED_EVENTS
from forgepulse.schemas import EVENT_SCHEMA
from forgepulse.sources.datasets import read_events, read_table
from forgepulse.sources.days import day_of, write_by_day
from forgepulse.sources.tables import Table
from tests import builders
from tests.builders import CLOCK, parse_timestamp
from tests.compare import assert_matches_sql, rows, values


@pytest.fixture
def live(spark, tmp_path):
    return Table(spark, f"{tmp_path}/live", EVENT_SCHEMA)


@pytest.fixture
def archive(spark, tmp_path):
    return Table(spark, f"{tmp_path}/archive", EVENT_SCHEMA)


def build_events_created_at(spark, *timestamps):
    return builders.events(
        spark,
        [{"id": ts, "created_at": ts and parse_timestamp(ts)} for ts in timestamps],
    )


def test_compaction_preserves_rows_and_skips_unchanged_partitions(
    spark, live, awkward_data
):
    history_df = read_events(spark, awkward_data)
    late_df = build_events_created_at(spark, "2024-01-15")
    live.append(history_df.repartition(6))
    upkeep.compact_events(live)
    folders_before = set(live.state().folders)
    live.append(late_df)
    upkeep.compact_events(live)

    assert [
        day_of(folder) for folder in folders_before - set(live.state().folders)
    ] == ["2024-01-15"]
    assert rows(live.read()) == rows(history_df.union(late_df))
    assert set(values(upkeep.compute_daily_statistics(live), "files")) == {1}


def test_compaction_splits_large_partition_by_target_file_size(spark, live):
    ids_df = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("id"))
    live.append(live.read().unionByName(ids_df, allowMissingColumns=True))
    upkeep.compact_events(live, target_file_bytes=live.root.size() // 4)
    statistics = upkeep.compute_daily_statistics(live).first()
    assert statistics["count"] == statistics.distinct_ids == 20_000
    assert 4 <= statistics.files <= 8


def test_compaction_that_alters_rows_is_not_committed(spark, live):
    live.append(builders.events(spark, [{"ref": "main"}]))
    state_before = live.state()

    def write_with_swapped_columns(table, events, **options):
        swapped_df = events.withColumns(
            {"ref": F.col("action"), "action": F.col("ref")}
        )
        return write_by_day(table, swapped_df, **options)

    with patch.object(
        upkeep, "write_by_day", write_with_swapped_columns
    ), pytest.raises(upkeep.CompactionError):
        upkeep.compact_events(live)
    assert live.state() == state_before


def test_expiry_skips_recent_partitions_and_is_idempotent(spark, live, archive):
    live.append(
        build_events_created_at(
            spark, "2023-12-31 23:59:59.999999", "2024-01-01", "2024-02-20", None
        )
    )
    upkeep.compact_events(live)
    upkeep.expire_old_events(live, archive, CLOCK)
    states_after_first_run = live.state(), archive.state()
    upkeep.expire_old_events(live, archive, CLOCK)

    assert (live.state(), archive.state()) == states_after_first_run
    days = [
        day_of(folder) for table in (archive, live) for folder in table.state().folders
    ]
    assert days == ["2023-12-31", "2024-01-01", "2024-02-20", "none"]
    assert values(live.read(), "id") == ["2024-01-01", "2024-02-20", None]
    assert values(archive.read(), "id") == ["2023-12-31 23:59:59.999999"]


def test_expiry_modifies_only_affected_partitions_in_table_and_export(
    spark, tmp_path, live, archive
):
    def get_file_mtimes():
        parquet_files = (
            file
            for subdir in ("live", "export")
            for file in (tmp_path / subdir).rglob("*.parquet")
        )
        return {(file, file.stat().st_mtime_ns) for file in parquet_files}

    timestamps = [
        "2023-12-30",
        "2024-01-01 06:00",
        "2024-01-01 18:00",
        "2024-01-02",
        None,
    ]
    live.append(build_events_created_at(spark, *timestamps))
    upkeep.compact_events(live)
    refresh_export(live, f"{tmp_path}/export", by_day=True)
    mtimes_before = get_file_mtimes()
    upkeep.expire_old_events(live, archive, parse_timestamp("2024-01-31 12:00"))
    refresh_export(live, f"{tmp_path}/export")

    modified_partitions = {
        file.parent.name for file, _ in mtimes_before ^ get_file_mtimes()
    }
    assert modified_partitions == {"day=2023-12-30", "day=2024-01-01"}
    assert values(spark.read.parquet(f"{tmp_path}/export"), "id") == timestamps[2:]
    assert (values(archive.read(), "id"), values(live.read(), "id")) == (
        timestamps[:2],
        timestamps[2:],
    )

    live.append(build_events_created_at(spark, "2023-12-01", "2024-01-03"))
    upkeep.expire_old_events(live, archive, CLOCK)
    refresh_export(live, f"{tmp_path}/export")
    assert rows(spark.read.parquet(f"{tmp_path}/export").drop("day")) == rows(
        live.read()
    )


def test_expired_partition_is_removable_while_others_from_same_write_remain(
    spark, live, archive
):
    live.switch(
        live.state(),
        write_by_day(live, build_events_created_at(spark, "2023-12-30", "2024-01-20")),
    )
    upkeep.expire_old_events(live, archive, CLOCK)
    assert [day_of(folder) for folder in live.unused_folders()] == ["2023-12-30"]
    live.discard_own_unused()
    assert live.unused_folders() == [] and values(live.read(), "id") == ["2024-01-20"]


def test_expiry_retry_does_not_duplicate_archived_rows(spark, live, archive):
    live.append(
        build_events_created_at(spark, "2023-12-01", "2023-12-01", "2024-01-20")
    )
    with patch.object(live, "switch", side_effect=OSError), pytest.raises(OSError):
        upkeep.expire_old_events(live, archive, CLOCK)
    assert live.read().count() == 3

    live.append(build_events_created_at(spark, "2023-12-01"))
    upkeep.compact_events(live)
    upkeep.expire_old_events(live, archive, CLOCK)
    assert values(live.read(), "id") == ["2024-01-20"]
    assert values(archive.read(), "id") == ["2023-12-01"] * 3


@pytest.mark.parametrize(
    "order", [("run_id < 4", "run_id >= 4"), ("run_id >= 4", "run_id < 4")]
)
def test_merge_is_order_independent_and_idempotent(
    spark, tmp_path, awkward_data, order
):
    table = UniqueEvents(spark, str(tmp_path))
    table.build(read_events(spark, awkward_data))
    flat_batches_df = read_table(spark, awkward_data, "flat_batches")
    for predicate in order:
        table.merge(flat_batches_df.filter(predicate))
    quarantined = rows(table.quarantine.read())
    table.merge(flat_batches_df)

    assert_matches_sql(table.read(), awkward_data, MERGED_EVENTS)
    assert rows(table.quarantine.read()) == quarantined
    assert {row[-1] for row in quarantined} == {"missing_id", "bad_created_at"}


def test_daily_counts_merge_each_run_exactly_once_despite_crash(spark, tmp_path):
    daily_counts = DailyCounts(spark, str(tmp_path))
    daily_counts.build(
        builders.events(spark, [{"repo": "acme/api"}, {"repo": "acme/web"}])
    )
    first_run_rows = [
        {"run_id": 1},
        {"run_id": 1},
        {"run_id": 1, "source_ord": 1, "created_at": "junk"},
    ]

    with patch.object(
        daily_counts.merged_runs, "commit", side_effect=OSError
    ), pytest.raises(OSError):
        daily_counts.merge(builders.make_flat_batches_df(spark, first_run_rows))
    for _ in range(2):
        daily_counts.merge(
            builders.make_flat_batches_df(spark, [*first_run_rows, {"run_id": 2}])
        )
    assert rows(daily_counts.read()) == [
        (None, "acme/api", None, 4),
        (None, "acme/web", None, 1),
    ]
    assert daily_counts.refused.read().count() == 1
