"""Tables commit changes atomically and never delete files written by another run."""

import shutil
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from forgepulse.schemas import LONG, STRING, schema
from forgepulse.sources.keyed import KeyedTable
from forgepulse.sources.scratch import materialize, scratch_path
from forgepulse.sources.tables import Table, find_merge_start
from tests import builders
from tests.compare import rows, values

ID_SCHEMA = schema(id=LONG)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/odd, né", ID_SCHEMA)


def test_table_is_empty_until_written(table):
    assert not table.exists()
    assert table.read().dtypes == [("id", "bigint")] and table.read().isEmpty()


def test_append_adds_rows_and_skips_duplicate_tags(spark, table):
    for tag in (None, None, "once", "once"):
        table.append(spark.range(1), tag)
    assert values(table.read(), "id") == [0, 0, 0]
    with pytest.raises(ValueError):
        table.append(spark.range(1), "../elsewhere")


def test_tagged_append_is_idempotent_after_batch_files_are_deleted(spark, table):
    for tag in ("first", "second"):
        table.append(spark.range(1), tag)
    table.replace(table.read())
    for folder in table.unused_folders():
        shutil.rmtree(table.root.uri(folder).removeprefix("file:"))
    for tag in ("first", "second", "third"):
        table.append(spark.range(1, 2), tag)
    assert values(table.read(), "id") == [0, 0, 1]


def test_tagged_append_is_idempotent_if_job_crashes_before_recording_tag(spark, table):
    with patch.object(table, "_note_tag"):
        table.append(spark.range(1), "once")
    for tag in ("once", None, "once"):
        table.append(spark.range(1, 2), tag)
    assert values(table.read(), "id") == [0, 1]


def test_merge_starts_at_first_batch_no_larger_than_newer_batches_combined():
    assert [
        find_merge_start(sizes) for sizes in ([90, 9, 2, 1, 1], [9, 5, 4], [9, 3])
    ] == [2, 0, 2]


@pytest.mark.parametrize("change", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, change):
    table.append(spark.range(2))
    failing_df = spark.range(8, numPartitions=8).filter(
        F.assert_true(F.col("id") < 7).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        change(table, failing_df)
    assert values(table.read(), "id") == [0, 1]


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == ([0, 1], [5])


def test_concurrent_append_is_preserved_and_conflicting_rewrite_is_rejected(
    spark, table
):
    table.append(spark.range(1))
    state = table.state()
    table.append(spark.range(7, 8))
    table.switch(state, [table.write(spark.range(3, 4))])
    with pytest.raises(FileExistsError):
        table.switch(state, [])
    assert values(table.read(), "id") == [3, 7]


def test_cleanup_deletes_only_folders_written_by_current_run(spark, table, tmp_path):
    history_dir = builders.write_file(
        tmp_path / "history", "old", [{"id": 9}], ID_SCHEMA
    )
    table.adopt(history_dir)
    table.adopt(history_dir)
    assert values(table.read(), "id") == [9]
    table.replace(spark.range(1))
    first_run_folders = table.state().folders

    second_run_table = Table(spark, table.root.location, ID_SCHEMA)
    second_run_table.replace(spark.range(2))
    second_run_table.replace(spark.range(3))
    second_run_table.discard_own_unused()
    assert second_run_table.unused_folders() == first_run_folders
    assert Path(history_dir, "old.parquet").exists()
    assert values(table.read(), "id") == [0, 1, 2]


@pytest.mark.parametrize("fold_after", [2, 100])
def test_upsert_keeps_latest_row_per_key_with_or_without_compaction(
    spark, tmp_path, fold_after
):
    table_schema = schema(key=STRING, value=LONG)
    keyed_table = KeyedTable(spark, str(tmp_path), table_schema, ["key"], fold_after)
    expected = {}
    for value, keys in enumerate(
        [["a", None, "z"], ["a", ""], [None], ["a", "b"], [], ["b"]]
    ):
        updates_df = builders.make_df(
            spark, [{"key": key, "value": -value} for key in keys], table_schema
        )
        (keyed_table.upsert if value else keyed_table.replace)(updates_df)
        expected |= dict.fromkeys(keys, -value)
        assert sorted(rows(keyed_table.read()), key=str) == sorted(
            expected.items(), key=str
        )


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "anything")
