"""Event table maintenance: small-file compaction and archival of expired events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.times import event_day, time_literal, resolve_utc_time
from forgepulse.operators.quality import fingerprint
from forgepulse.session import scoped_settings
from forgepulse.sources.days import (
    day_of,
    collect_day_partitions,
    folders_to_rewrite,
    write_by_day,
)
from forgepulse.sources.tables import Table, TableState

TARGET_FILE_BYTES = 128 * 1024**2
RETENTION = timedelta(days=30)

# Approximate size of event rows in a shuffle relative to their size in Parquet.
_SHUFFLE_TO_PARQUET_RATIO = 3


class CompactionError(RuntimeError):
    """Raised when the compacted rows do not match the originals. The table is left unchanged."""


def compact_events(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact appended rows into day partitions with files of about `target_file_bytes`.

    Only partitions with new rows are rewritten. The new files are read back and verified against
    the originals before the commit, so an interrupted compaction leaves the table unchanged.
    """
    state = table.state()
    old_folders = folders_to_rewrite(table, state.folders)
    if not old_folders:
        return
    events = table.read(old_folders)
    old_fingerprint = fingerprint(events)

    files = events.select("_metadata.file_path", "_metadata.file_size").distinct()
    old_bytes = files.agg(F.sum("file_size")).first()[0] or 1
    rows_per_file = max(old_fingerprint.rows * target_file_bytes // old_bytes, 1)
    task_bytes = target_file_bytes * _SHUFFLE_TO_PARQUET_RATIO
    aqe_settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes}
    with scoped_settings(table.spark, aqe_settings):
        new_folders = write_by_day(table, events, maxRecordsPerFile=rows_per_file)

    new_fingerprint = fingerprint(table.read(new_folders))
    if new_fingerprint != old_fingerprint:
        raise CompactionError(
            f"read {old_fingerprint} from {table.root.location} but wrote {new_fingerprint}"
        )
    unchanged_folders = sorted(set(state.folders) - set(old_folders))
    table.switch(state, unchanged_folders + new_folders, changed_days=())


def compute_daily_statistics(table: Table) -> DataFrame:
    """Return row count, distinct id count, event time range and file count per event day."""
    folders = table.state().folders
    file_path = F.col("_metadata.file_path") if folders else F.lit("")
    events = table.read(folders).select(
        event_day(), "id", "created_at", file_path.alias("file")
    )
    id_counts = events.groupBy("day").agg(F.count_distinct("id").alias("distinct_ids"))
    daily_stats = events.groupBy(F.col("day").alias("file_day")).agg(
        F.count("*").alias("count"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        F.count_distinct("file").cast("int").alias("files"),
    )
    return id_counts.join(
        daily_stats, F.col("day").eqNullSafe(F.col("file_day"))
    ).select(
        "day", "count", "distinct_ids", "first_created_at", "last_created_at", "files"
    )


def expire_old_events(
    live: Table,
    archive: Table,
    clock: datetime | None = None,
    retention: timedelta = RETENTION,
) -> None:
    """Move events older than `retention` as of `clock` from `live` to `archive`.

    Writes to both tables are partitioned by day. Among the live table's day partitions, only the
    expired days and the cutoff day are read or replaced. Changed days are recorded for the export.

    Rows are committed to the archive before they are removed from the live table, and both tables
    keep a move counter. A failure between the commits loses no data, and a retry does not archive
    any row twice.
    """
    cutoff = resolve_utc_time(clock) - retention
    is_expired = F.col("created_at") < time_literal(cutoff)
    live_state = live.state()
    archive_state = archive.state()
    move_count = archive_state.notes.get("moves", 0)
    pending_folders = find_pending_archive_folders(live_state, archive_state)

    unpartitioned = [name for name in live_state.folders if day_of(name) is None]
    candidate_folders = [
        name
        for name in live_state.base
        if "" < (day_of(name) or "") <= cutoff.date().isoformat()
    ]
    days = collect_day_partitions(live.read(unpartitioned).filter(is_expired)) | set(
        map(day_of, pending_folders)
    )
    affected_folders = set(unpartitioned if days else [])
    days |= collect_day_partitions(live.read(candidate_folders).filter(is_expired))
    affected_folders |= {name for name in live_state.base if day_of(name) in days}
    if not affected_folders:
        return

    events = live.read(sorted(affected_folders))
    if pending_folders:
        events = events.exceptAll(archive.read(pending_folders))
    archived_folders = write_by_day(archive, events.filter(is_expired))
    metadata = {"moves": move_count + 1, "moved": pending_folders + archived_folders}
    archive.switch(
        archive_state, archive_state.folders + archived_folders, days, **metadata
    )
    rewritten_folders = write_by_day(
        live, events.filter(~is_expired | F.col("created_at").isNull())
    )
    unchanged_folders = [
        name for name in live_state.folders if name not in affected_folders
    ]
    live.switch(
        live_state, unchanged_folders + rewritten_folders, days, moves=move_count + 1
    )


def find_pending_archive_folders(live: TableState, archive: TableState) -> list[str]:
    """Return archive folders whose rows remain in the live table after an interrupted expiry."""
    is_archive_ahead = archive.notes.get("moves", 0) > live.notes.get("moves", 0)
    return archive.notes["moved"] if is_archive_ahead else []


def build_retention_report(live: Table, archive: Table) -> DataFrame:
    """Return live and archived row counts and the oldest live event time per repository."""
    is_live = F.col("is_live")
    all_events = live.read().withColumn("is_live", F.lit(True))
    all_events = all_events.union(archive.read().withColumn("is_live", F.lit(False)))
    return all_events.groupBy("repo").agg(
        F.count_if(is_live).alias("live_rows"),
        F.count_if(~is_live).alias("archived_rows"),
        F.min(F.when(is_live, F.col("created_at"))).alias("oldest_live_at"),
    )
