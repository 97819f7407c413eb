"""Right-to-be-forgotten erasure of accounts from an event store and its export.

Erased rows are invisible to all readers once the job ends. The underlying files are deleted only
if the same run wrote them; `find_obsolete_paths` lists the rest for their owner to clean up. Landed
pages, malformed lines and streaming job state are not covered.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.times import event_day
from forgepulse.functions.variants import document_value, string_value, with_parsed_json
from forgepulse.plans.export import refresh_export
from forgepulse.plans.store import EventStore
from forgepulse.plans.upkeep import find_pending_archive_folders
from forgepulse.sources.days import day_partition_value, write_by_day
from forgepulse.sources.exports import Export
from forgepulse.sources.scratch import materialize
from forgepulse.sources.tables import Table

log = logging.getLogger(__name__)


def erase_accounts(
    requests: DataFrame, store: EventStore, export: str | None = None
) -> DataFrame:
    """Delete all events of the accounts in the `actor` column of `requests`, which can be any size.

    Stored events are matched on `actor`, and raw or rejected events on the JSON string at
    `actor.login`. Logins must match exactly; rows without a login are retained, as are duplicates
    of other rows. Only folders with matching rows are rewritten, and each table is updated
    atomically. An interruption therefore loses no data, a rerun completes the job, and further
    reruns are no-ops.

    Returns `kept_rows` (as read back) and this run's `erased_rows` for each `store` and `repo`.
    """
    if find_pending_archive_folders(store.events.state(), store.archive.state()):
        raise RuntimeError("an expiry was cut short; run it again before erasing")
    store.ledger.finish()
    accounts_df = requests.select(F.col("actor").alias("account")).dropna().distinct()
    accounts_df = materialize(accounts_df, "requests")
    counts_before_df = materialize(_count_rows_by_store(store, export), "rows-before")

    for table in _tables(store).values():
        _erase_from(table, accounts_df)
    if export:
        refresh_export(store.events, export)
    for table in _tables(store).values():
        table.discard_own_unused(spare_newest=False)
    if obsolete_paths := find_obsolete_paths(store, export):
        log.warning(
            "Erased rows may stay on disk until these are cleared: %s", obsolete_paths
        )

    counts_after_df = _count_rows_by_store(store, export).withColumnRenamed(
        "count", "kept"
    )
    retained_count = F.zeroifnull(F.sum("kept"))
    return (
        counts_before_df.unionByName(counts_after_df, allowMissingColumns=True)
        .groupBy("store", "repo")
        .agg(
            retained_count.alias("kept_rows"),
            F.greatest(F.sum("count") - retained_count, F.lit(0)).alias("erased_rows"),
        )
    )


def find_obsolete_paths(store: EventStore, export: str | None = None) -> list[str]:
    """Return unreferenced paths that may still contain erased rows: superseded or orphaned
    folders, and external history sources that have since been copied."""
    candidates = [
        (
            table.root,
            table.unused_folders(spare_newest=False) + table.released_sources(),
        )
        for table in _tables(store).values()
    ]
    if export:
        export_dataset = Export(store.events.spark, export)
        candidates.append((export_dataset.root, export_dataset.unused_folders()))
    return [
        root.uri(path)
        for root, paths in candidates
        for path in paths
        if root.size(path)
    ]


def _tables(store: EventStore) -> dict[str, Table]:
    return {
        "table": store.events,
        "archive": store.archive,
        "raw": store.raw_events,
        "rejected": store.rejected_events,
    }


def _erase_from(table: Table, accounts_df: DataFrame) -> None:
    state = table.state()
    is_flat = "actor" in table.schema.names
    if not state.folders:
        return
    matched_df = _with_account(table, state.folders).join(
        accounts_df, "account", "left_semi"
    )
    days = F.collect_set(day_partition_value(event_day())) if is_flat else F.array()
    # Safe to collect: at most one row per file already listed by the scan.
    affected_files = matched_df.groupBy("file").agg(days.alias("days")).collect()
    affected_folders = table.folders_holding(
        state, (row.file for row in affected_files)
    )
    if not affected_folders:
        return

    retained_df = _with_account(table, sorted(affected_folders)).join(
        accounts_df, "account", "left_anti"
    )
    new_folders = (
        write_by_day(table, retained_df) if is_flat else [table.write(retained_df)]
    )
    unchanged_folders = [
        folder for folder in state.folders if folder not in affected_folders
    ]
    table.switch(
        state,
        unchanged_folders + new_folders,
        {day for row in affected_files for day in row.days},
    )


def _with_account(table: Table, folders: Sequence[str]) -> DataFrame:
    df = table.read(folders).withColumn("file", F.col("_metadata.file_path"))
    if "actor" in df.columns:
        return df.withColumn("account", F.col("actor"))
    login = string_value(document_value(".actor.login"))
    return with_parsed_json(df, F.col("event_json")).withColumn("account", login)


def _count_rows_by_store(store: EventStore, export: str | None) -> DataFrame:
    def select_store_and_repo(name: str, df: DataFrame) -> DataFrame:
        repo_col = "repo" if "repo" in df.columns else "source_repo"
        return df.select(F.lit(name).alias("store"), F.col(repo_col).alias("repo"))

    datasets = _tables(store) | (
        {"export": Export(store.events.spark, export)} if export else {}
    )
    repo_dfs = (
        select_store_and_repo(name, dataset.read())
        for name, dataset in datasets.items()
    )
    return reduce(DataFrame.union, repo_dfs).groupBy("store", "repo").count()
