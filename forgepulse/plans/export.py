"""Parquet export of the ten event columns, stored separately from the event table.

Any Parquet reader can open it. See `sources.exports` for how it is replaced.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.times import event_day
from forgepulse.operators.quality import find_mismatched_rows
from forgepulse.schemas import EVENT_COLUMNS
from forgepulse.sources.days import day_partition_value, day_of, collect_day_partitions
from forgepulse.sources.exports import Export, ExportCommit, scan_events, parse_write_id
from forgepulse.sources.tables import Table, TableState, batch_folders, find_merge_start

# Number of refreshes between compactions of an unpartitioned export's newer files.
MERGE_EVERY = 16

# SQL functions and the logical plan node that allow arbitrary code execution.
_UNSAFE_CALLS = ("java_method", "reflect", "try_reflect")
_SCRIPT_NODE = (
    '"class":"org.apache.spark.sql.catalyst.plans.logical.ScriptTransformation"'
)


class UnsafeQueryError(ValueError):
    """Raised when a user-supplied query would call Java methods or run a script."""


def export_snapshot(events_df: DataFrame, location: str, by_day: bool = False) -> None:
    """Overwrite the entire export with `events_df`."""
    Export(events_df.sparkSession, location).publish(events_df, by_day=by_day)


def refresh_export(source: Table, location: str, by_day: bool = False) -> list[str]:
    """Sync the export with `source` and return the files written.

    If the table has only had appends since the last refresh, only the new batches are copied.
    Once refreshed with `by_day`, the export stays partitioned by event day, and only partitions
    with added or deleted rows are rewritten. An unpartitioned export is fully rewritten after
    deletes. A refresh without changes is a no-op.
    """
    export = Export(source.spark, location)
    if export.root.location == source.root.location:
        raise ValueError("the export needs a location apart from the table's")
    state = source.state()
    last_commit = export.settle()
    by_day = by_day or last_commit.by_day
    lineage = {
        "table": source.root.location,
        "version": state.version,
        "batch": state.last_batch,
    }

    new_batches, changed_days = _changes_since(last_commit, source, state)
    if (
        changed_days is None
        or by_day != last_commit.by_day
        or (changed_days and not by_day)
    ):
        return export.publish(source.read(state.folders), by_day=by_day, **lineage)
    if not new_batches and not changed_days:
        return []
    df = source.read(new_batches).select(*EVENT_COLUMNS)
    files_to_rewrite = (
        export.files(collect_day_partitions(df) - changed_days)
        if by_day
        else _files_to_merge(export, last_commit)
    )
    if changed_days:
        is_changed_day = day_partition_value(event_day()).isin(*changed_days)
        current_df = source.read(
            [
                folder
                for folder in state.folders
                if day_of(folder) in (*changed_days, None)
            ]
        )
        df = df.filter(~is_changed_day).union(
            current_df.select(*EVENT_COLUMNS).filter(is_changed_day)
        )
    if files_to_rewrite:
        df = export.read(files_to_rewrite).union(df)
        df = df if by_day else df.hint("rebalance")
    return export.publish(
        df, files_to_rewrite + export.files(changed_days), by_day, **lineage
    )


def _changes_since(
    last_commit: ExportCommit, source: Table, state: TableState
) -> tuple[list[str], set[str] | None]:
    """Return the batches appended and days changed since `last_commit`; `([], None)` if unknown."""
    if last_commit.notes.get("table") != source.root.location:
        return [], None
    exported_batch = last_commit.notes["batch"]
    exported_version = last_commit.notes["version"]
    has_missing_batches = not all(
        map(source.root.exists, batch_folders(exported_batch, state.base_batch))
    )
    if (
        has_missing_batches
        or exported_batch > state.last_batch
        or exported_version > state.version
    ):
        return [], None
    return batch_folders(exported_batch, state.last_batch), source.days_changed(
        exported_version, state.version
    )


def _files_to_merge(export: Export, last_commit: ExportCommit) -> list[str]:
    if last_commit.version % MERGE_EVERY:
        return []
    files_by_write = defaultdict(list)
    for file in export.files():
        files_by_write[parse_write_id(file)].append(file)
    writes_by_size = sorted(
        (-sum(map(export.root.size, files)), files) for files in files_by_write.values()
    )
    merge_start = find_merge_start([-neg_size for neg_size, _ in writes_by_size])
    return [file for _, files in writes_by_size[merge_start:] for file in files]


def build_refresh_report(
    location: str, new_rows_df: DataFrame, written_files: Sequence[str]
) -> DataFrame:
    """Summarize each day of a day-partitioned export after a refresh that added `new_rows_df`.

    `count` comes from reading the export back, and `rewritten` from `written_files`.
    """
    exported_df = scan_events(new_rows_df.sparkSession, location)
    rewritten_days = sorted(
        {file.partition("/")[0].removeprefix("day=") for file in written_files}
    )
    combined_df = exported_df.select(event_day(), F.lit(False).alias("is_new")).union(
        new_rows_df.select(event_day(), F.lit(True))
    )
    return combined_df.groupBy("day").agg(
        F.count_if(~F.col("is_new")).alias("count"),
        F.count_if("is_new").alias("new_rows"),
        day_partition_value(F.col("day")).isin(rewritten_days).alias("rewritten"),
    )


def query_snapshot(
    spark: SparkSession,
    location: str,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run user-supplied SQL with the export as the `events` view, binding `:name` to `parameters`.

    The SQL is wrapped in parentheses, where Spark's grammar allows only a query, so a statement
    that writes data or changes settings raises `ParseException`. A query that would call Java
    methods or run a script raises `UnsafeQueryError`. The query can still read anything the
    session can.
    """
    # Resolve the query in a cloned session with the unsafe functions unregistered.
    restricted_spark = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    registry = restricted_spark._jsparkSession.sessionState().functionRegistry()
    for name in _UNSAFE_CALLS:
        registry.dropFunction(
            spark._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(name)
        )
    scan_events(restricted_spark, location).createOrReplaceTempView("events")
    try:
        result_df = restricted_spark.sql(
            f"(\n{sql.strip().rstrip(';')}\n)", args=dict(parameters or {})
        )
    except AnalysisException as error:
        routine_name = (error.getMessageParameters() or {}).get("routineName", "")
        if routine_name.rpartition(".")[2].strip("`").lower() in _UNSAFE_CALLS:
            raise UnsafeQueryError(f"a query may not call {routine_name}") from None
        raise
    if _SCRIPT_NODE in result_df._jdf.queryExecution().analyzed().toJSON():
        raise UnsafeQueryError("a query may not start a script")
    return result_df


def audit_snapshot(events_df: DataFrame, location: str) -> DataFrame:
    """Reconcile the export at `location` with `events_df` and return any missing or extra rows."""
    return find_mismatched_rows(
        events_df, scan_events(events_df.sparkSession, location)
    )
