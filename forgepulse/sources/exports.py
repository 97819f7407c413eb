"""Exports of the ten event columns to a fixed path, as plain Parquet for any reader.

    export-<write>-*.parquet              data files (unpartitioned layout)
    day=<day>/export-<write>-*.parquet    data files (partitioned by event day)
    _staging/<write>/                     staged files not yet moved into place
    _exports/<n>.json                     commit log of added and replaced files
    _retired/                             replaced files from earlier runs, never deleted

Publishing stages all rows, writes a commit record, and only then swaps the files. A failed write
leaves the export unchanged, and an interrupted swap is completed by the next publish. Unrelated
files in the location are never modified. An export supports only one writer at a time.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from forgepulse.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from forgepulse.sources.days import rebalance_by_day
from forgepulse.sources.folders import Folder
from forgepulse.sources.tables import Table, read_parquet, cast_to_schema
from forgepulse.sources.versions import VersionLog

_EXPORT_FILE_PATTERN = re.compile(r"export-([0-9a-f]{32})-part-.*\.parquet")

# Write ids created by this process. Only their files are deleted when replaced.
_own_writes: set[str] = set()


@dataclass(frozen=True)
class ExportCommit:
    """A commit log entry: the `added` and `replaced` files, plus writer metadata in `notes`."""

    version: int = 0
    write: str = ""
    by_day: bool = False
    added: list[str] = field(default_factory=list)
    replaced: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)

    def staged(self, file: str) -> str:
        """Return the staging path of an added file."""
        return f"_staging/{self.write}/{file.replace(f'export-{self.write}-', '')}"


def parse_write_id(file: str) -> str | None:
    """Return the write id in an export file's name, or None if it is not an export file."""
    match = _EXPORT_FILE_PATTERN.fullmatch(file.rpartition("/")[2])
    return match and match[1]


class Export:
    """A Parquet export at `location`, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)
        self._records = VersionLog(self.root, "_exports")

    def exists(self) -> bool:
        """Return whether the export has at least one commit."""
        return self.root.is_folder() and self._records.newest() > 0

    def latest(self) -> ExportCommit:
        """Return the latest commit, or an empty commit with version 0 if there is none."""
        return ExportCommit(**self._records.read(self._records.newest()))

    def settle(self) -> ExportCommit:
        """Return the latest commit, first completing its file swap if it was interrupted."""
        latest = self.latest()
        if self._is_unfinished(latest):
            self._swap(latest)
        return latest

    def files(self, days: Iterable[str] | None = None) -> list[str]:
        """List the export's published data files, optionally limited to the `days` partitions."""
        names = (
            self.root.children()
            if days is None
            else [f"day={day}" for day in sorted(days)]
        )
        folders = [name for name in names if name.startswith("day=")]
        names += [
            f"{folder}/{name}"
            for folder in folders
            for name in self.root.children(folder)
        ]
        return [name for name in names if parse_write_id(name)]

    def read(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read `files`, or by default the latest snapshot, even if its file swap is incomplete."""
        if files is None:
            latest, files = self.latest(), self.files()
            if self._is_unfinished(latest):
                staged_files = map(latest.staged, set(latest.added) - set(files))
                files = sorted({*files, *staged_files} - set(latest.replaced))
        return read_parquet(
            self.spark, EVENT_SCHEMA, [self.root.uri(file) for file in files]
        )

    def publish(
        self,
        df: DataFrame,
        replaced: Sequence[str] | None = None,
        by_day: bool = False,
        **notes,
    ) -> list[str]:
        """Publish `df` in place of the `replaced` files (default: all); return the new files."""
        previous_commit = self.settle()
        replaced = self.files() if replaced is None else list(replaced)
        staging = self.root.claim("_staging/")
        write_id = staging.removeprefix("_staging/")
        _own_writes.add(write_id)
        try:
            df = cast_to_schema(df, EVENT_SCHEMA)
            writer = (
                rebalance_by_day(df).write.partitionBy("day") if by_day else df.write
            )
            writer.parquet(self.root.uri(staging))
        except Exception:
            self.root.discard_if_own(staging)
            raise
        folders = [f"{day}/" for day in self.root.children(staging)] if by_day else [""]
        added = [
            f"{folder}export-{write_id}-{name}"
            for folder in folders
            for name in self.root.children(f"{staging}/{folder}")
        ]
        commit = ExportCommit(
            previous_commit.version + 1, write_id, by_day, added, replaced, notes
        )
        self._records.create(commit.version, asdict(commit))
        self._swap(commit)
        return added

    def unused_folders(self) -> list[str]:
        """List folders that contain replaced files or uncommitted writes."""
        names = [
            f"{folder}/{name}"
            for folder in ("_retired", "_staging")
            for name in self.root.children(folder)
        ]
        return [name for name in names if name != f"_staging/{self.latest().write}"]

    def _is_unfinished(self, commit: ExportCommit) -> bool:
        return bool(commit.write) and self.root.exists(f"_staging/{commit.write}")

    def _swap(self, commit: ExportCommit) -> None:
        retired_folder = f"_retired/{commit.version:010d}"
        for file in filter(self.root.exists, commit.replaced):
            if parse_write_id(file) in _own_writes:
                self.root.delete_file(file)
            else:
                self.root.rename(file, f"{retired_folder}/{file}.retired")
        for file in commit.added:
            if not self.root.exists(file):
                self.root.rename(commit.staged(file), file)
        for day in {file.partition("/")[0] for file in commit.replaced if "/" in file}:
            if self.root.is_empty_folder(day):
                self.root.rename(day, f"{retired_folder}/emptied/{day}")
        staging = f"_staging/{commit.write}"
        self.root.discard_if_own(staging)
        if self.root.exists(staging):
            self.root.rename(staging, f"{retired_folder}/staging")


def scan_events(spark: SparkSession, location: str) -> DataFrame:
    """Read an export, an event table or plain `*.parquet` files with the declared event schema.

    The file list is resolved at call time, so every use of the result sees the same snapshot. A
    location with no commit and no Parquet files raises an error instead of returning no rows.
    """
    for source in (Export(spark, location), Table(spark, location, EVENT_SCHEMA)):
        if source.exists():
            return source.read()
    df = (
        spark.read.schema(EVENT_SCHEMA)
        .option("pathGlobFilter", "*.parquet")
        .parquet(location)
    )
    if not df.inputFiles():
        raise FileNotFoundError(f"{location} holds no export and no Parquet files")
    return df.select(*EVENT_COLUMNS)
