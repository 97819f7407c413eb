"""Parquet tables with atomic commits.

Spark's `append` and `overwrite` modes leave partial output when a job fails, and `overwrite`
deletes the existing data first. Here every write is staged in a new folder and then published
atomically:

    data/<id>/              staged data, invisible until committed by an append or a rewrite
    waiting/<tag>/          staged data, for a transaction that commits it by tag
    batches/<n>/            an append: the staged folder, renamed to this path
    _tags/<tag>             a pointer to the batch appended with this tag
    _versions/<n>.json      a rewrite: a manifest of the folders that replace all earlier ones

Batches and rewrites are numbered consecutively, so finding the latest needs no directory listing.
A table supports at most one appending job and one rewriting job at a time.
"""

import re
from collections.abc import Collection, Iterable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgepulse.functions.times import convert_timestamps_to_utc
from forgepulse.session import scoped_settings
from forgepulse.sources.folders import Folder
from forgepulse.sources.versions import VersionLog, find_last_consecutive

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def cast_to_schema(df: DataFrame, schema: StructType, *extra_cols: str) -> DataFrame:
    """Cast `df` to `schema`, passing `extra_cols` through. Zoned timestamps become UTC."""
    return convert_timestamps_to_utc(df).select(
        *(F.col(c.name).cast(c.dataType) for c in schema), *extra_cols
    )


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet files or folders, returning an empty DataFrame if `paths` is empty."""
    if not paths:
        return empty_dataframe(spark, schema)
    # Given many paths, Spark runs a listing job that defaults to one task per path.
    with scoped_settings(
        spark, {_LISTING_TASKS: spark.sparkContext.defaultParallelism}
    ):
        return spark.read.schema(schema).parquet(*paths)


def find_merge_start(sizes: Sequence[int]) -> int:
    """Return the index at which compaction should start, given part sizes ordered oldest first.

    Each part before that index is larger than all later parts combined. Merging only the tail
    keeps the part count low, while rewriting a row only when its part doubles in size.
    """
    remaining_size = sum(sizes)
    for index, size in enumerate(sizes):
        remaining_size -= size
        if size <= remaining_size:
            return index
    return len(sizes)


def batch_folders(after: int, last: int) -> list[str]:
    """Return the folders of the batches from `after` (exclusive) to `last` (inclusive)."""
    return [_batch_folder(batch_id) for batch_id in range(after + 1, last + 1)]


def _batch_folder(batch_id: int) -> str:
    return f"batches/{batch_id:010d}"


@dataclass(frozen=True)
class TableState:
    """A table snapshot: the `base` folders of rewrite `version`, which cover the batches up to
    `base_batch`, plus the subsequent batches up to `last_batch`.

    `changed_days` lists the event days modified by that rewrite, or is None if any day may have
    changed. `notes` holds job-specific metadata stored with the snapshot.
    """

    version: int = 0
    base: list[str] = field(default_factory=list)
    base_batch: int = 0
    last_batch: int = 0
    changed_days: list[str] | None = None
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def batches(self) -> list[str]:
        """The batch folders appended since the rewrite."""
        return batch_folders(self.base_batch, self.last_batch)

    @property
    def folders(self) -> list[str]:
        """All folders in the snapshot."""
        return self.base + self.batches


class Table:
    """A table at `location`. It reads as empty until its first write creates it."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.root = Folder(spark, location)
        self._rewrites = VersionLog(self.root, "_versions")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        if not self.root.is_folder():
            return False
        return self.root.exists(_batch_folder(1)) or self._rewrites.newest() > 0

    def state(self) -> TableState:
        """Return the current snapshot: the latest rewrite plus the batches appended since."""
        base = TableState(**self._rewrites.read(self._rewrites.newest()))
        last_batch = find_last_consecutive(
            lambda n: self.root.exists(_batch_folder(n)), base.last_batch
        )
        return replace(base, last_batch=last_batch)

    def days_changed(self, after: int, version: int) -> set[str] | None:
        """Return the days changed by rewrites in the range (after, version], or None if unknown."""
        days = [
            self._rewrites.read(n)["changed_days"]
            for n in range(after + 1, version + 1)
        ]
        return None if None in days else set().union(*days)

    def find(self, tag: str) -> str | None:
        """Return the batch folder committed with `tag`, if any, even if it was later deleted."""
        if not re.fullmatch(r"\w[\w.-]*", tag):
            raise ValueError(
                f"a tag may hold letters, digits, dots and dashes, not {tag!r}"
            )
        if self.root.exists(f"_tags/{tag}"):
            return self.root.read_text(f"_tags/{tag}")
        latest_folder = _batch_folder(self.state().last_batch)
        return latest_folder if self._tag_of(latest_folder) == tag else None

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given folders. Later commits are not visible."""
        folders = self.state().folders if folders is None else folders
        return read_parquet(
            self.spark, self.schema, [self.root.uri(name) for name in folders]
        )

    def folders_holding(self, state: TableState, files: Iterable[str]) -> set[str]:
        """Return the folders of `state` that contain `files`, given as `_metadata` file paths."""
        folders_by_uri = {self.root.uri(name): name for name in state.folders}

        def find_containing_folder(path: str) -> str:
            return folders_by_uri.get(path) or find_containing_folder(
                path[: path.rindex("/")]
            )

        return {find_containing_folder(unquote(file)) for file in files}

    def follow(self, snapshot: TableState) -> DataFrame:
        """Stream the rows in `snapshot` and all later appends, each exactly once.

        Later rewrites are ignored. A restarted stream must use its original `snapshot`.
        """
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        reader = reader.option("pathGlobFilter", "*.parquet")
        batch_id = F.regexp_extract(
            "_metadata.file_path", r"/batches/(\d+)/[^/]*$", 1
        ).cast("long")
        appended = reader.parquet(self.root.make("batches")).filter(
            batch_id > snapshot.base_batch
        )

        # Globs allow these paths to be single files, or to be missing when the stream restarts.
        managed = [
            folder for folder in snapshot.base if self.root.uri(folder) != folder
        ]
        globs = [
            folder.rsplit("/", 1)
            for folder in snapshot.base
            if self.root.uri(folder) == folder
        ]
        globs += [(self.root.location, ",".join(managed))] if managed else []
        base_streams = [
            reader.parquet(f"{parent}/{{{names}}}") for parent, names in globs
        ]
        return reduce(
            DataFrame.union, base_streams, appended.select(*self.schema.names)
        )

    def write(
        self,
        df: DataFrame,
        tag: str | None = None,
        partition_by: Sequence[str] = (),
        **options,
    ) -> str:
        """Stage `df` in a new, uncommitted folder and return the folder name."""
        folder = f"waiting/{tag}" if tag else self.root.claim("data/")
        writer = cast_to_schema(df, self.schema, *partition_by).write.options(**options)
        writer.parquet(self.root.uri(folder), partitionBy=list(partition_by))
        return folder

    def commit(self, folder: str, tag: str | None = None) -> str:
        """Commit a staged folder as the next batch, once per `tag`, and return the batch folder."""
        if tag and (existing_folder := self.find(tag)):
            return existing_folder
        last_batch = self.state().last_batch
        # The tag file moves with the folder, in case the job fails before the tag is indexed.
        self._note_tag(_batch_folder(last_batch))
        if tag and self._tag_of(folder) is None:
            self.root.create_text(f"{folder}/_tag", tag)
        self.root.rename(folder, _batch_folder(last_batch + 1))
        self._note_tag(_batch_folder(last_batch + 1))
        return _batch_folder(last_batch + 1)

    def commit_waiting(self, primary_table: "Table") -> None:
        """Commit the staged folders whose tags have been committed to `primary_table`."""
        for tag in self.root.children("waiting"):
            if primary_table.find(tag):
                self.commit(f"waiting/{tag}", tag)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append `df` unless `tag` is already committed, which makes tagged retries idempotent."""
        if tag is None or self.find(tag) is None:
            self.commit(self.write(df), tag)

    def append_missing(self, df: DataFrame) -> None:
        """Append only the rows of `df` not already in the table, so retries are idempotent."""
        if folders := self.state().folders:
            df = df.select(*self.schema.names).exceptAll(self.read(folders))
        staged_folder = self.write(df)
        if self.read([staged_folder]).isEmpty():
            self.root.discard_if_own(staged_folder)
        else:
            self.commit(staged_folder)

    def switch(
        self,
        state: TableState,
        folders: Sequence[str],
        changed_days: Collection[str] | None = None,
        **notes: Any,
    ) -> None:
        """Atomically replace the folders of `state` with `folders`, preserving later appends.

        Raises `FileExistsError` if another job has rewritten the table since `state` was read.
        """
        new_state = replace(
            state,
            version=state.version + 1,
            base=list(folders),
            base_batch=state.last_batch,
            changed_days=None if changed_days is None else sorted(changed_days),
            notes=state.notes | notes,
        )
        # Index the latest tag first: superseded batches may be deleted along with their tag files.
        self._note_tag(_batch_folder(state.last_batch))
        self._rewrites.create(new_state.version, asdict(new_state))

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the table with `df`. Readers see the old data until the write is committed."""
        self.switch(self.state(), [self.write(df)], **notes)

    def adopt(self, location: str) -> None:
        """Register external Parquet files, or another table's files, in place without copying."""
        source = Table(self.spark, location, self.schema)
        state = self.state()
        folders = map(
            source.root.uri, source.state().folders if source.exists() else [""]
        )
        if new := [folder for folder in folders if folder not in state.folders]:
            self.switch(
                state, state.folders + new, adopted=state.notes.get("adopted", []) + new
            )

    def released_sources(self) -> list[str]:
        """Return the locations registered by `adopt` that are superseded but still exist."""
        state = self.state()
        superseded = set(state.notes.get("adopted", [])) - set(state.folders)
        return sorted(filter(self.root.exists, superseded))

    def unused_folders(self, spare_newest: bool = True) -> list[str]:
        """Return the folders that were superseded by a rewrite or never committed.

        The latest batch is excluded by default, since a streaming job may not have read it yet.
        """
        parents = ("data", "waiting", "batches")
        folders = [
            f"{parent}/{name}"
            for parent in parents
            for name in self.root.children(parent)
        ]
        return self._unused(folders, spare_newest)

    def discard_own_unused(self, spare_newest: bool = True) -> None:
        """Delete the unused folders written by this instance, leaving those of other runs."""
        for folder in self._unused(self.root.claimed(), spare_newest):
            self.root.discard_if_own(folder)

    def _unused(self, folders: Sequence[str], spare_newest: bool) -> list[str]:
        """Return the unreferenced `folders`, plus superseded day partitions within the rest."""
        state = self.state()
        used = set(state.folders)
        if spare_newest:
            used.add(_batch_folder(state.last_batch))
        partitioned = {folder.rpartition("/")[0] for folder in used}.intersection(
            folders
        )
        days = {
            f"{folder}/{day}"
            for folder in partitioned
            for day in self.root.children(folder)
        }
        return sorted({*folders, *days} - partitioned - used)

    def _tag_of(self, folder: str) -> str | None:
        return (
            self.root.read_text(f"{folder}/_tag")
            if self.root.exists(f"{folder}/_tag")
            else None
        )

    def _note_tag(self, batch_folder: str) -> None:
        if (tag := self._tag_of(batch_folder)) and not self.root.exists(f"_tags/{tag}"):
            # An appending job and a rewriting job may race to create this file.
            with suppress(FileExistsError):
                self.root.create_text(f"_tags/{tag}", batch_folder)
