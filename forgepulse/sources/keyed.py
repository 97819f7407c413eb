"""Upserts into a Parquet table, with cost proportional to the change rather than the table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgepulse import schemas
from forgepulse.operators.sieve import split_by_bloom_filter
from forgepulse.operators.skew import join_lookup
from forgepulse.sources.tables import Table, find_merge_start


class KeyedTable:
    """A merge-on-read table with one row per key. Key comparison is null-safe.

    An upsert appends only the changed rows, and reads return the latest revision of each key.
    Deltas are compacted every `fold_after` upserts to keep reads cheap. The base data is
    rewritten only once the deltas have grown to its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
        fold_after: int = 32,
    ):
        self.table = Table(
            spark, location, schemas.schema(schema, revision=schemas.LONG)
        )
        self.keys = list(keys)
        self.fold_after = fold_after

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current_rows(self.table.state().folders).drop("revision")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must have unique keys."""
        self.table.replace(df.withColumn("revision", F.lit(0)))

    def upsert(self, df: DataFrame, tag: str | None = None) -> None:
        """Insert or update rows by key. `df` must have unique keys."""
        revision = self.table.state().last_batch + 1
        self.table.append(df.withColumn("revision", F.lit(revision)), tag)
        if revision % self.fold_after == 0:
            self.fold()

    def fold(self) -> None:
        """Compact the newer folders into one, dropping rows superseded by upserts."""
        state = self.table.state()
        folders = state.folders
        start = find_merge_start([self.table.root.size(folder) for folder in folders])
        if folders[start:]:
            # Folders superseded by the previous compaction have had no new readers since then.
            self.table.discard_own_unused()
            merged = self.table.write(
                self._current_rows(folders[start:]).hint("rebalance")
            )
            self.table.switch(state, [*folders[:start], merged])

    def _current_rows(self, folders: Sequence[str]) -> DataFrame:
        if len(folders) <= 1:
            return self.table.read(folders)
        base = self.table.read(folders[:1])
        deltas = self.table.read(folders[1:])
        latest_row = F.max_by(F.struct(*deltas.columns), "revision").alias("row")
        upserts = deltas.groupBy(*self.keys).agg(latest_row).select("row.*")
        # Prefilter to avoid shuffling all of `base` when the deltas are too large to broadcast.
        candidates, unmatched = split_by_bloom_filter(base, deltas, self.keys)
        delta_keys = deltas.select(*self.keys, F.lit(True).alias("_replaced"))
        retained = join_lookup(candidates, delta_keys, self.keys, "left").filter(
            F.col("_replaced").isNull()
        )
        return unmatched.unionByName(retained.drop("_replaced")).unionByName(upserts)
