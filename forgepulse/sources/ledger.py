"""A durable log of the runs loaded into a table, used to prevent duplicate loads."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.session import cached
from forgepulse.sources.scratch import materialize
from forgepulse.sources.tables import Table, find_merge_start

MAX_LOG_FOLDERS = 32


class RunLedger:
    """Keeps `log`, a table with a `run_id` column, consistent with the appends to `target`.

    Each `delivery` transaction stages its log entries and side outputs, appends to the target, and
    then commits the staged writes. If it fails before the append, nothing is visible and its runs
    are reprocessed. If it fails after, the next start finds its tag in the target and commits the
    staged writes.
    """

    def __init__(self, target: Table, log: Table, side_outputs: Sequence[Table] = ()):
        self.target = target
        self.log = log
        self.side_outputs = side_outputs

    def unfinished(self, df: DataFrame) -> DataFrame | None:
        """Return the rows of `df` whose runs are not in the target yet, or None if all are."""
        self.finish()
        folders = self.log.state().folders
        if not folders:
            return df

        with cached(df.select("run_id").distinct()) as runs:
            # The log is sorted by run ID, so this lower bound skips the files of earlier runs.
            min_run_id = runs.agg(F.min("run_id")).first()[0]
            loaded_runs = self.log.read(folders).filter(F.col("run_id") >= min_run_id)
            loaded_runs = loaded_runs.select(
                "run_id", F.lit(True).alias("done")
            ).distinct()
            new_run_id = F.when(F.col("done").isNull(), F.col("run_id"))
            aggs = F.min(new_run_id), F.max(new_run_id), F.count("done")
            first, last, loaded_count = (
                runs.join(loaded_runs, "run_id", "left").agg(*aggs).first()
            )
        if first is None:
            return None
        if loaded_count == 0:
            return df
        # The range filter is pushed down to both scans, skipping the files of old runs. The loaded
        # runs in range are materialized for size statistics: if few, `df` needs no shuffle by run.
        in_range = F.col("run_id").between(first, last)
        loaded_runs = materialize(loaded_runs.filter(in_range), "finished-runs")
        return df.filter(in_range).join(loaded_runs, "run_id", "left_anti")

    @contextmanager
    def delivery(self) -> Iterator[str]:
        """Yield a transaction tag. Use it to `write` the log and side outputs, then to `append`."""
        tag = uuid4().hex
        yield tag
        self.finish()
        self._consolidate_log()

    def finish(self) -> None:
        """Commit the staged writes of transactions that have appended to the target."""
        for table in (*self.side_outputs, self.log):
            table.commit_waiting(self.target)

    def _consolidate_log(self) -> None:
        """Compact the log when it has too many folders, since it is read on every start."""
        state = self.log.state()
        if len(state.folders) > MAX_LOG_FOLDERS:
            start = find_merge_start(
                [self.log.root.size(folder) for folder in state.folders]
            )
            start = min(start, len(state.base), MAX_LOG_FOLDERS - 1)
            merged = self.log.write(
                self.log.read(state.folders[start:]).orderBy("run_id")
            )
            self.log.switch(state, [*state.folders[:start], merged], changed_days=())
