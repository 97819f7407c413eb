"""Replay stored rows through a streaming job to backfill its state or test it."""

from collections.abc import Callable, Collection, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.session import scoped_settings
from forgepulse.sources.folders import Folder
from forgepulse.sources.scratch import scratch_path
from forgepulse.streaming.job import LiveJob

DEFAULT_REPLAY_BATCHES = 3

# Reads a directory as a streaming DataFrame, using the declared schema of its files.
StreamSource = Callable[[SparkSession, str], DataFrame]

_INPUT_BYTES_PER_STATE_PARTITION = 256 * 1024**2


def state_settings(spark: SparkSession, location: str) -> dict[str, int]:
    """Size the state partition count for the input at `location`; it is fixed on the first run."""
    num_partitions = Folder(spark, location).size() // _INPUT_BYTES_PER_STATE_PARTITION
    return {
        "spark.sql.shuffle.partitions": max(
            num_partitions, spark.sparkContext.defaultParallelism
        )
    }


class Replay:
    """Splits `df` into `num_batches` batches of roughly equal size, ordered by the `order` column.

    Rows with the same value share a batch, and rows with a null value go in the first batch.
    """

    def __init__(
        self, df: DataFrame, order: str, num_batches: int = DEFAULT_REPLAY_BATCHES
    ):
        self.spark = df.sparkSession
        self.folder = Folder(self.spark, scratch_path(self.spark, "replay"))
        self.inbox = self.folder.make("inbox")

        quantiles = [i / num_batches for i in range(1, num_batches)] or [1.0]
        bounds = df.agg(F.percentile_approx(order, quantiles, 100)).scalar()
        batch_id = F.array_size(F.filter("_bounds", lambda bound: bound < F.col(order)))
        batched_df = df.withColumn("_bounds", bounds).withColumn(
            "arrival", F.zeroifnull(batch_id)
        )
        batched_df.drop("_bounds").write.parquet(
            self.folder.uri("waiting"), partitionBy="arrival"
        )

    def arrive(self) -> Iterator[str]:
        """Move batches into the inbox directory one at a time, yielding each batch's new URI."""
        for name in sorted(
            self.folder.children("waiting"), key=lambda name: (len(name), name)
        ):
            self.folder.rename(f"waiting/{name}", f"inbox/{name}")
            yield self.folder.uri(f"inbox/{name}")

    def feed(self, jobs: Collection[LiveJob], source: StreamSource) -> None:
        """For each batch, restart all `jobs` on the inbox stream and wait for them to finish."""
        with scoped_settings(
            self.spark, state_settings(self.spark, self.folder.location)
        ):
            for _ in self.arrive():
                stream_df = source(self.spark, self.inbox)
                for query in [job.start(stream_df, refresh=None) for job in jobs]:
                    query.awaitTermination()

    def through(self, job: LiveJob, source: StreamSource) -> DataFrame:
        """Replay all batches through a single job and return its final result."""
        self.feed([job], source)
        return job.read()


def replay_runs(
    pages_df: DataFrame, num_batches: int = DEFAULT_REPLAY_BATCHES
) -> Replay:
    """Build a replay of landed pages, repartitioned by `run_id` so no run spans multiple files."""
    return Replay(pages_df.repartition("run_id"), "run_id", num_batches)
