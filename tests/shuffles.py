"""Collect shuffle metrics from a job's executed physical plans."""

from contextlib import contextmanager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


class Shuffle(NamedTuple):
    rows: int
    size: int
    senders: int
    receivers: int
    grouped: bool


def collect_shuffles(df):
    """Execute `df` and return the metrics for each shuffle."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return list(_iter_shuffles(execution.executedPlan()))


@contextmanager
def shuffles_of_writes():
    """Yield a list that collects shuffle metrics for every Parquet write inside the block."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, *args, **kwargs):
        shuffles.extend(collect_shuffles(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", measure_and_write):
        yield shuffles


def _iter_shuffles(node):
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleExchangeExec":
        metrics = (
            node.metrics().apply(key).value()
            for key in ("shuffleRecordsWritten", "dataSize")
        )
        is_aggregated = "Aggregate" in node.child().toString().splitlines()[0]
        yield Shuffle(*metrics, node.numMappers(), node.numPartitions(), is_aggregated)
    if node_type == "AdaptiveSparkPlanExec":
        children = [node.executedPlan()]
    elif node_type.endswith("QueryStageExec"):
        children = [node.plan()]
    else:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
    for child in children:
        yield from _iter_shuffles(child)
