"""Exact distinct counts process a bounded number of values per task, regardless of table size."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from forgepulse.operators import copies, quality, sizing
from tests import builders
from tests.compare import rows
from tests.shuffles import collect_shuffles, shuffles_of_writes

STORED, ROWS_PER_TASK = 60_000, 1000


@pytest.fixture
def events(spark):
    """Yield events for a single repository in two large partitions that each contain every id."""
    columns = {
        "id": (F.col("id") % (STORED // 2)).cast("string"),
        "repo": F.lit("acme/api"),
    }
    source_df = spark.range(STORED, numPartitions=2).withColumns(columns)
    with patch.object(sizing, "ROWS_PER_TASK", ROWS_PER_TASK):
        yield builders.events(spark, []).unionByName(
            source_df, allowMissingColumns=True
        )


def measure_values_per_task(operator, events):
    """Return the operator's result and the maximum values per task on either side of a shuffle."""
    with shuffles_of_writes() as shuffles:
        result_df = operator(events)
    # Skip shuffles that only repartition: their map tasks stream rows without retaining them.
    grouped_shuffles = [
        shuffle for shuffle in shuffles + collect_shuffles(result_df) if shuffle.grouped
    ]
    return result_df, max(
        shuffle.rows / min(shuffle.senders, shuffle.receivers)
        for shuffle in grouped_shuffles
    )


def test_refetch_inflation_bounds_values_per_task(events):
    inflation_df, values_per_task = measure_values_per_task(
        copies.refetch_inflation, events
    )
    assert values_per_task <= 2 * ROWS_PER_TASK
    assert rows(inflation_df) == [("repo", "acme/api", STORED, STORED // 2, 2.0)]


def test_column_profiling_bounds_values_per_task(events):
    profiles_df, values_per_task = measure_values_per_task(
        quality.profile_events, events
    )
    assert values_per_task <= 2 * ROWS_PER_TASK
    assert rows(profiles_df.filter("nulls < total_rows")) == [
        ("id", STORED, 0, STORED // 2, 0, 0, 5),
        ("repo", STORED, 0, 1, 0, 0, 8),
    ]
