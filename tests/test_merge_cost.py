"""Merges shuffle only the changed rows, not the whole table, even with broadcast joins disabled."""

import pytest
from pyspark.sql import functions as F

from forgepulse.plans.merges import DailyCounts, UniqueEvents
from forgepulse.session import scoped_settings
from tests import builders
from tests.builders import CLOCK
from tests.compare import rows
from tests.shuffles import collect_shuffles, shuffles_of_writes

STORED, REF_BYTES = 20_000, 500


@pytest.fixture
def history(spark):
    """Yield large event rows with unique IDs and repositories, with auto-broadcast disabled."""
    row_id = F.col("id").cast("string")
    columns = {"id": row_id, "repo": row_id, "ref": F.rpad(row_id, REF_BYTES, "x")}
    events = spark.range(STORED).withColumns(columns)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield builders.events(spark, []).unionByName(events, allowMissingColumns=True)


def test_events_without_duplicates_are_not_shuffled(spark, tmp_path, history):
    table = UniqueEvents(spark, str(tmp_path))
    updates = builders.make_flat_batches_df(
        spark, [{"id": event_id, "inserted_at": CLOCK} for event_id in ("7", "new")]
    )
    with shuffles_of_writes() as shuffles:
        table.build(history.union(history.filter(F.col("id").isin("7", "8"))))
        table.merge(updates)
    shuffles += collect_shuffles(table.read())

    assert sum(shuffle.size for shuffle in shuffles) < STORED * REF_BYTES / 4
    change_counts = rows(table.read().groupBy("change").count())
    assert change_counts == [("inserted", 1), ("kept", STORED - 1), ("updated", 1)]


def test_unchanged_daily_counts_are_not_shuffled(spark, tmp_path, history):
    summary = DailyCounts(spark, str(tmp_path))
    summary.build(history)
    with shuffles_of_writes() as shuffles:
        summary.merge(builders.make_flat_batches_df(spark, [{"repo": "7"}]))
    shuffles += collect_shuffles(summary.read())

    assert sum(shuffle.rows for shuffle in shuffles) < STORED / 10
    assert rows(summary.read().filter("count > 1")) == [(None, "7", None, 2)]
    assert summary.read().count() == STORED
