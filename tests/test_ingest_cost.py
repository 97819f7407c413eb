"""Ingest cost (job and shuffle counts) and handling of edge-case pages.

The duplicate pages and invalid events are synthetic test data.
"""

from contextlib import contextmanager
from unittest.mock import patch
from uuid import uuid4

from pyspark.sql import functions as F

from forgepulse.operators.pages import assemble_fetches
from forgepulse.plans.ingest import IngestRules, ingest_pages
from forgepulse.plans.store import EventStore
from forgepulse.streaming.ingest import FeedIngest
from tests import builders
from tests.builders import make_page_body, make_page
from tests.compare import rows, values
from tests.shuffles import collect_shuffles

RULES = IngestRules(budget=5)

# The source_ord values are far apart so that a run spans several prefix sum blocks.
EDGE_CASE_PAGES = [
    *[make_page(1, 0, page, make_page_body(page)) for page in (1, 1, 2, 2)],
    *[
        make_page(1, 5000, text=make_page_body(attempt), attempt=attempt)
        for attempt in (1, 4, 2)
    ],
    make_page(1, 10_000, text=make_page_body(1, 7)),
    make_page(2, 0, text=None),
    make_page(2, 1, text=make_page_body(1)),
    make_page(2, 5000, text=make_page_body(1, 7)),
    make_page(2, 10_000, text=make_page_body(1)),
    make_page(3, None, text=make_page_body(1)),
    make_page(None, 0, text=make_page_body(1)),
]


def assert_edge_case_pages_ingested(store):
    event_counts = store.events.read().groupBy("run_id", "source_ord").count()
    assert rows(event_counts) == [(1, 0, 3), (1, 5000, 4), (2, 1, 1)]
    assert rows(
        store.run_log.read(), "run_id", "source_ord", "outcome", "running_total"
    ) == [
        *[(1, 0, "stored", 3), (1, 5000, "stored", 7), (1, 10_000, "over_budget", 7)],
        *[(2, 0, "stored", 0), (2, 1, "stored", 1), (2, 5000, "failed", 1)],
        *[(2, 10_000, "aborted", 1), (3, None, "stored", 1)],
    ]


@contextmanager
def jobs_of(spark):
    """Yield a list filled on exit with the block's Spark job IDs. AQE runs one job per stage."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(job_group))


def test_batch_ingest_reuses_stages_across_report_branches(spark, tmp_path):
    with jobs_of(spark) as job_ids:
        ingest_pages(
            builders.make_pages_df(spark, EDGE_CASE_PAGES),
            EventStore(spark, str(tmp_path)),
            RULES,
        )
    # Three jobs to parse and count, nine to resolve fetch outcomes and two to write the events.
    assert 0 < len(job_ids) <= 14


def test_batch_ingest_handles_empty_input_duplicates_retries_and_nulls(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    assert ingest_pages(builders.make_pages_df(spark, []), store, RULES).isEmpty()
    assert store.events.exists()
    ingest_pages(builders.make_pages_df(spark, EDGE_CASE_PAGES), store, RULES)
    assert_edge_case_pages_ingested(store)


def test_streaming_ingest_shuffles_once_and_balances_run_across_cores(spark, tmp_path):
    single_partition_df = builders.make_pages_df(
        spark, [make_page(1, source_ord) for source_ord in range(2000)]
    ).coalesce(1)
    with patch("forgepulse.streaming.ingest.ingest_pages") as mock_ingest:
        FeedIngest(spark, str(tmp_path)).store(single_partition_df, "batch-0")
    fetches = assemble_fetches(mock_ingest.call_args.args[0])

    assert [shuffle.rows for shuffle in collect_shuffles(fetches)] == [2000]
    partition_sizes = values(fetches.groupBy(F.spark_partition_id()).count(), "count")
    assert max(partition_sizes) < 2 * 2000 / spark.sparkContext.defaultParallelism


def test_streaming_ingest_handles_empty_input_duplicates_retries_and_nulls(
    spark, tmp_path
):
    job = FeedIngest(spark, str(tmp_path), rules=RULES)
    for batch_id, batch in enumerate([EDGE_CASE_PAGES, []]):
        job.store(builders.make_pages_df(spark, batch), f"batch-{batch_id}")
    assert_edge_case_pages_ingested(job.tables)
