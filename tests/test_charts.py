"""Test chart row ordering and that reads do not tune the caller's Spark session."""

import pytest

from forgepulse.operators import queries
from forgepulse.session import PREFERRED_SETTINGS


@pytest.mark.parametrize(
    "chart",
    [
        queries.event_type_counts,
        queries.ref_type_counts,
        queries.ref_type_shares,
        queries.top_orgs,
        queries.top_repos,
    ],
)
def test_chart_rows_are_sorted_by_count_descending(
    spark, sample_data, awkward_data, chart
):
    for data in (sample_data, awkward_data):
        sort_keys = [
            (-row["count"], row[0] is None, row[0])
            for row in chart(spark, data).collect()
        ]
        assert len(sort_keys) > 2 and sort_keys == sorted(sort_keys)


def test_events_per_minute_is_sorted_chronologically(spark, sample_data):
    minutes = [
        row.minute for row in queries.events_per_minute(spark, sample_data).collect()
    ]
    assert len(minutes) > 100 and minutes == sorted(minutes)


def test_reads_do_not_apply_preferred_session_settings(spark, awkward_data):
    session = spark.newSession()
    queries.top_repos(session, awkward_data)
    queries.accept_pages(session, awkward_data)
    assert [session.conf.get(key, None) for key in PREFERRED_SETTINGS] == [None] * 3
