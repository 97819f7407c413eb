"""Sketch estimates stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from forgepulse.analytics import queries, sketches
from forgepulse.functions.times import DAY, slot_start
from forgepulse.sources.datasets import read_events
from tests.compare import rows


def collect_non_null_rows(spark, data_dir, *columns):
    return [
        row for row in rows(read_events(spark, data_dir), *columns) if None not in row
    ]


def test_approx_distinct_actors_within_tolerance_at_every_grain(spark, any_data):
    actors_by_period = defaultdict(set)
    for org, actor, created_at in collect_non_null_rows(
        spark, any_data, "org", "actor", "created_at"
    ):
        week_start = created_at.date() - timedelta(days=created_at.weekday())
        for period in (("day", created_at.date()), ("week", week_start), ("all", None)):
            actors_by_period[(org, *period)].add(actor)

    estimates = {
        row[:3]: row[3] for row in rows(queries.approx_distinct_actors(spark, any_data))
    }
    assert estimates.keys() == actors_by_period.keys()
    for period, actors in actors_by_period.items():
        assert estimates[period] == pytest.approx(len(actors), rel=0.05)


def test_sketches_have_bounded_size_and_count_returning_actors_once(spark):
    events_df = spark.range(600_000).select(
        F.lit("acme").alias("org"),
        (F.col("id") % 200_000).cast("string").alias("actor"),
        slot_start(F.col("id") % 3, DAY).alias("created_at"),
    )
    daily_sketches_df = sketches.daily_actor_sketches(events_df)
    assert all(len(row.sketch) < 17_000 for row in daily_sketches_df.collect())
    for row in sketches.distinct_actors(daily_sketches_df).collect():
        assert row.actors == pytest.approx(200_000, rel=0.03)


def test_ingest_lag_quantiles_within_rank_error(spark, any_data):
    timestamps_by_id = defaultdict(list)
    lags_by_day = defaultdict(list)
    for event_id, *timestamps in collect_non_null_rows(
        spark, any_data, "id", "created_at", "inserted_at"
    ):
        timestamps_by_id[event_id].append(timestamps)
    for timestamps in timestamps_by_id.values():
        created_at, inserted_at = map(min, zip(*timestamps))
        lags_by_day[inserted_at.date()].append(
            (inserted_at - created_at) // timedelta(seconds=1)
        )

    daily_stats = rows(queries.approx_ingest_lag(spark, any_data))
    assert [row[0] for row in daily_stats] == sorted(lags_by_day)
    for day, event_count, *quantiles, max_lag in daily_stats:
        sorted_lags = sorted(lags_by_day[day])
        assert (event_count, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.002) * event_count), 1)
            max_rank = min(math.ceil((probability + 0.002) * event_count), event_count)
            assert sorted_lags[min_rank - 1] <= estimate <= sorted_lags[max_rank - 1]


def test_finds_all_heavy_hitters_with_counts_within_tolerance(spark, any_data):
    heavy_hitters = queries.approx_heavy_hitters(spark, any_data).collect()
    for dimension in ("repo", "org", "actor"):
        exact_counts = Counter(
            row[0] for row in collect_non_null_rows(spark, any_data, dimension)
        )
        total = exact_counts.total()
        reported = {
            row.label: row for row in heavy_hitters if row.dimension == dimension
        }
        assert {
            label for label, count in exact_counts.items() if count >= 0.005 * total
        } <= set(reported)
        for label, row in reported.items():
            assert row.total == total and exact_counts[label] >= 0.004 * total
            assert abs(row["count"] - exact_counts[label]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    repo = (
        F.when(bucket < 50, "")
        .when(bucket < 89, "too/rare")
        .otherwise(F.col("id").cast("string"))
    )
    events_df = spark.range(1_000_000, numPartitions=20).select(repo.alias("repo"))
    (heavy_hitter,) = sketches.heavy_hitters(events_df, ["repo"]).collect()
    assert (heavy_hitter.label, heavy_hitter.total) == ("", 1_000_000)
    assert heavy_hitter["count"] == pytest.approx(5000, abs=500)
