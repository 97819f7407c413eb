"""Query plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forgepulse.analytics import audiences, stars
from forgepulse.analytics.audiences import related_repos, similar_repos
from forgepulse.analytics.stars import coordinated_stars
from forgepulse.functions.times import time_literal
from forgepulse.operators import queries
from forgepulse.operators.pairs import match_within_groups
from forgepulse.operators.skew import (
    join_lookup,
    top_k_per_group,
    with_previous_value,
    with_exclusive_prefix_sum,
)
from forgepulse.schemas import LONG, schema
from forgepulse.session import scoped_settings
from forgepulse.sources.datasets import read_table
from forgepulse.sources.ledger import RunLedger
from forgepulse.sources.tables import Table
from tests.builders import CLOCK
from tests.compare import get_physical_plan, rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 500).cast("string")
    )
    return spark.range(30_000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize(
    "query, column",
    [
        (queries.event_type_counts, "type"),
        (queries.ref_type_shares, "ref_type"),
        (queries.top_orgs, "org"),
        (queries.top_repos, "repo"),
        (queries.events_per_minute, "created_at"),
        (queries.latest_event_time, "created_at"),
    ],
)
def test_chart_query_uses_column_pruning_and_partial_aggregation(
    spark, sample_data, query, column
):
    plan = get_physical_plan(query(spark, sample_data))
    assert set(re.findall(r"FileScan parquet \[(\w+)#\d+\]", plan)) == {column}
    assert "partial_" in plan


def test_lookback_filter_is_pushed_down_to_scan(spark, sample_data):
    plan = get_physical_plan(queries.recent_events(spark, sample_data))
    assert "GreaterThanOrEqual(created_at,2024-01-29" in plan


@pytest.mark.parametrize(
    "query",
    [
        queries.accept_pages,
        queries.explode_pages,
        queries.normalize_events,
        queries.payload_key_profile,
    ],
)
def test_json_is_parsed_once_without_python_udfs(spark, sample_data, query):
    with scoped_settings(spark, {"spark.sql.debug.maxToStringFields": 1000}):
        plan = get_physical_plan(query(spark, sample_data))
    assert plan.count("parseJson") == 1 and "Python" not in plan


def test_lookup_uses_skew_join_when_too_large_to_broadcast(spark, skewed):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        "spark.sql.shuffle.partitions": 50,
    }
    with scoped_settings(spark, skew_join_settings):
        joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_skipping_finished_runs_does_not_shuffle_pages_by_run(
    spark, tmp_path, sample_data
):
    pages = read_table(spark, sample_data, "feed_pages")
    run_log = Table(spark, f"{tmp_path}/log", schema(run_id=LONG))
    run_log.append(pages.agg(F.percentile_approx("run_id", 0.5).alias("run_id")))
    ledger = RunLedger(Table(spark, f"{tmp_path}/target", run_log.schema), run_log)
    assert "hashpartitioning" not in get_physical_plan(ledger.unfinished(pages))


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_k_per_group(skewed, ["key"], ["id"], 3))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_blockwise_prefix_scans_match_single_window(skewed):
    value = F.when(F.col("id") % 1100 == 0, F.col("id"))
    block = F.floor(F.col("id") / 1000)
    prefix_sum_df = with_exclusive_prefix_sum(
        skewed, "sum", value, ["key"], ["id"], block
    )
    actual_df = with_previous_value(
        prefix_sum_df, "previous", value, ["key"], ["id"], block
    )

    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_columns = (
        "id",
        F.zeroifnull(F.sum(value).over(preceding_window)),
        F.last(value, True).over(preceding_window),
    )
    assert rows(actual_df, "id", "sum", "previous") == rows(skewed, *expected_columns)


def test_large_group_self_join_spreads_all_pairs_across_partitions(spark):
    members = spark.range(600).withColumn("key", F.lit("hot"))
    pairs = match_within_groups(
        members, ["key"], F.col("a.id") < F.col("b.id"), tile_size=50
    )
    partition_sizes = [
        row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == pairs.distinct().count() == 600 * 599 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 4


def _format_name(prefix, number):
    return F.format_string(f"{prefix}%05d", number.cast("int"))


def test_high_degree_actors_do_not_cause_pair_explosion(spark):
    repo_id = F.col("id")
    repo_pair_actors = [_format_name(f"twin{n}-", repo_id / 2) for n in range(4)]
    actors = F.array(F.lit("everywhere"), F.lit("everywhere too"), *repo_pair_actors)
    events = spark.range(50_000).select(
        _format_name("org/repo", repo_id).alias("repo"),
        F.explode(actors).alias("actor"),
    )

    last_repo_matches = related_repos(events).filter("repo = 'org/repo49999'")
    assert rows(last_repo_matches, "rank", "related_repo", "shared") == [
        (1, "org/repo49998", 6),
        *[(i + 2, f"org/repo0000{i}", 2) for i in range(4)],
    ]
    assert rows(similar_repos(events).groupBy("jaccard").count()) == [(1.0, 25_000)]


def test_viral_repos_do_not_cause_pair_explosion(spark):
    actor_id = F.col("id")
    repos = F.array(
        F.lit("viral"), F.lit("viral too"), _format_name("org/repo", actor_id / 2)
    )
    events = spark.range(50_000).select(
        F.lit("WatchEvent").alias("type"),
        _format_name("user", actor_id).alias("actor"),
        F.explode(repos).alias("repo"),
        time_literal(CLOCK).alias("created_at"),
    )
    assert rows(coordinated_stars(events).groupBy("repos").count()) == [(3, 25_000)]


@pytest.fixture
def pairs_made(monkeypatch):
    """Return a function that counts the candidate pairs generated so far."""
    pair_dfs = []

    def match_and_record(*args, **kwargs):
        pair_dfs.append(match_within_groups(*args, **kwargs))
        return pair_dfs[-1]

    for module in (audiences, stars):
        monkeypatch.setattr(module, "match_within_groups", match_and_record)
    return lambda: sum(pairs.count() for pairs in pair_dfs)


def test_many_high_degree_actors_generate_few_candidate_pairs(spark, pairs_made):
    actor_id = F.explode(F.sequence(F.lit(0), F.lit(69))).alias("person")
    events = (
        spark.range(2_000)
        .select("id", actor_id)
        .select(
            _format_name("org/repo", F.col("id") + F.col("person") % 5 * 100).alias(
                "repo"
            ),
            _format_name("user", F.col("person")).alias("actor"),
        )
    )
    assert rows(related_repos(events).groupBy("jaccard").count()) == [(1.0, 2_400 * 5)]
    assert pairs_made() < 1_000


def test_small_audiences_of_high_degree_actors_are_compared_only_if_similar(
    spark, pairs_made
):
    actor_ids = F.array(
        *(F.pmod(F.xxhash64("id", F.lit(n)), F.lit(40)) + 40 * n for n in range(5))
    )
    events = (
        spark.range(10_000)
        .select("id", F.explode(actor_ids).alias("person"))
        .select(
            _format_name("org/repo", F.col("id")).alias("repo"),
            _format_name("user", F.col("person")).alias("actor"),
        )
    )
    match_count = similar_repos(events).count()
    # Over five million pairs share an actor. Those sharing four or five are generated more than once.
    assert 5_000 < match_count <= pairs_made() < 1.5 * match_count


@pytest.mark.parametrize("wide, least_size", [(3, 7), (4, 10), (6, 20)])
def test_actors_common_to_all_repos_do_not_pair_dissimilar_repos(
    spark, pairs_made, wide, least_size
):
    """Repos form pairs with identical audiences of varying size; pairs share only `wide` actors."""
    pair_id = F.floor(F.col("id") / 2)
    position = F.col("place")
    positions = F.explode(F.sequence(F.lit(1), least_size + pair_id % 20)).alias(
        "place"
    )
    actor_id = F.when(position <= wide, position).otherwise(
        (pair_id + 1) * 100 + position
    )
    events = spark.range(4_000).select("id", positions)
    events = events.select(
        _format_name("org/repo", F.col("id")), _format_name("user", actor_id)
    )
    matches = similar_repos(events.toDF("repo", "actor"))
    assert rows(matches.groupBy("jaccard").count()) == [(1.0, 2_000)]
    # Eight million pairs share the high-degree actors. A matching pair is generated once per actor triple.
    assert pairs_made() < 250 * 2_000


@pytest.mark.parametrize("spread_out", [True, False])
def test_uncoordinated_star_bursts_generate_few_candidate_pairs(
    spark, pairs_made, spread_out
):
    """After a burst, actors star two more repos, either days apart or in barely overlapping groups."""
    actor_id = F.col("id")
    day_offsets = (
        [actor_id, -actor_id] if spread_out else [actor_id % 80, F.floor(actor_id / 80)]
    )
    stars_df = spark.range(6_000).select(
        "id", F.posexplode(F.array(F.lit(0), *day_offsets))
    )
    events = stars_df.select(
        F.lit("WatchEvent").alias("type"),
        _format_name("user", actor_id).alias("actor"),
        _format_name("org/repo", F.col("pos")).alias("repo"),
        (time_literal(CLOCK) + F.make_dt_interval(F.col("col").cast("int"))).alias(
            "created_at"
        ),
    )
    assert coordinated_stars(events).isEmpty()
    assert pairs_made() <= 4 * 6_000
