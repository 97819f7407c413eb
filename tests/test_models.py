"""The models beat their baselines on holdout data, with no leakage into training."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgepulse.models import queries
from forgepulse.models.accounts import detect_bots, predict_actor_return
from forgepulse.models.clusters import cluster_repos
from forgepulse.models.forecast import forecast_activity
from forgepulse.models.recommend import generate_cohort_candidates, recommend_repos
from forgepulse.sources.datasets import read_events
from tests import builders
from tests.builders import CLOCK, parse_timestamp
from tests.compare import assert_same_rows, rows, values

CUTOFF = parse_timestamp("2024-01-17")
BEFORE_CUTOFF = "created_at < TIMESTAMP_NTZ '2024-01-17'"
HUMAN_ACTOR_FILTER = "actor <> '' AND NOT contains(lower(actor), '[bot]')"


@pytest.fixture
def history(spark, sample_data):
    return read_events(spark, sample_data)


def area_under_roc(predictions):
    positive_scores = np.array([score for _, label, score in predictions if label])[
        :, None
    ]
    negative_scores = np.array([score for _, label, score in predictions if not label])
    return (
        np.mean(positive_scores > negative_scores)
        + np.mean(positive_scores == negative_scores) / 2
    )


def test_detects_bots_from_behavioural_features_only(history):
    result = detect_bots(history)
    predictions = rows(result.rows)
    assert [row[0] for row in predictions] == sorted(
        set(values(history, "actor")) - {None}
    )
    assert area_under_roc(predictions) >= 0.8
    assert result.report.first().area_under_roc == pytest.approx(
        area_under_roc(predictions), abs=0.01
    )
    assert 8 < result.report.first().iterations < 50

    renamed_predictions = rows(
        detect_bots(history.withColumn("actor", F.concat(F.lit("x"), "actor"))).rows
    )
    assert [row[2] for row in renamed_predictions] == pytest.approx(
        [row[2] for row in predictions], abs=1e-6
    )


def test_predicts_actor_return_without_target_leakage(spark, history):
    predictions = rows(predict_actor_return(history, CUTOFF).rows)
    known_actors = set(
        values(history.filter(f"{HUMAN_ACTOR_FILTER} AND {BEFORE_CUTOFF}"), "actor")
    )
    returning_actors = {
        actor
        for actor, created_at in rows(history, "actor", "created_at")
        if in_holdout_window(created_at)
    }
    assert [row[:2] for row in predictions] == [
        (actor, actor in returning_actors) for actor in sorted(known_actors)
    ]
    assert area_under_roc(predictions) >= 0.7

    actor, _, score = next(row for row in predictions if not row[1])
    holdout_events = builders.events(
        spark, [{"actor": actor, "created_at": CUTOFF}] * 50
    )
    rescored_df = predict_actor_return(history.union(holdout_events), CUTOFF).rows
    assert rows(rescored_df.filter(F.col("actor") == actor)) == [
        (actor, True, pytest.approx(score))
    ]


def in_holdout_window(timestamp):
    return timestamp is not None and CUTOFF <= timestamp < CLOCK


def test_single_class_input_gives_constant_score(spark):
    result = detect_bots(builders.events(spark, [{"actor": "amy"}, {"actor": ""}, {}]))
    assert rows(result.rows) == [("", False, 0.5), ("amy", False, 0.5)]
    assert result.report.first().area_under_roc is None


def clustering_cost(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def plain_k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(100):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
        )
    return clustering_cost(points, labels)


def test_clustering_cost_is_close_to_best_of_ten_k_means_runs(history):
    result = cluster_repos(history)
    repos = result.rows.collect()
    points = np.array([row.mix for row in repos])
    labels = np.array([row.cluster for row in repos])
    assert points.sum(axis=1) == pytest.approx(1) and set(labels) == {0, 1, 2, 3}
    best_cost = min(plain_k_means_cost(points, seed) for seed in range(10))
    assert clustering_cost(points, labels) <= 1.25 * best_cost
    for row in result.report.collect():
        assert row.mean_mix == pytest.approx(points[labels == row.cluster].mean(axis=0))


@pytest.mark.parametrize("distinct_mixes", [2, 4, 5])
def test_rare_event_mixes_populate_remaining_clusters(spark, distinct_mixes):
    push_counts = [0] * 200 + list(range(1, distinct_mixes))
    events = [
        {
            "repo": f"org/repo{repo}",
            "type": "PushEvent" if i < push_count else "ForkEvent",
        }
        for repo, push_count in enumerate(push_counts)
        for i in range(20)
    ]
    repos = cluster_repos(
        builders.events(spark, [*events, {"repo": "small", "type": ""}])
    ).rows
    assignments = {(tuple(row.mix), row.cluster) for row in repos.collect()}
    assert {mix for mix, _ in assignments} == {
        (n / 20, 0, 0, 0, 0, (20 - n) / 20) for n in push_counts
    }
    assert len(assignments) == distinct_mixes
    assert {cluster for _, cluster in assignments} == set(range(min(distinct_mixes, 4)))


def test_forecast_beats_hourly_mean_without_holdout_leakage(history):
    cutoff = parse_timestamp("2024-01-24")
    unique_events = {
        (event_type, created_at.replace(minute=0, second=0, microsecond=0), event_id)
        for event_type, created_at, event_id in history.select(
            "type", "created_at", "id"
        )
        .dropna()
        .collect()
    }
    actuals = Counter(row[:2] for row in unique_events)
    train_counts = Counter(
        event_type
        for event_type, hour, _ in unique_events
        if cutoff - timedelta(28) <= hour < cutoff
    )

    result = forecast_activity(history, cutoff)
    forecasts = result.rows.collect()
    assert len(forecasts) == 168 * len(train_counts)
    assert all(
        row.actual == actuals[row.type, row.hour] and row.forecast >= 0
        for row in forecasts
    )
    rmse = np.sqrt(np.mean([(row.forecast - row.actual) ** 2 for row in forecasts]))
    baseline_rmse = np.sqrt(
        np.mean([(train_counts[row.type] / 672 - row.actual) ** 2 for row in forecasts])
    )
    assert tuple(result.report.first()) == pytest.approx((rmse, baseline_rmse))
    assert rmse < baseline_rmse

    train_only_result = forecast_activity(
        history.filter("created_at < TIMESTAMP_NTZ '2024-01-24'"), cutoff
    )
    assert_same_rows(
        rows(train_only_result.rows.drop("actual")), rows(result.rows.drop("actual"))
    )


def test_forecast_beats_baseline_by_15_percent_on_large_sample(
    spark, large_sample_data
):
    report = forecast_activity(
        read_events(spark, large_sample_data), parse_timestamp("2024-01-24")
    ).report
    rmse, baseline_rmse = report.first()
    assert rmse <= 0.85 * baseline_rmse


def test_recommendations_exclude_seen_repos_and_beat_popularity_baseline(history):
    interactions = history.filter(f"{HUMAN_ACTOR_FILTER} AND repo IS NOT NULL")
    train_pairs = set(rows(interactions.filter(BEFORE_CUTOFF), "actor", "repo"))
    holdout_pairs = set(
        rows(interactions.filter(f"NOT {BEFORE_CUTOFF}"), "actor", "repo")
    )
    actors = {actor for actor, _ in train_pairs}
    audience_sizes = Counter(repo for _, repo in train_pairs)
    popular_repos = sorted(
        audience_sizes, key=lambda repo: (-audience_sizes[repo], repo)
    )
    baseline = {
        (actor, repo)
        for actor in actors
        for repo in [
            repo for repo in popular_repos if (actor, repo) not in train_pairs
        ][:10]
    }

    result = recommend_repos(history, CUTOFF)
    recommendations = set(rows(result.rows, "actor", "repo"))
    assert Counter(actor for actor, _ in recommendations) == dict.fromkeys(actors, 10)
    assert not recommendations & train_pairs and {
        repo for _, repo in recommendations
    } <= set(audience_sizes)
    assert tuple(result.report.first()) == (
        len(recommendations & holdout_pairs),
        len(baseline & holdout_pairs),
    )
    assert len(recommendations & holdout_pairs) >= 1.1 * len(baseline & holdout_pairs)
    assert rows(recommend_repos(history.filter(BEFORE_CUTOFF), CUTOFF).rows) == rows(
        result.rows
    )


def test_fourth_repo_of_actor_affects_candidate_scores(spark):
    interactions = [("amy", f"main{n}/app", 9) for n in range(3)]
    interactions += [("bob", "minor/app", 5), ("bob", "other/lib", 1)]

    def get_candidates_for_amy(interactions):
        candidates = generate_cohort_candidates(
            spark.createDataFrame(interactions, ["actor", "repo", "days"]), k=10
        )
        return values(candidates.filter("actor = 'amy' AND score > 0"), "repo")

    assert "other/lib" not in get_candidates_for_amy(interactions)
    assert "other/lib" in get_candidates_for_amy(
        [*interactions, ("amy", "minor/app", 1)]
    )


def test_recommendation_count_is_limited_by_unseen_repos(spark):
    events = [
        {
            "actor": actor,
            "repo": f"org/repo{repo}",
            "created_at": parse_timestamp("2024-01-01"),
        }
        for actor, repo_count in {"all": 100, "most": 97, "many": 80}.items()
        for repo in range(repo_count)
    ]
    ranks = defaultdict(list)
    for actor, rank, _ in rows(
        recommend_repos(builders.events(spark, events), CUTOFF).rows
    ):
        ranks[actor].append(rank)
    assert ranks == {"most": [1, 2, 3], "many": list(range(1, 11))}


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
@pytest.mark.parametrize(
    "query",
    [
        queries.detect_bots,
        queries.predict_actor_return,
        queries.cluster_repos,
        queries.forecast_activity,
        queries.recommend_repos,
    ],
)
def test_model_handles_edge_cases_and_writes_report(
    spark, tmp_path, request, query, data
):
    result = query(spark, request.getfixturevalue(data), str(tmp_path)).collect()
    assert bool(result) == (data == "awkward_data")
    assert all(
        None not in row and 0 <= row.asDict().get("score", 0) <= 1 for row in result
    )
    assert list(tmp_path.rglob("*.parquet"))
