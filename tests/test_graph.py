"""Test pruned and iterative graph algorithms against brute force on adversarial graphs."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest

from forgepulse.analytics import sql
from forgepulse.analytics.audiences import audience_edges, related_repos, similar_repos
from forgepulse.analytics.communities import repo_communities
from forgepulse.analytics.graph import repo_influence, resolve_renamed_repos
from forgepulse.analytics.stars import coordinated_stars
from forgepulse.sources.datasets import read_events
from tests import builders
from tests.builders import CLOCK
from tests.compare import assert_matches_sql, assert_same_rows, rows


@pytest.fixture(scope="module")
def people_of_every_reach(tmp_path_factory):
    """Write a dataset with actor degrees from one repository to all, plus partial mirror repos."""
    rng = random.Random(3)
    degrees = [120, 120, 100, 60, 60, *[12] * 20, *[4] * 60, *[1] * 100]
    records = [
        {"actor": f"user{actor_id}", "repo": f"org/repo{repo}"}
        for actor_id, degree in enumerate(degrees)
        for repo in rng.sample(range(120), degree)
    ]
    mirrored = [
        record
        for record in records
        if record["repo"].endswith("7") and rng.random() < 0.9
    ]
    records += [record | {"repo": f"mirror-of-{record['repo']}"} for record in mirrored]
    return builders.write_dataset(tmp_path_factory.mktemp("reach"), repo_events=records)


@pytest.mark.parametrize("factor", [4, 20, 110])
def test_related_repos_match_sql_for_any_tier_factor(
    spark, people_of_every_reach, factor
):
    related = related_repos(
        read_events(spark, people_of_every_reach), tier_factor=factor
    )
    assert_matches_sql(related, people_of_every_reach, sql.RELATED_REPOS)


@pytest.mark.parametrize("min_jaccard, min_people", [(0.3, 5), (0.5, 1), (0.7, 8)])
def test_similar_repos_match_brute_force(
    spark, people_of_every_reach, min_jaccard, min_people
):
    events = read_events(spark, people_of_every_reach)
    audiences = {}
    for actor, repo in rows(events, "actor", "repo"):
        audiences.setdefault(repo, set()).add(actor)
    expected = [
        (repo_a, repo_b, len(a & b) / len(a | b))
        for (repo_a, a), (repo_b, b) in combinations(sorted(audiences.items()), 2)
        if min(len(a), len(b)) >= min_people and len(a & b) / len(a | b) >= min_jaccard
    ]
    assert expected
    assert_same_rows(rows(similar_repos(events, min_jaccard, min_people)), expected)


def test_similar_repos_finds_pairs_at_jaccard_threshold_across_sizes(spark):
    sizes = [(a, b) for a in range(5, 42) for b in range(a, a * 10 // 3 + 1)]
    edges = []
    for a, b in sizes:
        min_overlap = -(-3 * (a + b) // 13)
        for side, actor_ids in (
            ("a", range(a)),
            ("b", range(a - min_overlap, a - min_overlap + b)),
        ):
            edges += [
                (f"{a}-{b}/{side}", f"{a}-{b}-{actor_id}") for actor_id in actor_ids
            ]
    pairs = similar_repos(spark.createDataFrame(edges, "repo string, actor string"))
    assert set(rows(pairs, "repo_a", "repo_b")) == {
        (f"{a}-{b}/a", f"{a}-{b}/b") for a, b in sizes
    }


def test_coordinated_stars_match_sql_on_skewed_data(spark, tmp_path):
    rng = random.Random(5)
    stars = [
        {
            "type": "WatchEvent",
            "actor": f"user{actor_id}",
            "repo": f"org/repo{repo}",
            "created_at": CLOCK
            + timedelta(minutes=5 * rng.randrange(5 if repo < 2 else 20)),
        }
        for actor_id in range(150)
        for repo in rng.sample([0, 0, 1, 1, *range(2, 8)], rng.randrange(1, 8))
    ]
    data = builders.write_dataset(tmp_path, repo_events=stars)
    pairs = coordinated_stars(read_events(spark, data))
    assert not pairs.isEmpty()
    assert_matches_sql(pairs, data, sql.COORDINATED_STARS)


def test_long_rename_chain_resolves_to_one_repo(spark):
    records = [
        {
            "id": str(step),
            "repo": f"org/name{name_index}",
            "inserted_at": CLOCK + timedelta(hours=name_index),
        }
        for step in range(300)
        for name_index in (step, step + 1)
    ]
    resolved = resolve_renamed_repos(builders.events(spark, [*records, {"repo": ""}]))
    groups = Counter(rows(resolved, "current_repo", "names", "events"))
    assert groups == {("org/name300", 301, 300): 301, ("", 1, 0): 1}


def test_influence_after_one_iteration(spark):
    edges = [("a", "a"), ("a", "b"), ("c", "b"), ("ci[bot]", "a")]
    events = builders.events(
        spark, [{"actor": actor, "repo": repo} for actor, repo in edges]
    )
    expected = [("a", 1, (0.15 + 0.85 * 0.5) / 4), ("b", 2, (0.15 + 0.85 * 1.5) / 4)]
    assert_same_rows(rows(repo_influence(events, iterations=1)), expected)


def test_detects_planted_communities_despite_shared_hub_repo(spark):
    rng = random.Random(11)
    records = [
        {"actor": f"user{team}-{actor_id}", "repo": repo}
        for team in range(5)
        for actor_id in range(40)
        for repo in [
            "all/famous",
            *[f"team{team}/repo{n}" for n in rng.sample(range(6), 3)],
        ]
    ]
    community_by_repo = dict(
        rows(
            repo_communities(builders.events(spark, [*records, {}])),
            "repo",
            "community",
        )
    )
    del community_by_repo["all/famous"]
    assert (
        len(
            {
                (repo.split("/")[0], community)
                for repo, community in community_by_repo.items()
            }
        )
        == 5
    )
    assert len(set(community_by_repo.values())) == 5


def test_each_repo_belongs_to_one_community_named_after_a_member(spark, any_data):
    events = read_events(spark, any_data)
    members = repo_communities(events).collect()
    community_by_repo = {row.repo: row.community for row in members}
    sizes = Counter(community_by_repo.values())

    assert len(members) == audience_edges(events).select("repo").distinct().count()
    for row in members:
        assert community_by_repo[row.community] == row.community
        assert (
            row.repos == sizes[row.community]
            and row.people > 0
            and 0 < row.loyalty <= 1
        )
