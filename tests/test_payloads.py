"""Commit extraction and response times on hand-computed cases. Malformed events are synthetic."""

import json

from forgepulse.analytics.payloads import extract_commits, time_to_close
from tests import builders
from tests.builders import parse_timestamp, make_page
from tests.compare import rows


def test_extracts_commits_only_from_earliest_copy_of_push(spark):
    def make_push(push_id, commits, **overrides):
        return {
            "id": push_id,
            "type": "PushEvent",
            "payload": {"commits": commits},
        } | overrides

    edge_case_commits = [
        {"message": " a\n", "distinct": False},
        7,
        {"message": 5, "distinct": "true"},
        None,
    ]
    later_pushes = [
        make_push("1", [{"message": "again"}]),
        make_push("2", [{}]),
        make_push("3", [{}], actor=7),
    ]
    earlier_pushes = [
        make_push("1", edge_case_commits),
        make_push("2", {"message": "no list"}),
        make_push(None, [{}]),
    ]
    pages = [
        make_page(1, text=json.dumps(later_pushes)),
        make_page(
            2, text=json.dumps(earlier_pushes), fetched_at=parse_timestamp("2024-01-01")
        ),
    ]
    commits = extract_commits(builders.make_pages_df(spark, pages))
    assert rows(commits, "push_id", "commit_pos", "message", "is_distinct") == [
        ("1", 0, " a\n", False),
        *[("1", commit_pos, None, None) for commit_pos in (1, 2, 3)],
    ]


def test_response_time_counts_only_subsequent_comments_by_other_humans(spark):
    def make_event(event_type, second, login, **payload):
        created_at = f"2024-01-30T10:00:{second}Z"
        return {
            "type": event_type,
            "created_at": created_at,
            "actor": {"login": login},
            "payload": payload,
        }

    state_changes = [
        ("05", "closed"),
        ("10", "opened"),
        ("40", "closed"),
        ("50", "closed"),
    ]
    comments = [
        ("09", "bob"),
        ("11", "amy"),
        ("12", "CI[Bot]"),
        ("13", None),
        ("20.9", "bob"),
    ]
    events = [
        make_event("IssuesEvent", second, "amy", action=action, issue={"number": 1})
        for second, action in state_changes
    ]
    events += [
        make_event("IssueCommentEvent", second, login, comment={"thread": 1})
        for second, login in comments
    ]
    pr_numbers = [1, "2", 3.0]
    events += [
        make_event("PullRequestEvent", "11", None, action="opened", number=n)
        for n in pr_numbers
    ]
    items = time_to_close(
        builders.make_pages_df(spark, [make_page(text=json.dumps(events))])
    )
    assert rows(
        items, "type", "number", "author", "seconds_to_answer", "seconds_to_close"
    ) == [
        ("IssuesEvent", 1, "amy", 10, 30),
        ("PullRequestEvent", 1, None, 0, None),
    ]
