"""Test URL verdicts against SQL and brute-force rule matching."""

import itertools
import random

from forgepulse.llm import queries, sql
from forgepulse.llm.url_rules import judge_urls
from tests.compare import get_physical_plan, rows
from tests.llm.corpus import assert_matches_table_sql, with_conflicting_columns

RULE_SCHEMA = "host string, path string, verdict string"

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "HTTP://WWW.Example.COM/en/a",
    "http://example.com/EN/",
    "http://example.com/en",
    "http://notexample.com/en/",
    "http://a.www.example.com/en/?q=/x#y",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://.example.com//en/",
    "http://example.com?x=/en/",
    "http://É.example.net/es/\n/x",
    "x#y://example.net/fr/ http://example.com/",
    f"http://{'a.' * 20_000}example.net/fr{'/b' * 20_000}",
]


def test_url_verdicts_match_sql(spark, sample_data, dataset):
    for data in (sample_data, dataset(pages=list(enumerate(EDGE_CASE_URLS)))):
        verdicts = queries.url_verdicts(spark, data)
        assert_matches_table_sql(verdicts, data, "pages", sql.URL_VERDICTS)
        assert not any(
            term in get_physical_plan(verdicts)
            for term in ("html", "Python", "NestedLoop")
        )


def test_rule_matching_handles_hash_prefix_collisions(spark):
    rng = random.Random(0)
    hosts = [
        ".".join(parts)
        for n in (1, 2, 3)
        for parts in itertools.product("abc", repeat=n)
    ]
    paths = [
        "",
        *(
            "/" + "".join(p)
            for n in range(4)
            for p in itertools.product("x/é", repeat=n)
        ),
    ]
    rules = [
        tuple(map(rng.choice, (hosts, paths, ["allow", "block"]))) for _ in range(300)
    ]
    expected = []
    for host, path in itertools.product(hosts, paths):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(
            (f"s://{host}{path}", *max(matching_rules, default=("review", None))[-2:])
        )
    pages = spark.createDataFrame([row[:1] for row in expected], "url string")
    verdicts = judge_urls(
        pages, spark.createDataFrame(rules, RULE_SCHEMA), "review", prefix_bytes=1
    )
    assert rows(verdicts, "url", "verdict", "rule") == sorted(expected)


def test_handles_duplicate_rows_null_rules_and_conflicting_columns(spark):
    pages = spark.createDataFrame(
        [(None, "http://example.org/")] * 2, "page_id long, url string"
    )
    pages = with_conflicting_columns(pages, "host", "rule", "key")
    rules = spark.createDataFrame(
        [("ORG", "/", "block"), ("example.org", "/", None)], RULE_SCHEMA
    )
    verdicts = judge_urls(pages, rules)
    assert rows(verdicts, "rule", "verdict", "key") == [("org/", "block", "theirs")] * 2
    assert (
        rows(judge_urls(pages, rules.limit(0)), "rule", "verdict")
        == [(None, "allow")] * 2
    )
