"""Page acceptance, body parsing and fetch admission under the run budget.

The malformed bodies are synthetic test data.
"""

import json

import pytest
from pyspark.sql import functions as F

from forgepulse.operators.budget import admit_fetches, resolve_fetch_outcomes
from forgepulse.operators.pages import (
    accept_pages,
    assemble_fetches,
    classify_pages,
    explode_pages,
)
from forgepulse.schemas import FETCH_KEY_SCHEMA, LONG, schema
from tests import builders
from tests.builders import make_page
from tests.compare import rows

RESPONSES = {
    "ok": {},
    "empty": {"body": "[\n]"},
    "junk": {"body": '[{"id":'},
    "net": {"status": None},
    "403": {"status": 403},
    "500": {"status": 500},
}

# Each case is (responses in page order, expected accepted pages, expected fetch ending).
# In the responses, `;` starts a new attempt and `-` marks a missing page.
FETCHES = [
    ("ok ok empty ok", [1, 2], "complete"),
    ("ok 500 ok", [1], "http_error"),
    ("ok net", [1], "network_error"),
    ("ok junk ok", [1], "bad_body"),
    ("ok ok ok ok ok ok", [1, 2, 3, 4, 5], "capped"),
    ("ok ok ok ok ok 403", [1, 2, 3, 4, 5], "capped"),
    ("ok ok ok 403 ; ok ok", [1, 2], "unfinished"),
    ("ok 403", [], "rate_limited"),
    ("ok empty 403", [1], "complete"),
    ("- ok - ok", [2, 4], "unfinished"),
    ("ok ; - - - - - ok", [], "unfinished"),
]


@pytest.fixture(scope="module")
def scripted_pages(spark):
    return builders.make_pages_df(
        spark,
        [
            make_page(run_id, 0, page, attempt=attempt) | RESPONSES[response]
            for run_id, (scenario, _, _) in enumerate(FETCHES)
            for attempt, responses in enumerate(scenario.split(";"), 1)
            for page, response in enumerate(responses.split(), 1)
            if response != "-"
        ],
    )


def test_fetch_keeps_latest_attempt_up_to_first_bad_page(scripted_pages):
    fetches = rows(assemble_fetches(scripted_pages), "run_id", "pages.page", "ending")
    assert [fetch[1:] for fetch in fetches] == [fetch[1:] for fetch in FETCHES]


def test_accept_pages_removes_duplicates(scripted_pages):
    duplicated_df = scripted_pages.union(scripted_pages).repartition(5)
    assert rows(accept_pages(duplicated_df)) == rows(accept_pages(scripted_pages))


def test_max_pages_is_configurable(scripted_pages):
    capped_df = accept_pages(scripted_pages, max_pages=2).filter("run_id = 4")
    assert rows(capped_df, "page") == [(1,), (2,)]
    with pytest.raises(ValueError):
        accept_pages(scripted_pages, max_pages=0)


def test_page_body_must_be_strict_json_array(spark):
    valid_bodies = [" [1] ", '[{"a":1,"a":2}]', "[null]", "[[]]"]
    invalid_bodies = [
        "[1] x",
        "[1]]",
        "[1],[2]",
        "[1],2]",
        "['a']",
        "[NaN]",
        "[1,]",
        '["a\nb"]',
        '"[1]"',
        "",
    ]
    pages = builders.make_pages_df(
        spark, [make_page(text=body) for body in valid_bodies + invalid_bodies]
    )
    results = dict(rows(classify_pages(pages), "body", "result"))
    assert results == dict.fromkeys(valid_bodies, "events") | dict.fromkeys(
        invalid_bodies, "bad_body"
    )


def test_explode_pages_preserves_json_types_and_values(spark):
    expected = [
        ({"id": "1", "text": 'a"\n\U0001f600', "big": 10**45}, "object", "1"),
        ({"id": 7}, "object", "7"),
        ({"id": 2**70}, "object", str(2**70)),
        ({"id": 1.0}, "object", None),
        ({"id": True, "ID": "2"}, "object", None),
        ([{"id": "3"}], "array", None),
        ("{}", "string", None),
        ("null", "string", None),
        (1.5, "number", None),
        (False, "boolean", None),
        (None, "null", None),
    ]
    pages = builders.make_pages_df(
        spark, [make_page(text=json.dumps([row[0] for row in expected]))]
    )
    elements = explode_pages(pages).orderBy("pos").collect()
    assert [
        (json.loads(row.event_json), row.kind, row.id) for row in elements
    ] == expected


def _make_fetch_counts(spark, runs):
    """Build per-fetch counts, spacing source_ord so that runs span several prefix sum blocks."""
    fetches = [
        {
            "run_id": run_id,
            "source_ord": index * 3000,
            "count": abs(n),
            "invalid": int(n < 0),
        }
        for run_id, counts in enumerate(runs)
        for index, n in enumerate(counts)
    ]
    return builders.make_df(
        spark, fetches, schema(FETCH_KEY_SCHEMA, count=LONG, invalid=LONG)
    )


def test_fetch_that_crosses_budget_is_admitted_in_full(spark):
    runs = [[120, 150, 90, 40], [300, 10], [299, 500, 1], [500, 500], [10, 0, 20]]
    admitted_df = admit_fetches(_make_fetch_counts(spark, runs)).filter("admitted")
    totals = admitted_df.groupBy("run_id").agg(F.count("*"), F.max("running_total"))
    assert rows(totals) == [
        (0, 3, 360),
        (1, 1, 300),
        (2, 2, 799),
        (3, 1, 500),
        (4, 3, 30),
    ]


def test_run_stops_at_budget_or_first_failure(spark):
    # A negative count marks a fetch with an invalid event.
    counts = _make_fetch_counts(spark, [[10, -400, 5, -1], [300, -5, 0], [-1, 0]])
    outcomes = resolve_fetch_outcomes(counts, F.col("invalid") > 0).orderBy(
        "run_id", "source_ord"
    )
    assert [
        (row.outcome, row.rows_added, row.running_total) for row in outcomes.collect()
    ] == [
        *[
            ("stored", 10, 10),
            ("failed", 0, 10),
            ("aborted", 0, 10),
            ("aborted", 0, 10),
        ],
        *[("stored", 300, 300), ("over_budget", 0, 300), ("over_budget", 0, 300)],
        *[("failed", 0, 0), ("aborted", 0, 0)],
    ]


def test_budget_can_be_disabled_but_cannot_be_zero(spark):
    counts = _make_fetch_counts(spark, [[500, 500]])
    assert rows(admit_fetches(counts, budget=None), "admitted") == [(True,), (True,)]
    with pytest.raises(ValueError):
        admit_fetches(counts, budget=0)


def test_explode_pages_preserves_numeric_literals(spark):
    numbers = ["1e999", "1" * 39, "-0.10", '{"a\\":1.5,":[true,2E-999]}']
    pages = builders.make_pages_df(spark, [make_page(text=f"[{','.join(numbers)}]")])
    assert rows(explode_pages(pages), "pos", "event_json") == list(enumerate(numbers))
