"""Builders for small test inputs. All names, events and malformed strings are synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from forgepulse.schemas import (
    EVENT_SCHEMA,
    FEED_PAGE_SCHEMA,
    FLAT_BATCH_SCHEMA,
    RAW_EVENT_SCHEMA,
)
from forgepulse.sources.datasets import TABLE_SCHEMAS, table_path

CLOCK = datetime(2024, 1, 31)


def parse_timestamp(text):
    return datetime.fromisoformat(text)


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def events(spark, rows):
    return make_df(spark, rows, EVENT_SCHEMA)


def make_pages_df(spark, rows):
    return make_df(spark, rows, FEED_PAGE_SCHEMA)


def make_flat_batches_df(spark, rows):
    defaults = {"run_id": 1, "source_ord": 0, "repo": "acme/api", "inserted_at": CLOCK}
    return make_df(spark, [defaults | row for row in rows], FLAT_BATCH_SCHEMA)


def raw_event(pos, text):
    source_fields = {"run_id": 1, "source_ord": 0, "source_repo": "src/feed", "page": 1}
    return source_fields | {"pos": pos, "fetched_at": CLOCK, "event_json": text}


def raw_events(spark, texts):
    return make_df(
        spark,
        [raw_event(pos, text) for pos, text in enumerate(texts)],
        RAW_EVENT_SCHEMA,
    )


def make_page_body(num_events, *extra_elements):
    """Build a JSON page body with `num_events` minimal push events, then `extra_elements`."""
    push_events = [{"id": str(i), "type": "PushEvent"} for i in range(num_events)]
    return json.dumps([*push_events, *extra_elements])


def make_page(run_id=1, source_ord=0, page_number=1, text="[{}]", **overrides):
    return {
        "run_id": run_id,
        "source_ord": source_ord,
        "source_repo": "src/feed",
        "attempt": 1,
        "page": page_number,
        "status": 200,
        "body": text,
        "fetched_at": CLOCK,
    } | overrides


def write_file(directory, name, rows, schema):
    """Write one Parquet file to `directory` as new input for a streaming or scheduled job."""
    directory.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), directory / f"{name}.parquet")
    return str(directory)


def write_dataset(data_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


# The last two sort differently by code point and by UTF-16 code unit.
_EDGE_CASE_STRINGS = [None, "", " ", " a", "A", "café", "café", "～", "\U0001f600"]
_REPOS = (
    [f"org{n % 4}/repo{n}" for n in range(14)]
    + ["solo", "/x", "a/b/c"]
    + _EDGE_CASE_STRINGS
)
_ACTORS = [f"user{n}" for n in range(25)] + ["ci[bot]", "CI[Bot]x"] + _EDGE_CASE_STRINGS
_TYPES = ["PushEvent", "WatchEvent", "CreateEvent"] * 3 + [
    "DeleteEvent",
    "ForkEvent",
    "PullRequestEvent",
    "IssuesEvent",
    "pushevent",
    "",
    None,
]
# Boundaries of the jobs' time windows, the Unix epoch, and a DST gap and overlap.
_BASE_TIMESTAMPS = [
    "1970-01-01",
    "2023-11-05 01:30",
    "2024-01-01",
    "2024-01-15",
    "2024-01-17",
    "2024-01-24",
    "2024-01-27",
    "2024-01-29",
    "2024-01-30",
    "2024-01-31",
    "2024-03-10 02:30",
]
_OFFSET_SECONDS = [
    0,
    0,
    0,
    -1e-6,
    1e-6,
    -0.5,
    59.999999,
    900,
    900.000001,
    1800,
    3600.000001,
    86400,
]
_VALID_TIMESTAMPS = [
    None,
    "2024-01-30T10:00:59Z",
    "2024-03-10 02:30:00",
    "2024-01-29T01:30:00+02:00",
    "2024-01-28T23:45:00.25-00:30",
]
_INVALID_TIMESTAMPS = [
    "",
    "junk",
    "2024-02-30T10:00:00Z",
    "2024-01-30",
    "2024-01-30T24:00:00Z",
]
_INVALID_ELEMENTS = [
    3,
    None,
    "{}",
    [{}],
    {"repo": None},
    {"repo": {"name": 5}},
    {"payload": []},
]


def make_edge_case_tables(seed=7):
    """Generate all input tables from low-cardinality values to force duplicate keys and ties."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_timestamp():
        return parse_timestamp(choice(_BASE_TIMESTAMPS)) + timedelta(
            seconds=choice(_OFFSET_SECONDS)
        )

    def make_timestamp_str(invalid_rate):
        return choice(
            _INVALID_TIMESTAMPS if rng.random() < invalid_rate else _VALID_TIMESTAMPS
        )

    def make_flat_event():
        return {
            "id": choice([None, "", "1", *[str(rng.randrange(900))] * 9]),
            "type": choice(_TYPES),
            "repo": choice([_REPOS[0], choice(_REPOS), choice(_REPOS)]),
            "actor": choice(_ACTORS),
            "org": choice([f"org{n}" for n in range(4)] + _EDGE_CASE_STRINGS),
            "created_at": choice([None, *[make_timestamp()] * 19]),
            "action": choice([None, "opened", "opened", "closed", "reopened"]),
            "ref": choice([None, "", "main", "v1", "refs/heads/", "refs/heads/main"]),
            "ref_type": choice([None, "", "branch", "branch", "tag"]),
            "inserted_at": choice([None, *[make_timestamp()] * 9]),
        }

    def make_nested_event(invalid_rate):
        flat_event = make_flat_event()
        return {
            "id": flat_event["id"],
            "type": flat_event["type"],
            "created_at": make_timestamp_str(invalid_rate),
            "repo": {"name": flat_event["repo"] or ""},
            "actor": {"login": flat_event["actor"]},
            "payload": {
                name: flat_event[name] for name in ("action", "ref", "ref_type")
            },
        }

    def drop_random_fields(event):
        return {key: value for key, value in event.items() if rng.random() < 0.9}

    def make_element(invalid_rate):
        if rng.random() < invalid_rate:
            return choice(_INVALID_ELEMENTS)
        return drop_random_fields(make_nested_event(invalid_rate)) | choice(
            [{}] * 9 + [{"id": 7}]
        )

    def make_response(run_id, source_ord, attempt, page_number):
        valid_json = json.dumps(
            [make_element(0.001) for _ in range(choice([1, 20, 50, 100]))]
        )
        return make_page(
            run_id,
            source_ord,
            page_number,
            choice(
                [valid_json] * 25
                + [None, "", "null", "{}", "[]", "[ ]", valid_json[:-1]]
            ),
            attempt=attempt,
            source_repo=choice(_REPOS[:4] + ["never/stored"]),
            status=choice([200] * 25 + [403, 403, 500, None]),
            fetched_at=parse_timestamp(
                choice(["2024-01-20", "2024-03-10 02:30:00.5"][run_id > 5 :])
            ),
            rate_limit_reset=choice([None, 0, 1710037900]),
            poll_interval=choice([None, 0, 90]),
        )

    def make_fetch_key():
        return {"run_id": rng.randrange(8), "source_ord": rng.randrange(5)}

    history = [make_flat_event() for _ in range(3000)]
    return {
        "repo_events": history + history[:200] + [{}] * 3,
        "feed_pages": [
            make_response(run_id, source_ord, attempt, page_number)
            for run_id in range(10)
            for source_ord in rng.sample([0, 1, 2, 3, 4095, 4096, 9000], 5)
            for attempt in range(1, choice([2, 2, 3]))
            for page_number in rng.sample(range(7), choice([1, 2, 3, 6]))
        ],
        "raw_events": [
            raw_event(
                pos, choice([json.dumps(make_element(0.1))] * 20 + [None, "", '{"id":'])
            )
            | {"source_ord": pos // 150}
            for pos in range(500)
        ],
        "nested_events": [
            make_fetch_key()
            | {"source_repo": "src/feed"}
            | drop_random_fields(make_nested_event(0.1))
            for _ in range(200)
        ],
        "flat_batches": [
            make_flat_event()
            | make_fetch_key()
            | {
                "repo": choice(_REPOS[:3]),
                "created_at": make_timestamp_str(0.02),
                "inserted_at": make_timestamp(),
            }
            for _ in range(500)
        ],
        "source_lists": [
            {
                "list_id": list_id,
                "source_ord": source_ord,
                "source_repo": choice(_REPOS[:9] + ["gone"]),
            }
            for list_id in range(4)
            for source_ord in (0, 1, 3, 5, 4096, 9000, 9001)
        ],
        "poll_runs": [
            {
                "run_id": run_id,
                "list_id": choice([0, 1, 2, 9]),
                "started_at": make_timestamp(),
            }
            for run_id in range(1, 14)
        ],
    }
