"""Fuzz JSON validation and flattening, using Python's JSON decoder as the reference.

The synthetic inputs include duplicate and escaped keys, nested objects and truncated documents.
"""

import json
import random
from datetime import datetime

from forgepulse.operators.normalize import (
    validate_page_events,
    parse_and_validate_raw_events,
)
from forgepulse.operators.pages import assemble_fetches, explode_pages, unnest_content
from tests import builders

VALID_TIMESTAMPS = {
    "2024-01-30T10:00:00Z": datetime(2024, 1, 30, 10),
    "2024-01-30 10:00:00.5-01:00": datetime(2024, 1, 30, 11, 0, 0, 500_000),
}
SCALARS = [
    None,
    True,
    0,
    -12,
    2**80,
    "",
    "a/b",
    "{}",
    "null",
    'q"\\\n\0',
    "é\U0001f600",
    *VALID_TIMESTAMPS,
]
KEYS_BY_PARENT = {
    "": ["id", "type", "created_at", "repo", "actor", "payload", "ID", "repo.name"],
    "repo": ["name", "Name"],
    "actor": ["login"],
    "payload": ["action", "ref", "ref_type", "payload", "repo"],
}
TEXT_FIELDS = {
    "id": ["id"],
    "type": ["type"],
    "repo": ["repo", "name"],
    "actor": ["actor", "login"],
    **{name: ["payload", name] for name in ("action", "ref", "ref_type")},
}


def random_json(rng, key=""):
    if key not in KEYS_BY_PARENT or rng.random() < 0.1:
        scalar = json.dumps(rng.choice(SCALARS), ensure_ascii=rng.random() < 0.5)
        return f"[{scalar}]" if key in KEYS_BY_PARENT and rng.random() < 0.3 else scalar
    keys = rng.choices(
        KEYS_BY_PARENT[key], k=rng.randrange(len(KEYS_BY_PARENT[key]) + 2)
    )
    keys += [
        rng.choice("az～\U0001f600") + str(n) for n in range(rng.choice([0, 0, 40]))
    ]
    rng.shuffle(keys)
    encoded_keys = [rng.choice([name, name.replace("e", "\\u0065")]) for name in keys]
    members = [
        f'"{encoded_key}" :\n{random_json(rng, name)}'
        for encoded_key, name in zip(encoded_keys, keys)
    ]
    return "{" + ",".join(members) + "}"


def is_valid(event):
    return (
        isinstance(event, dict)
        and all(
            isinstance(event.get(key, {}), dict) for key in ("repo", "actor", "payload")
        )
        and isinstance(event.get("repo", {}).get("name", ""), str)
        and event.get("created_at") in (None, *VALID_TIMESTAMPS)
    )


def text_at(value, path):
    for key in path:
        value = (value or {}).get(key)
    return value if value is None or isinstance(value, str) else json.dumps(value)


def assert_validation_matches_python(validated_df, json_strings):
    actual_rows = validated_df.orderBy("pos").collect()
    assert len(actual_rows) == len(json_strings)
    for row, text in zip(actual_rows, json_strings):
        try:
            event = json.loads(text)
        except ValueError:
            event = None
        assert (row.reject_reason is None) == is_valid(event), text
        if is_valid(event):
            assert row.created_at == VALID_TIMESTAMPS.get(event.get("created_at")), text
            for name, path in TEXT_FIELDS.items():
                assert row[name] == text_at(event, path), text


def test_raw_event_parsing_matches_python_decoder(spark):
    rng = random.Random(1)
    json_strings = [random_json(rng) for _ in range(3000)]
    json_strings += [text[: rng.randrange(len(text))] for text in json_strings[:200]]
    json_strings += [text + rng.choice(' ,]}"1') for text in json_strings[:200]]
    assert_validation_matches_python(
        parse_and_validate_raw_events(builders.raw_events(spark, json_strings)),
        json_strings,
    )


def test_page_parsing_matches_python_decoder(spark):
    rng = random.Random(2)
    json_strings = [random_json(rng) for _ in range(2000)]
    pages = builders.make_pages_df(
        spark, [builders.make_page(text=f"[{' , '.join(json_strings)}]")]
    )
    validated_df = unnest_content(
        assemble_fetches(pages, content=validate_page_events())
    )
    assert_validation_matches_python(validated_df, json_strings)

    elements = explode_pages(pages).orderBy("pos").collect()
    assert [json.loads(row.event_json) for row in elements] == [
        json.loads(text) for text in json_strings
    ]
