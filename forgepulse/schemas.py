"""Explicit schemas for the input tables and the event table.

Schema inference is avoided because it needs an extra pass over the data and lets a single
inconsistent file change a column's type. All timestamps are UTC, stored without a time zone.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by nullable `columns`."""
    fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def _event_schema(created_at: DataType) -> StructType:
    return schema(
        id=STRING,
        type=STRING,
        repo=STRING,
        actor=STRING,
        org=STRING,
        created_at=created_at,
        action=STRING,
        ref=STRING,
        ref_type=STRING,
        inserted_at=TIMESTAMP_NTZ,
    )


# A run is one pass over a source list, and a fetch is one source in one run.
FETCH_KEY_SCHEMA = schema(run_id=LONG, source_ord=INT)
FETCH_KEY = FETCH_KEY_SCHEMA.fieldNames()

# Identifies an event's position in the feed.
POSITION_KEY_SCHEMA = schema(FETCH_KEY_SCHEMA, page=INT, pos=INT)
POSITION_KEY = POSITION_KEY_SCHEMA.fieldNames()

EVENT_SCHEMA = _event_schema(created_at=TIMESTAMP_NTZ)
EVENT_COLUMNS = EVENT_SCHEMA.fieldNames()

# The event table stores each row's feed position where known; exports omit these columns.
STORED_EVENT_SCHEMA = schema(POSITION_KEY_SCHEMA, EVENT_SCHEMA)

FEED_PAGE_SCHEMA = schema(
    FETCH_KEY_SCHEMA,
    source_repo=STRING,
    attempt=INT,
    page=INT,
    status=INT,
    body=STRING,
    fetched_at=TIMESTAMP_NTZ,
    rate_limit_reset=LONG,
    poll_interval=INT,
)
PAGE_KEY = [*FETCH_KEY, "attempt", "page"]

RAW_EVENT_SCHEMA = schema(
    FETCH_KEY_SCHEMA,
    source_repo=STRING,
    page=INT,
    pos=INT,
    fetched_at=TIMESTAMP_NTZ,
    event_json=STRING,
)

NESTED_EVENT_SCHEMA = schema(
    FETCH_KEY_SCHEMA,
    source_repo=STRING,
    id=STRING,
    type=STRING,
    created_at=STRING,
    repo=schema(name=STRING),
    actor=schema(login=STRING),
    payload=schema(action=STRING, ref=STRING, ref_type=STRING),
)

FLAT_BATCH_SCHEMA = schema(FETCH_KEY_SCHEMA, _event_schema(created_at=STRING))

SOURCE_LIST_SCHEMA = schema(list_id=LONG, source_ord=INT, source_repo=STRING)

POLL_RUN_SCHEMA = schema(run_id=LONG, list_id=LONG, started_at=TIMESTAMP_NTZ)
