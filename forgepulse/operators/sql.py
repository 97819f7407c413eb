"""Reference DuckDB SQL that defines the expected results of this package's queries in tests."""

from forgepulse.schemas import EVENT_SCHEMA, STRING


def utc_time(expr: str) -> str:
    """Build SQL that parses `expr` as a UTC timestamp, or null if it is not ISO 8601 text."""
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        THEN try_cast({expr} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"""


def json_kind(expr: str) -> str:
    """Build SQL that returns the normalized JSON type name of `expr`."""
    return f"""CASE WHEN json_type({expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE replace(lower(json_type({expr})), 'varchar', 'string') END"""


def validation_sql(source: str) -> str:
    """Build SQL for the position, event columns and `reject_reason` of each `event` in `source`."""
    return f"""
    SELECT run_id, source_ord, page, pos, event->>'$.id' AS id, event->>'$.type' AS type,
        coalesce(event->>'$.repo.name', source_repo) AS repo, event->>'$.actor.login' AS actor,
        CASE WHEN contains(repo, '/') THEN split_part(repo, '/', 1) END AS org,
        {utc_time("(event->>'$.created_at')")} AS created_at,
        event->>'$.payload.action' AS action, event->>'$.payload.ref' AS ref,
        event->>'$.payload.ref_type' AS ref_type, TIMESTAMP '2024-01-31' AS inserted_at,
        CASE WHEN json_type(event) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
             WHEN json_type(event, '$.repo') <> 'OBJECT' THEN 'bad_repo'
             WHEN json_type(event, '$.repo.name') <> 'VARCHAR' THEN 'bad_repo_name'
             WHEN json_type(event, '$.actor') <> 'OBJECT' THEN 'bad_actor'
             WHEN json_type(event, '$.payload') <> 'OBJECT' THEN 'bad_payload'
             WHEN json_type(event, '$.created_at') <> 'NULL' AND created_at IS NULL
                 THEN 'bad_created_at' END AS reject_reason
    FROM {source}"""


WITH_FETCHES = """
WITH responses AS (
    SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY'
                   THEN json_array_length(try_cast(body AS JSON))::INT END AS event_count,
        CASE WHEN status IS NULL THEN 'network_error' WHEN status = 403 THEN 'rate_limited'
             WHEN status <> 200 THEN 'http_error' WHEN event_count IS NULL THEN 'bad_body'
             WHEN event_count = 0 THEN 'complete' END AS fault
    FROM feed_pages
), last_attempts AS (
    SELECT * FROM responses
    QUALIFY attempt = max(attempt) OVER (PARTITION BY run_id, source_ord) AND page BETWEEN 1 AND 5
), stops AS (
    SELECT run_id, source_ord, min(page) AS stop_page, arg_min(fault, page) AS stop_fault
    FROM last_attempts WHERE fault IS NOT NULL GROUP BY ALL
), accepted AS (
    SELECT * FROM last_attempts LEFT JOIN stops USING (run_id, source_ord)
    WHERE stop_page IS NULL OR (page < stop_page AND stop_fault <> 'rate_limited')
), fetches AS (
    SELECT run_id, source_ord, source_repo, first_fetched_at, attempt,
        coalesce(events, 0)::BIGINT AS count,
        coalesce(stop_fault, if(last_page = 5, 'capped', 'unfinished')) AS ending
    FROM (SELECT run_id, source_ord, min(source_repo) AS source_repo,
                 min(fetched_at) AS first_fetched_at, max(attempt) AS attempt
          FROM feed_pages GROUP BY ALL)
    LEFT JOIN (SELECT run_id, source_ord, sum(event_count) AS events, max(page) AS last_page
               FROM accepted GROUP BY ALL) USING (run_id, source_ord)
    LEFT JOIN stops USING (run_id, source_ord)
), elements AS (
    SELECT run_id, source_ord, source_repo, page, unnest(range(event_count))::INT AS pos,
        unnest(json_extract(try_cast(body AS JSON), '$[*]')) AS event
    FROM accepted
)"""

ACCEPTED_PAGES = f"""{WITH_FETCHES}
SELECT run_id, source_ord, source_repo, attempt, page, event_count FROM accepted
"""

PAGE_ELEMENTS = f"""{WITH_FETCHES}
SELECT run_id, source_ord, source_repo, page, pos, {json_kind("event")} AS kind,
    CASE WHEN json_type(event, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
         THEN event->>'$.id' END AS id
FROM elements
"""

SOURCE_COUNTS = (
    f"{WITH_FETCHES} SELECT run_id, source_ord, source_repo, count FROM fetches"
)

RUNNING_TOTALS = f"""
SELECT *, sum(count) OVER (PARTITION BY run_id ORDER BY source_ord)::BIGINT AS running_total
FROM ({SOURCE_COUNTS})
"""

ADMITTED_FETCHES = (
    f"SELECT *, running_total - count < 300 AS admitted FROM ({RUNNING_TOTALS})"
)

EVENTS_WITHIN_BUDGET = """
SELECT * FROM raw_events QUALIFY rank() OVER (PARTITION BY run_id ORDER BY source_ord) <= 300
"""

VALIDATED_RAW_EVENTS = validation_sql(
    "(SELECT *, try_cast(event_json AS JSON) AS event FROM raw_events)"
)

FLAT_RAW_EVENTS = f"""
SELECT * EXCLUDE (reject_reason) FROM ({VALIDATED_RAW_EVENTS}) WHERE reject_reason IS NULL
"""

RESOLVED_REPOS = """
SELECT id, source_repo, repo.name AS given_repo, coalesce(repo.name, source_repo) AS repo
FROM nested_events
"""

REPO_OWNERS = """
SELECT DISTINCT repo, CASE WHEN contains(repo, '/') THEN split_part(repo, '/', 1) END AS org
FROM repo_events
"""

CONFORMED_EVENTS = f"""
SELECT * EXCLUDE (parsed) REPLACE (parsed AS created_at),
    CASE WHEN created_at IS NOT NULL AND parsed IS NULL THEN 'bad_created_at' END AS reject_reason
FROM (SELECT *, {utc_time("created_at")} AS parsed FROM flat_batches)
"""

STAMPED_BATCHES = (
    "SELECT * REPLACE (TIMESTAMP '2024-01-31' AS inserted_at) FROM flat_batches"
)

ROWS_WITH_REF_TYPE = "SELECT * FROM repo_events WHERE ref_type IS NOT NULL"


def _value_counts_sql(key: str, table_name: str = "repo_events") -> str:
    where = "" if key == "repo" else f"WHERE {key} IS NOT NULL"
    limit = "LIMIT 10" if key in ("org", "repo") else ""
    return f"""SELECT {key}, count(*) AS count FROM {table_name} {where}
        GROUP BY ALL ORDER BY count DESC, {key} NULLS LAST {limit}"""


EVENT_TYPE_COUNTS = _value_counts_sql("type")
REF_TYPE_COUNTS = _value_counts_sql("ref_type")
REF_TYPE_SHARES = (
    f"SELECT *, count / sum(count) OVER () AS share FROM ({REF_TYPE_COUNTS})"
)
TOP_ORGS = _value_counts_sql("org")
TOP_REPOS = _value_counts_sql("repo")

RECENT_EVENTS = "SELECT * FROM repo_events WHERE created_at >= TIMESTAMP '2024-01-29'"

EVENTS_PER_MINUTE = f"""
SELECT date_trunc('minute', created_at) AS minute, count(*) AS count
FROM ({RECENT_EVENTS}) GROUP BY ALL ORDER BY ALL
"""

LATEST_EVENT_TIME = "SELECT max(created_at) AS latest_created_at FROM repo_events"


def live_panels(table_name: str) -> str:
    """Build SQL for the five all-time panels over `table_name`."""
    panel_keys = {
        "types": "type",
        "ref_types": "ref_type",
        "orgs": "org",
        "repos": "repo",
    }
    panel_queries = [
        f"""SELECT '{panel}' AS panel,
            row_number() OVER (ORDER BY count DESC, {key} NULLS LAST)::INT AS rank, {key} AS label,
            NULL::TIMESTAMP AS event_time, count,
            CASE WHEN panel = 'ref_types' THEN count / sum(count) OVER () END AS share
        FROM ({_value_counts_sql(key, table_name)})"""
        for panel, key in panel_keys.items()
    ]
    freshness_query = (
        f"SELECT 'latest', 1, NULL, max(created_at), NULL, NULL FROM {table_name}"
    )
    return "\nUNION ALL ".join([*panel_queries, freshness_query])


def all_panels(table_name: str) -> str:
    """Build SQL for all six dashboard panels over `table_name`."""
    return f"""{live_panels(table_name)}
    UNION ALL SELECT 'minutes', row_number() OVER (ORDER BY minute)::INT, NULL, minute, count, NULL
    FROM (SELECT date_trunc('minute', created_at) AS minute, count(*) AS count FROM {table_name}
          WHERE created_at >= TIMESTAMP '2024-01-29' GROUP BY ALL)"""


REFETCH_INFLATION = "\nUNION ALL ".join(
    f"""SELECT '{key}' AS dimension, {key} AS label, count(*) AS stored_rows,
        count(DISTINCT id) + count(*) - count(id) AS events, stored_rows / events AS inflation
    FROM repo_events WHERE {key} IS NOT NULL OR dimension = 'repo' GROUP BY {key}"""
    for key in ("type", "ref_type", "org", "repo")
)


def _column_profile(column: str, is_string: bool) -> str:
    blanks = f"count(*) FILTER (regexp_full_match({column}, ' *'))"
    padded = f"count(*) FILTER ({column} LIKE ' %' OR {column} LIKE '% ' OR {column} = '') - blanks"
    max_length = f"max(length({column}))::INT"
    blanks, padded, max_length = (
        (blanks, padded, max_length) if is_string else ("NULL",) * 3
    )
    return f"""SELECT '{column}' AS column_name, count(*) AS total_rows,
        count(*) - count({column}) AS "nulls", count(DISTINCT {column}) AS distinct_values,
        {blanks} AS blanks, {padded} AS padded, {max_length} AS max_length FROM repo_events"""


COLUMN_PROFILES = "\nUNION ALL ".join(
    _column_profile(c.name, c.dataType == STRING) for c in EVENT_SCHEMA
)

PAYLOAD_KEYS = f"""
SELECT CASE WHEN json_type(event, '$.type') = 'VARCHAR' THEN event->>'$.type' END AS type,
    payload_key, {json_kind("event, '/payload/' || payload_key")} AS kind, count(*) AS count,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM (SELECT fetched_at, try_cast(event_json AS JSON) AS event,
             unnest(json_keys(event, '$.payload')) AS payload_key
      FROM raw_events)
GROUP BY ALL
"""
