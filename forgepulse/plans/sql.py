"""DuckDB reference SQL that gives tests the expected results of this package's queries."""

from forgepulse.operators.sql import (
    CONFORMED_EVENTS,
    VALIDATED_RAW_EVENTS,
    WITH_FETCHES,
    all_panels,
    utc_time,
    validation_sql,
)

_WITH_VALIDATED = f"""{WITH_FETCHES}, vetted AS ({validation_sql("elements")}
), checked AS (
    SELECT run_id, source_ord, source_repo, count AS fetched, coalesce(invalid, 0) AS invalid
    FROM fetches LEFT JOIN (SELECT run_id, source_ord, count(reject_reason) AS invalid
                            FROM vetted GROUP BY ALL) USING (run_id, source_ord)
)"""

WITH_INGESTED = f"""{_WITH_VALIDATED}, budgeted AS (
    SELECT *, sum(fetched) OVER (PARTITION BY run_id ORDER BY source_ord) - fetched < 300 AS reached
    FROM checked
), outcomes AS (
    SELECT run_id, source_ord, source_repo, fetched,
        CASE WHEN bool_or(reached AND invalid > 0) OVER earlier THEN 'aborted'
             WHEN NOT reached THEN 'over_budget'
             WHEN invalid > 0 THEN 'failed' ELSE 'stored' END AS outcome,
        if(outcome = 'stored', fetched, 0) AS rows_added
    FROM budgeted
    WINDOW earlier AS (PARTITION BY run_id ORDER BY source_ord
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), ingested AS (
    SELECT * EXCLUDE (reject_reason) FROM vetted
    SEMI JOIN (SELECT * FROM outcomes WHERE outcome = 'stored') USING (run_id, source_ord)
), exported AS (
    SELECT * FROM repo_events
    UNION ALL SELECT * EXCLUDE (run_id, source_ord, page, pos) FROM ingested
)"""

EXPORT_AFTER_INGEST = f"{WITH_INGESTED} SELECT * FROM exported"

RUN_REPORT = f"""{WITH_INGESTED}
SELECT *, sum(rows_added) OVER (PARTITION BY run_id ORDER BY source_ord)::BIGINT AS running_total
FROM outcomes
"""

VALID_EVENT_TOTALS = f"""{_WITH_VALIDATED}
SELECT *, fetched - invalid AS rows_added,
    sum(fetched - invalid) OVER (PARTITION BY run_id ORDER BY source_ord)::BIGINT AS running_total
FROM checked QUALIFY running_total - rows_added < 300
"""

BACKFILLED_EVENTS = f"""{_WITH_VALIDATED}
SELECT * EXCLUDE (reject_reason) FROM vetted WHERE reject_reason IS NULL
"""

_WITH_PAYLOADS = f"""{_WITH_VALIDATED}, loaded AS (
    SELECT * FROM vetted JOIN elements USING (run_id, source_ord, page, pos)
    JOIN (SELECT run_id, source_ord, page, fetched_at FROM accepted)
        USING (run_id, source_ord, page)
    WHERE reject_reason IS NULL
)"""

PUSHED_COMMITS = f"""{_WITH_PAYLOADS}, pushes AS (
    SELECT *, json_extract(event, '$.payload.commits[*]') AS commits FROM loaded
    WHERE type = 'PushEvent' AND id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY id ORDER BY fetched_at, run_id, source_ord, page, pos) = 1
)
SELECT id AS push_id, commit_pos, repo, actor, ref, created_at,
    if(json_type(entry, '$.message') = 'VARCHAR', entry->>'$.message', NULL) AS message,
    if(json_type(entry, '$.distinct') = 'BOOLEAN', (entry->>'$.distinct') = 'true', NULL)
        AS is_distinct
FROM (SELECT *, unnest(commits) AS entry, unnest(range(len(commits))) AS commit_pos FROM pushes)
"""

ITEM_WAITS = f"""{_WITH_PAYLOADS}, numbered AS (
    SELECT *, try_cast(value AS BIGINT) AS number FROM (
        SELECT *, json_extract(event, CASE WHEN type = 'IssuesEvent' THEN '$.payload.issue.number'
            WHEN type LIKE '%CommentEvent' THEN '$.payload.comment.thread'
            ELSE '$.payload.number' END) AS value
        FROM loaded)
    WHERE created_at IS NOT NULL AND json_type(value) LIKE '%BIGINT' AND number IS NOT NULL
), items AS (
    SELECT repo, type, number, actor AS author, created_at AS opened_at FROM numbered
    WHERE type IN ('IssuesEvent', 'PullRequestEvent') AND action = 'opened'
    QUALIFY row_number() OVER (PARTITION BY repo, type, number ORDER BY created_at, actor) = 1
), ends AS (
    SELECT items.*,
        min(created_at) FILTER (actor <> '' AND actor IS DISTINCT FROM author
            AND NOT contains(lower(actor), '[bot]') AND later.type IN ('IssueCommentEvent',
                'PullRequestReviewCommentEvent', 'PullRequestReviewEvent')) AS answered_at,
        min(created_at) FILTER (later.type = items.type AND action = 'closed') AS closed_at
    FROM items JOIN numbered AS later USING (repo, number) WHERE created_at >= opened_at
    GROUP BY ALL
)
SELECT *, date_sub('second', opened_at, answered_at) AS seconds_to_answer,
    date_sub('second', opened_at, closed_at) AS seconds_to_close
FROM ends
"""

REJECT_REASONS = (
    f"SELECT run_id, source_ord, page, pos, reject_reason FROM ({VALIDATED_RAW_EVENTS})"
)

FLAT_NESTED_EVENTS = f"""
SELECT run_id, id, type, name AS repo, actor.login AS actor,
    CASE WHEN contains(name, '/') THEN split_part(name, '/', 1) END AS org, parsed AS created_at,
    payload.action, payload.ref, payload.ref_type, TIMESTAMP '2024-01-31' AS inserted_at
FROM (SELECT *, coalesce(repo.name, source_repo) AS name, {utc_time("created_at")} AS parsed
      FROM nested_events) AS nested
WHERE nested.created_at IS NULL OR parsed IS NOT NULL
"""

WITH_GOOD_BATCHES = f"""
WITH good_batches AS (
    SELECT * EXCLUDE (reject_reason) FROM ({CONFORMED_EVENTS})
    QUALIFY count(reject_reason) OVER (PARTITION BY run_id, source_ord) = 0
)"""

APPENDED_BATCHES = f"{WITH_GOOD_BATCHES} SELECT * FROM good_batches"

EXPORT_AFTER_APPEND = f"""{WITH_GOOD_BATCHES}
SELECT * FROM repo_events UNION ALL SELECT * EXCLUDE (run_id, source_ord) FROM good_batches
"""

ALL_EVENTS = "SELECT * FROM repo_events"

ACTION_COUNTS = """
SELECT type, action, count(*) AS count, count(DISTINCT actor) AS actors
FROM repo_events WHERE action IS NOT NULL GROUP BY ALL
"""

DASHBOARD_PANELS = all_panels("repo_events")

PANELS_AFTER_INGEST = f"{WITH_INGESTED} {all_panels('exported')}"

_TIE_BREAKERS = "type, repo, actor, org, created_at, action, ref, ref_type"

DEDUPED_EVENTS = f"""
SELECT *, count(*) OVER same_id AS copies, max(inserted_at) OVER same_id AS last_inserted_at
FROM repo_events WHERE id IS NOT NULL
WINDOW same_id AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at, {_TIE_BREAKERS}) = 1
UNION ALL SELECT *, 1, inserted_at FROM repo_events WHERE id IS NULL
"""

MERGED_EVENTS = f"""
SELECT * EXCLUDE (incoming),
    CASE WHEN NOT incoming THEN 'kept'
         WHEN bool_and(incoming) OVER (PARTITION BY id) THEN 'inserted'
         ELSE 'updated' END AS change
FROM (SELECT *, false AS incoming FROM repo_events
      UNION ALL SELECT * EXCLUDE (run_id, source_ord, reject_reason), true
      FROM ({CONFORMED_EVENTS}) WHERE reject_reason IS NULL)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at DESC, incoming, {_TIE_BREAKERS}) = 1
"""

LIVE_AND_ARCHIVED_ROWS = """
SELECT repo, count(*) FILTER (NOT expired) AS live_rows, count(*) FILTER (expired) AS archived_rows,
    min(created_at) FILTER (NOT expired) AS oldest_live_at
FROM (SELECT *, coalesce(created_at < TIMESTAMP '2024-01-01', false) AS expired FROM repo_events)
GROUP BY repo
"""
