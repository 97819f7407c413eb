"""DuckDB reference queries for testing streaming job results after all input is processed."""

from forgepulse.operators.sql import WITH_FETCHES, live_panels

LIVE_PANELS = live_panels("repo_events")

BUSY_HOURS = """
SELECT repo,
    time_bucket(INTERVAL 15 MINUTE, created_at) - quarters * INTERVAL 15 MINUTE AS window_start,
    count(*) AS count, count(*) FILTER (type = 'WatchEvent') AS stars
FROM (SELECT *, unnest(range(4)) AS quarters FROM repo_events)
WHERE repo IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL HAVING count >= 20
"""

CURRENT_REFS = """
SELECT repo, ref_type, ref, type = 'CreateEvent' AS alive, created_at AS changed_at,
    actor AS changed_by
FROM repo_events
WHERE type IN ('CreateEvent', 'DeleteEvent') AND ref_type IN ('branch', 'tag')
    AND repo IS NOT NULL AND ref IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY repo, ref_type, ref ORDER BY created_at DESC, type DESC, actor) = 1
"""

HOURLY_FEED_ERRORS = f"""{WITH_FETCHES}
SELECT date_trunc('hour', fetched_at) AS hour, count(*) AS responses,
    count(*) FILTER (fault = 'rate_limited') AS rate_limited,
    count(*) FILTER (fault = 'network_error') AS network_errors,
    count(*) FILTER (fault = 'http_error') AS http_errors,
    count(*) FILTER (fault = 'bad_body') AS bad_bodies,
    count(*) FILTER (fault <> 'complete') / count(*) AS error_share
FROM responses GROUP BY ALL
"""
