"""What the exact reports return, stated in DuckDB's SQL for the tests.

These statements take the direct way, with none of the splitting and pruning that the jobs need.
"""

from forgepulse.operators.sql import WITH_FETCHES


def _non_null_events_sql(*columns: str) -> str:
    present = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return f"(SELECT * FROM repo_events WHERE {present})"


FETCH_OUTCOMES = f"""{WITH_FETCHES}
SELECT first_fetched_at::DATE AS day, ending AS outcome, count(*) AS fetches,
    count(*) FILTER (attempt > 1) AS restarted, sum(count)::BIGINT AS events
FROM fetches GROUP BY ALL
"""

RUN_WAITS = f"""{WITH_FETCHES}
SELECT run_id, count(*) AS responses, count(*) FILTER (status = 403) AS limited,
    sum(CASE WHEN status IS DISTINCT FROM 403 THEN 0 WHEN rate_limit_reset IS NULL THEN 300
             ELSE greatest(rate_limit_reset - floor(epoch(fetched_at))::BIGINT, 60)
        END)::BIGINT AS limit_wait_seconds,
    sum(if(fault IS NULL, coalesce(poll_interval, 60), 0))::BIGINT AS poll_wait_seconds
FROM responses GROUP BY ALL
"""

SOURCE_STARVATION = f"""{WITH_FETCHES}, chances AS (
    SELECT s.*, r.run_id, r.started_at, own.count AS own_events,
        (SELECT coalesce(sum(count), 0) >= 300 FROM fetches f
         WHERE f.run_id = r.run_id AND f.source_ord < s.source_ord) AS starved
    FROM source_lists s
    LEFT JOIN (SELECT * FROM poll_runs SEMI JOIN feed_pages USING (run_id)) r USING (list_id)
    LEFT JOIN fetches own ON own.run_id = r.run_id AND own.source_ord = s.source_ord
)
SELECT list_id, source_ord, source_repo, count(run_id) AS runs,
    count(own_events) FILTER (NOT starved) AS admitted_runs,
    count(*) FILTER (starved) AS starved_runs,
    coalesce(sum(own_events) FILTER (starved), 0)::BIGINT AS starved_events,
    max(started_at) FILTER (NOT starved AND own_events IS NOT NULL) AS last_admitted_at
FROM chances GROUP BY ALL
"""

_WITH_FETCHED_IDS = f"""{WITH_FETCHES}, fetched AS (
    SELECT run_id, source_ord, source_repo, event->>'$.id' AS id FROM elements
    WHERE json_type(event, '$.id') = 'VARCHAR'
)"""

FETCH_OVERLAPS = f"""{_WITH_FETCHED_IDS}, chained AS (
    SELECT *, lag(run_id) OVER polls AS previous_run_id, lag(id_set) OVER polls AS previous_ids
    FROM fetches JOIN (SELECT run_id, source_ord, list(DISTINCT id) AS id_set FROM fetched
                       GROUP BY ALL) USING (run_id, source_ord)
    WINDOW polls AS (PARTITION BY source_repo ORDER BY first_fetched_at, run_id, source_ord)
)
SELECT run_id, source_ord, source_repo, len(id_set) AS ids, previous_run_id,
    if(previous_ids IS NULL, NULL, len(list_intersect(id_set, previous_ids))) AS repeated_ids,
    coalesce(repeated_ids = 0, false) AS possible_gap
FROM chained
"""

STORED_AND_MISSING_IDS = f"""{_WITH_FETCHED_IDS}
SELECT source_repo, count(DISTINCT id) AS fetched_ids,
    count(DISTINCT id) FILTER (id IN (SELECT id FROM repo_events)) AS stored_ids,
    count(DISTINCT id) FILTER (id NOT IN (SELECT id FROM {_non_null_events_sql("id")})) AS missing_ids
FROM (SELECT DISTINCT source_repo FROM feed_pages) LEFT JOIN fetched USING (source_repo)
GROUP BY source_repo
"""

REPO_FRESHNESS = """
SELECT source_repo, lists,
    max(created_at) FILTER (created_at <= TIMESTAMP '2024-01-31') AS latest_created_at,
    max(inserted_at) AS latest_inserted_at,
    CASE WHEN latest_created_at IS NULL THEN 'missing'
         WHEN latest_created_at < TIMESTAMP '2024-01-29' THEN 'stale' ELSE 'fresh' END AS state
FROM (SELECT source_repo, count(DISTINCT list_id) AS lists FROM source_lists GROUP BY ALL)
LEFT JOIN repo_events ON repo = source_repo
GROUP BY source_repo, lists
"""

INGEST_OUTAGES = """
SELECT inserted_at AS stopped_at, lead(inserted_at) OVER (ORDER BY inserted_at) AS resumed_at,
    date_sub('second', stopped_at, coalesce(resumed_at, TIMESTAMP '2024-01-31')) AS seconds
FROM repo_events WHERE inserted_at <= TIMESTAMP '2024-01-31'
QUALIFY coalesce(resumed_at, TIMESTAMP '2024-01-31') > stopped_at + INTERVAL 3 HOUR
"""

POLL_INTERVALS = """
WITH times AS (
    SELECT repo, epoch_us(min(created_at)) AS micros FROM repo_events
    WHERE created_at >= TIMESTAMP '2024-01-03' AND created_at < TIMESTAMP '2024-01-31'
        AND id IS NOT NULL
    GROUP BY repo, id
), spans AS (
    SELECT repo, lead(micros, 500) OVER (PARTITION BY repo ORDER BY micros) - micros AS micros
    FROM times
)
SELECT source_repo, count(repo) AS events, least(min(micros) // 1000000, 86400) AS interval_seconds
FROM (SELECT DISTINCT source_repo FROM source_lists) LEFT JOIN spans ON repo = source_repo
GROUP BY source_repo
"""

ACTIVITY_ROLLUP = """
SELECT CASE grouping(org, repo, type) WHEN 0 THEN 'type' WHEN 1 THEN 'repo' WHEN 3 THEN 'org'
            ELSE 'all' END AS level,
    org, repo, type, count(*) AS count, count(DISTINCT actor) AS actors,
    max(created_at) AS latest_created_at
FROM repo_events GROUP BY ROLLUP (org, repo, type) HAVING count > 0
"""

TOP_REPOS_PER_ORG = f"""
SELECT org, row_number() OVER (PARTITION BY org ORDER BY count DESC, repo)::INT AS rank, repo,
    count, count / sum(count) OVER (PARTITION BY org) AS share
FROM (SELECT org, repo, count(*) AS count FROM {_non_null_events_sql("org", "repo")} GROUP BY ALL)
QUALIFY rank <= 3
"""

TRENDING_REPOS = f"""
SELECT row_number() OVER (ORDER BY gain DESC, repo)::INT AS rank, *
FROM (SELECT repo, count(DISTINCT id) FILTER (created_at >= TIMESTAMP '2024-01-29') AS recent,
          count(DISTINCT id) FILTER (created_at < TIMESTAMP '2024-01-29') AS earlier,
          recent - earlier AS gain
      FROM {_non_null_events_sql("repo")}
      WHERE created_at >= TIMESTAMP '2024-01-27' AND created_at < TIMESTAMP '2024-01-31'
      GROUP BY repo)
WHERE gain > 0 QUALIFY rank <= 10
"""

FILLED_MINUTES = f"""
WITH used AS (
    SELECT repo, date_trunc('minute', created_at) AS minute, created_at FROM {_non_null_events_sql("repo")}
    WHERE created_at >= TIMESTAMP '2024-01-29' AND created_at < TIMESTAMP '2024-01-31'
), grid AS (
    SELECT repo,
        unnest(range(TIMESTAMP '2024-01-29', TIMESTAMP '2024-01-31', INTERVAL 1 MINUTE)) AS minute
    FROM (SELECT repo FROM used GROUP BY repo ORDER BY count(*) DESC, repo LIMIT 10)
)
SELECT *, avg(count) OVER (line ROWS 59 PRECEDING) AS moving_average,
    sum(count) OVER line::BIGINT AS running_total
FROM (SELECT repo, minute, count(created_at) AS count
      FROM grid LEFT JOIN used USING (repo, minute) GROUP BY ALL)
WINDOW line AS (PARTITION BY repo ORDER BY minute)
"""

WEEKLY_RHYTHM = f"""
SELECT *, count / sum(count) OVER (PARTITION BY org) AS share
FROM (SELECT org, isodow(created_at)::INT AS weekday, hour(created_at)::INT AS hour,
             count(*) AS count
      FROM {_non_null_events_sql("org", "created_at")} GROUP BY ALL)
"""

ACTIVITY_SPIKES = f"""
SELECT repo, hour, events, week / 168 AS baseline
FROM (SELECT *, min(hour) OVER (PARTITION BY repo) AS first_hour,
          coalesce(sum(events) OVER (PARTITION BY repo ORDER BY hour
              RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) AS week
      FROM (SELECT repo, date_trunc('hour', created_at) AS hour, count(DISTINCT id) AS events
            FROM {_non_null_events_sql("repo", "id", "created_at")} GROUP BY ALL))
WHERE events >= 10 AND events * 168 >= 10 * week AND first_hour <= hour - INTERVAL 168 HOUR
"""

ISSUE_AND_PULL_FLOW = f"""
SELECT *, sum(opened + reopened - closed) OVER (PARTITION BY repo, type ORDER BY week)::BIGINT
    AS backlog_change
FROM (SELECT repo, type, date_trunc('week', created_at)::DATE AS week,
          count(DISTINCT id) FILTER (action = 'opened') AS opened,
          count(DISTINCT id) FILTER (action = 'reopened') AS reopened,
          count(DISTINCT id) FILTER (action = 'closed') AS closed
      FROM {_non_null_events_sql("repo", "id", "created_at")}
      WHERE type IN ('IssuesEvent', 'PullRequestEvent')
          AND action IN ('opened', 'reopened', 'closed')
      GROUP BY ALL)
"""

CONTRIBUTOR_CONCENTRATION = f"""
SELECT repo, count(*) AS pushers, sum(own)::BIGINT AS pushes,
    first(actor ORDER BY own DESC, actor) AS top_actor, max(own) / sum(own) AS top_share,
    count(*) FILTER (2 * (so_far - own) <= total) AS bus_factor
FROM (SELECT *, sum(own) OVER (PARTITION BY repo ORDER BY own DESC, actor) AS so_far,
             sum(own) OVER (PARTITION BY repo) AS total
      FROM (SELECT repo, actor, count(DISTINCT id) AS own FROM {_non_null_events_sql("repo", "actor", "id")}
            WHERE type = 'PushEvent' GROUP BY ALL))
GROUP BY repo
"""

CONTRIBUTION_FUNNEL = f"""
WITH used AS {_non_null_events_sql("repo", "actor", "created_at")}, stars AS (
    SELECT repo, actor, min(created_at) AS starred_at FROM used WHERE type = 'WatchEvent'
    GROUP BY ALL
), forks AS (
    SELECT repo, actor, min(created_at) AS forked_at FROM used JOIN stars USING (repo, actor)
    WHERE type = 'ForkEvent' AND created_at >= starred_at GROUP BY ALL
), pulls AS (
    SELECT repo, actor, min(created_at) AS pulled_at FROM used JOIN forks USING (repo, actor)
    WHERE type = 'PullRequestEvent' AND action = 'opened' AND created_at >= forked_at GROUP BY ALL
)
SELECT repo, count(*) AS starred, count(forked_at) AS forked, count(pulled_at) AS contributed
FROM stars LEFT JOIN forks USING (repo, actor) LEFT JOIN pulls USING (repo, actor) GROUP BY ALL
"""

BRANCH_LIFETIMES = f"""
WITH changes AS (
    SELECT *, lead(created_at) OVER life AS next_at, lead(type) OVER life AS next_type
    FROM (SELECT DISTINCT repo, ref, type, created_at FROM {_non_null_events_sql("repo", "ref", "created_at")}
          WHERE ref_type = 'branch' AND type IN ('CreateEvent', 'DeleteEvent'))
    WINDOW life AS (PARTITION BY repo, ref ORDER BY created_at, type)
)
SELECT repo, ref, created_at, CASE WHEN next_type = 'DeleteEvent' THEN next_at END AS deleted_at,
    (epoch_us(deleted_at) - epoch_us(created_at)) // 1000000 AS lifetime_seconds,
    (SELECT count(DISTINCT id) FROM repo_events p
     WHERE p.type = 'PushEvent' AND p.repo = c.repo AND p.ref = 'refs/heads/' || c.ref
         AND p.created_at >= c.created_at AND (next_at IS NULL OR p.created_at < next_at)) AS pushes
FROM changes c WHERE type = 'CreateEvent'
"""

TAG_CADENCE = f"""
SELECT repo, count(*) AS tags, last(ref ORDER BY dated, ref) AS latest_tag,
    max(dated) AS latest_tag_at, median(gap / 1e6) AS median_gap_seconds
FROM (SELECT *,
          epoch_us(dated) - epoch_us(lag(dated) OVER (PARTITION BY repo ORDER BY dated)) AS gap
      FROM (SELECT repo, ref, min(created_at) AS dated FROM {_non_null_events_sql("repo", "ref", "created_at")}
            WHERE type = 'CreateEvent' AND ref_type = 'tag' GROUP BY ALL))
GROUP BY repo
"""

ACTOR_PROFILES = f"""
WITH used AS {_non_null_events_sql("actor", "id", "created_at")}, streaks AS (
    SELECT actor, count(*) AS days
    FROM (SELECT actor, day - row_number() OVER (PARTITION BY actor ORDER BY day)::INT AS streak
          FROM (SELECT DISTINCT actor, created_at::DATE AS day FROM used))
    GROUP BY actor, streak
), main_repos AS (
    SELECT actor, repo AS top_repo FROM used WHERE repo IS NOT NULL GROUP BY actor, repo
    QUALIFY row_number() OVER (PARTITION BY actor ORDER BY count(DISTINCT id) DESC, repo) = 1
)
SELECT actor, count(DISTINCT id) AS events, count(DISTINCT repo) AS repos,
    min(created_at) AS first_at, max(created_at) AS last_at,
    count(DISTINCT created_at::DATE) AS active_days, longest_streak, top_repo
FROM used JOIN (SELECT actor, max(days) AS longest_streak FROM streaks GROUP BY ALL) USING (actor)
LEFT JOIN main_repos USING (actor)
GROUP BY ALL
"""

ROLLING_ACTIVE_ACTORS = f"""
WITH visits AS (
    SELECT DISTINCT actor, created_at::DATE AS seen,
        min(created_at::DATE) OVER (PARTITION BY actor) AS first_seen
    FROM {_non_null_events_sql("actor", "created_at")}
)
SELECT day, count(DISTINCT actor) FILTER (seen = day) AS daily,
    count(DISTINCT actor) FILTER (seen >= day - 6) AS weekly, count(DISTINCT actor) AS monthly,
    count(*) FILTER (first_seen = day) AS newcomers
FROM (SELECT DISTINCT seen AS day FROM visits) JOIN visits ON seen BETWEEN day - 27 AND day
GROUP BY day
"""

ACTOR_SESSIONS = f"""
SELECT actor, min(created_at) AS started_at, max(created_at) AS ended_at,
    count(DISTINCT id) AS events, count(DISTINCT repo) AS repos
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY actor ORDER BY created_at) AS number
      FROM (SELECT *, created_at - INTERVAL 30 MINUTE
                          > lag(created_at) OVER (PARTITION BY actor ORDER BY created_at) AS opens
            FROM {_non_null_events_sql("actor", "id", "created_at")}))
GROUP BY actor, number
"""

ACTOR_RETENTION = f"""
WITH visits AS (
    SELECT actor, week, min(week) OVER (PARTITION BY actor) AS cohort_week
    FROM (SELECT DISTINCT actor, date_trunc('week', created_at)::DATE AS week
          FROM {_non_null_events_sql("actor", "created_at")})
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, count(*) AS active,
    cohort_size, count(*) / cohort_size AS retention
FROM visits JOIN (SELECT cohort_week, count(DISTINCT actor) AS cohort_size FROM visits
                  GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, week_offset, cohort_size
"""

_HUMAN_EVENTS = f"{_non_null_events_sql('repo')} WHERE actor <> '' AND NOT contains(lower(actor), '[bot]')"

_WITH_OVERLAPS = f"""
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY repo) AS people
    FROM (SELECT DISTINCT repo, actor FROM {_HUMAN_EVENTS})
), overlapping AS (
    SELECT a.repo, b.repo AS related_repo, count(*) AS shared, least(a.people, b.people) AS fewest,
        count(*) / (a.people + b.people - count(*)) AS jaccard
    FROM audiences a JOIN audiences b ON a.actor = b.actor AND a.repo <> b.repo
    GROUP BY a.repo, b.repo, a.people, b.people
)"""

RELATED_REPOS = f"""{_WITH_OVERLAPS}
SELECT repo, row_number() OVER (PARTITION BY repo ORDER BY jaccard DESC, related_repo)::INT AS rank,
    related_repo, shared, jaccard
FROM overlapping WHERE shared >= 2 QUALIFY rank <= 5
"""

SIMILAR_REPOS = f"""{_WITH_OVERLAPS}
SELECT repo AS repo_a, related_repo AS repo_b, jaccard
FROM overlapping WHERE repo < related_repo AND fewest >= 5 AND jaccard >= 0.3::DOUBLE
"""

COORDINATED_STARS = f"""
WITH stars AS (
    SELECT repo, actor, min(created_at) AS dated FROM {_non_null_events_sql("repo", "actor", "created_at")}
    WHERE type = 'WatchEvent' GROUP BY ALL
)
SELECT a.actor AS actor_a, b.actor AS actor_b, count(*) AS repos
FROM stars a JOIN stars b ON a.repo = b.repo AND a.actor < b.actor
WHERE abs(epoch_us(a.dated) - epoch_us(b.dated)) <= 900000000
GROUP BY ALL HAVING repos >= 3
"""


def _with_components(rows: str, via: str) -> str:
    """`used` rows, and `components` that give each repository the least name linked to it."""
    return f"""
    WITH RECURSIVE used AS (SELECT * FROM {rows}), links AS (
        SELECT DISTINCT a.repo, b.repo AS other
        FROM (SELECT DISTINCT repo, {via} FROM used) a
        JOIN (SELECT DISTINCT repo, {via} FROM used) b USING ({via})
    ), reached AS (
        SELECT DISTINCT repo, repo AS origin FROM used
        UNION SELECT other, origin FROM reached JOIN links USING (repo) WHERE origin < other
    ), components AS (SELECT repo, min(origin) AS component FROM reached GROUP BY ALL)"""


CURRENT_NAMES = f"""{_with_components(_non_null_events_sql("repo"), "id")}
SELECT repo, current_repo, names, events
FROM components JOIN (
    SELECT component, first(repo ORDER BY inserted_at DESC NULLS LAST, repo) AS current_repo,
        count(DISTINCT repo) AS names, count(DISTINCT id) AS events
    FROM used JOIN components USING (repo) GROUP BY component) USING (component)
"""

ECOSYSTEMS = f"""{_with_components(_HUMAN_EVENTS + " AND type = 'PushEvent'", "actor")}
SELECT repo, component AS ecosystem, repos, people
FROM components JOIN (
    SELECT component, count(DISTINCT repo) AS repos, count(DISTINCT actor) AS people
    FROM used JOIN components USING (repo) GROUP BY component) USING (component)
"""

PAGE_RANKS = f"""
WITH RECURSIVE acts AS (
    SELECT DISTINCT 'p' || actor AS person, 'r' || repo AS repo FROM {_HUMAN_EVENTS}
), edges AS (
    SELECT *, count(*) OVER (PARTITION BY node) AS degree, count(DISTINCT node) OVER () AS nodes
    FROM (SELECT person AS node, repo AS other FROM acts UNION ALL SELECT repo, person FROM acts)
), scores AS (
    SELECT DISTINCT 0 AS step, node, degree AS people, 1 / nodes AS score FROM edges
    UNION ALL
    SELECT step + 1, other, count(*), 0.15::DOUBLE / nodes + 0.85::DOUBLE * sum(score / degree)
    FROM scores JOIN edges USING (node) WHERE step < 20 GROUP BY step, other, nodes
)
SELECT node[2:] AS repo, people, score FROM scores WHERE step = 20 AND node LIKE 'r%'
"""
