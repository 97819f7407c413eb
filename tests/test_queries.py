"""Compare every query that has a SQL equivalent with DuckDB on realistic, edge-case and empty tables."""

import pytest

from forgepulse.analytics import queries as analytics
from forgepulse.analytics import sql as analytics_sql
from forgepulse.operators import queries as operators
from forgepulse.operators import sql as operators_sql
from forgepulse.plans import queries as plans
from forgepulse.plans import sql as plans_sql
from forgepulse.streaming import queries as streaming
from forgepulse.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql

EXPECTED_SQL = {
    operators.accept_pages: operators_sql.ACCEPTED_PAGES,
    operators.source_counts: operators_sql.SOURCE_COUNTS,
    operators.running_totals: operators_sql.RUNNING_TOTALS,
    operators.run_budget: operators_sql.ADMITTED_FETCHES,
    operators.apply_run_budget: operators_sql.EVENTS_WITHIN_BUDGET,
    operators.normalize_events: operators_sql.FLAT_RAW_EVENTS,
    operators.resolve_repo: operators_sql.RESOLVED_REPOS,
    operators.repo_owner: operators_sql.REPO_OWNERS,
    operators.conform_events: operators_sql.CONFORMED_EVENTS,
    operators.stamp_ingest_time: operators_sql.STAMPED_BATCHES,
    operators.drop_null_keys: operators_sql.ROWS_WITH_REF_TYPE,
    operators.event_type_counts: operators_sql.EVENT_TYPE_COUNTS,
    operators.ref_type_counts: operators_sql.REF_TYPE_COUNTS,
    operators.ref_type_shares: operators_sql.REF_TYPE_SHARES,
    operators.top_orgs: operators_sql.TOP_ORGS,
    operators.top_repos: operators_sql.TOP_REPOS,
    operators.events_per_minute: operators_sql.EVENTS_PER_MINUTE,
    operators.recent_events: operators_sql.RECENT_EVENTS,
    operators.latest_event_time: operators_sql.LATEST_EVENT_TIME,
    operators.refetch_inflation: operators_sql.REFETCH_INFLATION,
    operators.profile_events: operators_sql.COLUMN_PROFILES,
    operators.payload_key_profile: operators_sql.PAYLOAD_KEYS,
    plans.ingest_feed: plans_sql.EXPORT_AFTER_INGEST,
    plans.ingest_run_report: plans_sql.RUN_REPORT,
    plans.ingest_valid_events: plans_sql.VALID_EVENT_TOTALS,
    plans.extract_commits: plans_sql.PUSHED_COMMITS,
    plans.time_to_close: plans_sql.ITEM_WAITS,
    plans.backfill_feed: plans_sql.BACKFILLED_EVENTS,
    plans.validate_events: plans_sql.REJECT_REASONS,
    plans.normalize_nested_events: plans_sql.FLAT_NESTED_EVENTS,
    plans.append_events: plans_sql.APPENDED_BATCHES,
    plans.append_and_export: plans_sql.EXPORT_AFTER_APPEND,
    plans.scan_events: plans_sql.ALL_EVENTS,
    plans.query_snapshot: plans_sql.ACTION_COUNTS,
    plans.dashboard_refresh: plans_sql.DASHBOARD_PANELS,
    plans.feed_to_dashboard: plans_sql.PANELS_AFTER_INGEST,
    plans.dedupe_events: plans_sql.DEDUPED_EVENTS,
    plans.merge_events: plans_sql.MERGED_EVENTS,
    plans.expire_old_events: plans_sql.LIVE_AND_ARCHIVED_ROWS,
    analytics.fetch_outcomes: analytics_sql.FETCH_OUTCOMES,
    analytics.rate_limit_waits: analytics_sql.RUN_WAITS,
    analytics.source_starvation: analytics_sql.SOURCE_STARVATION,
    analytics.feed_gaps: analytics_sql.FETCH_OVERLAPS,
    analytics.reconcile_feed: analytics_sql.STORED_AND_MISSING_IDS,
    analytics.repo_freshness: analytics_sql.REPO_FRESHNESS,
    analytics.ingest_outages: analytics_sql.INGEST_OUTAGES,
    analytics.poll_intervals: analytics_sql.POLL_INTERVALS,
    analytics.activity_rollup: analytics_sql.ACTIVITY_ROLLUP,
    analytics.top_repos_per_org: analytics_sql.TOP_REPOS_PER_ORG,
    analytics.trending_repos: analytics_sql.TRENDING_REPOS,
    analytics.minute_series_filled: analytics_sql.FILLED_MINUTES,
    analytics.weekly_rhythm: analytics_sql.WEEKLY_RHYTHM,
    analytics.activity_spikes: analytics_sql.ACTIVITY_SPIKES,
    analytics.issue_and_pull_flow: analytics_sql.ISSUE_AND_PULL_FLOW,
    analytics.contributor_concentration: analytics_sql.CONTRIBUTOR_CONCENTRATION,
    analytics.contribution_funnel: analytics_sql.CONTRIBUTION_FUNNEL,
    analytics.branch_lifetimes: analytics_sql.BRANCH_LIFETIMES,
    analytics.tag_cadence: analytics_sql.TAG_CADENCE,
    analytics.actor_profiles: analytics_sql.ACTOR_PROFILES,
    analytics.rolling_active_actors: analytics_sql.ROLLING_ACTIVE_ACTORS,
    analytics.actor_sessions: analytics_sql.ACTOR_SESSIONS,
    analytics.actor_retention: analytics_sql.ACTOR_RETENTION,
    analytics.related_repos: analytics_sql.RELATED_REPOS,
    analytics.similar_repos: analytics_sql.SIMILAR_REPOS,
    analytics.coordinated_stars: analytics_sql.COORDINATED_STARS,
    analytics.resolve_renamed_repos: analytics_sql.CURRENT_NAMES,
    analytics.repo_ecosystems: analytics_sql.ECOSYSTEMS,
    analytics.repo_influence: analytics_sql.PAGE_RANKS,
    streaming.stream_ingest: plans_sql.RUN_REPORT,
    streaming.live_summaries: streaming_sql.LIVE_PANELS,
    streaming.live_dashboard: streaming_sql.LIVE_PANELS,
    streaming.live_events_per_minute: operators_sql.EVENTS_PER_MINUTE,
    streaming.live_busy_repos: streaming_sql.BUSY_HOURS,
    streaming.live_ref_state: streaming_sql.CURRENT_REFS,
    streaming.live_feed_errors: streaming_sql.HOURLY_FEED_ERRORS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query, any_data):
    assert_matches_sql(query(spark, any_data), any_data, EXPECTED_SQL[query])


def test_explode_pages_matches_reference_sql_excluding_event_json(spark, any_data):
    elements = operators.explode_pages(spark, any_data).drop("event_json")
    assert_matches_sql(elements, any_data, operators_sql.PAGE_ELEMENTS)
