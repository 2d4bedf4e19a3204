"""Each report equals its reference SQL, run by DuckDB over the same tables."""


import pytest

from eventlane.reports import navigation, ranking, similarity, tags, users, volume
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck, folder

CASES = [
    (volume.number_of_events, volume.NUMBER_OF_EVENTS_SQL),
    (volume.daily_active_users, volume.DAILY_ACTIVE_USERS_SQL),
    (volume.monthly_active_users, volume.MONTHLY_ACTIVE_USERS_SQL),
    (volume.activity_rollup, volume.ACTIVITY_ROLLUP_SQL),
    (volume.hourly_activity_profile, volume.HOURLY_ACTIVITY_PROFILE_SQL),
    (volume.activity_trend, volume.ACTIVITY_TREND_SQL),
    (volume.activity_trend_grains, volume.ACTIVITY_TREND_GRAINS_SQL),
    (volume.daily_volume_anomalies, volume.DAILY_VOLUME_ANOMALIES_SQL),
    (ranking.most_active_users, ranking.MOST_ACTIVE_USERS_SQL),
    (ranking.most_active_companies, ranking.MOST_ACTIVE_COMPANIES_SQL),
    (ranking.most_active_countries, ranking.MOST_ACTIVE_COUNTRIES_SQL),
    (ranking.top_uris_per_country, ranking.TOP_URIS_PER_COUNTRY_SQL),
    (ranking.top_uris_per_month, ranking.TOP_URIS_PER_MONTH_SQL),
    (ranking.top_companies_per_month, ranking.TOP_COMPANIES_PER_MONTH_SQL),
    (ranking.top_users_per_company, ranking.TOP_USERS_PER_COMPANY_SQL),
    (ranking.company_distinct_users, ranking.COMPANY_DISTINCT_USERS_SQL),
    (ranking.country_action_mix, ranking.COUNTRY_ACTION_MIX_SQL),
    (ranking.user_action_profile, ranking.USER_ACTION_PROFILE_SQL),
    (ranking.country_action_cube, ranking.COUNTRY_ACTION_CUBE_SQL),
    (ranking.uri_action_correlation, ranking.URI_ACTION_CORRELATION_SQL),
    (ranking.checkout_funnel, ranking.CHECKOUT_FUNNEL_SQL),
    (tags.top_tags, tags.TOP_TAGS_SQL),
    (tags.tag_cooccurrence, tags.TAG_COOCCURRENCE_SQL),
    (tags.tag_trend, tags.TAG_TREND_SQL),
    (users.user_first_last_seen, users.USER_FIRST_LAST_SEEN_SQL),
    (users.new_vs_returning_users, users.NEW_VS_RETURNING_USERS_SQL),
    (users.monthly_retention_cohorts, users.MONTHLY_RETENTION_COHORTS_SQL),
    (users.user_activity_streaks, users.USER_ACTIVITY_STREAKS_SQL),
    (users.user_engagement_summary, users.USER_ENGAGEMENT_SUMMARY_SQL),
    (users.behavior_shift, users.BEHAVIOR_SHIFT_SQL),
    (users.inter_event_gaps, users.INTER_EVENT_GAPS_SQL),
    (navigation.navigation_transitions, navigation.NAVIGATION_TRANSITIONS_SQL),
    (navigation.action_transitions, navigation.ACTION_TRANSITIONS_SQL),
    (navigation.next_uri_suggestions, navigation.NEXT_URI_SUGGESTIONS_SQL),
    (navigation.frequent_paths, navigation.FREQUENT_PATHS_SQL),
    (navigation.sessionize_events, navigation.SESSIONIZE_EVENTS_SQL),
    (navigation.session_stats, navigation.SESSION_STATS_SQL),
    (navigation.entry_exit_pages, navigation.ENTRY_EXIT_PAGES_SQL),
    (navigation.goal_attribution, navigation.GOAL_ATTRIBUTION_SQL),
    (similarity.similar_uris, similarity.SIMILAR_URIS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, report, sql, data):
    path = folder(data)
    events = spark.read.parquet(f"{path}/activity_store.parquet")
    got, cols = spark_rows(report(events))
    want = duck_rows(duck(path), sql, cols)
    assert_same_rows(got, want)
