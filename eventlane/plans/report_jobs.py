"""Report jobs over the target table stored in a folder of project tables.

Each job takes a session and the folder holding ``activity_store.parquet``, and
returns the report of the same name as a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from eventlane.reports import approx, levels, models, navigation, ranking, similarity, tags, users, volume
from eventlane.sources.tables import activity_store


def _over_store(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    @wraps(report)
    def job(spark: SparkSession, folder: str, **params) -> DataFrame:
        return report(activity_store(spark, folder), **params)

    return job


number_of_events = _over_store(volume.number_of_events)
daily_active_users = _over_store(volume.daily_active_users)
monthly_active_users = _over_store(volume.monthly_active_users)
activity_rollup = _over_store(volume.activity_rollup)
hourly_activity_profile = _over_store(volume.hourly_activity_profile)
activity_trend = _over_store(volume.activity_trend)
daily_volume_anomalies = _over_store(volume.daily_volume_anomalies)
activity_trend_grains = _over_store(volume.activity_trend_grains)

most_active_users = _over_store(ranking.most_active_users)
most_active_companies = _over_store(ranking.most_active_companies)
most_active_countries = _over_store(ranking.most_active_countries)
top_uris_per_country = _over_store(ranking.top_uris_per_country)
top_uris_per_month = _over_store(ranking.top_uris_per_month)
top_companies_per_month = _over_store(ranking.top_companies_per_month)
top_users_per_company = _over_store(ranking.top_users_per_company)
company_distinct_users = _over_store(ranking.company_distinct_users)
country_action_mix = _over_store(ranking.country_action_mix)
user_action_profile = _over_store(ranking.user_action_profile)
country_action_cube = _over_store(ranking.country_action_cube)
uri_action_correlation = _over_store(ranking.uri_action_correlation)
checkout_funnel = _over_store(ranking.checkout_funnel)

top_tags = _over_store(tags.top_tags)
tag_cooccurrence = _over_store(tags.tag_cooccurrence)
tag_trend = _over_store(tags.tag_trend)
frequent_tag_sets = _over_store(tags.frequent_tag_sets)

user_first_last_seen = _over_store(users.user_first_last_seen)
new_vs_returning_users = _over_store(users.new_vs_returning_users)
monthly_retention_cohorts = _over_store(users.monthly_retention_cohorts)
user_activity_streaks = _over_store(users.user_activity_streaks)
user_engagement_summary = _over_store(users.user_engagement_summary)
behavior_shift = _over_store(users.behavior_shift)
inter_event_gaps = _over_store(users.inter_event_gaps)

navigation_transitions = _over_store(navigation.navigation_transitions)
action_transitions = _over_store(navigation.action_transitions)
next_uri_suggestions = _over_store(navigation.next_uri_suggestions)
frequent_paths = _over_store(navigation.frequent_paths)
sessionize_events = _over_store(navigation.sessionize_events)
session_stats = _over_store(navigation.session_stats)
entry_exit_pages = _over_store(navigation.entry_exit_pages)
uri_pagerank = _over_store(navigation.uri_pagerank)
goal_attribution = _over_store(navigation.goal_attribution)

approx_distinct_users_per_day = _over_store(approx.approx_distinct_users_per_day)
approx_company_reach = _over_store(approx.approx_company_reach)
approx_top_uris = _over_store(approx.approx_top_uris)
approx_gap_percentiles = _over_store(approx.approx_gap_percentiles)
approx_events_per_user_quantiles = _over_store(approx.approx_events_per_user_quantiles)
sample_events_by_month = _over_store(approx.sample_events_by_month)

volume_forecast = _over_store(models.volume_forecast)
user_segments = _over_store(models.user_segments)

similar_uris = _over_store(similarity.similar_uris)

activity_change_points = _over_store(levels.activity_change_points)
