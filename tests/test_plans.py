"""Physical plans: no Python evaluation, pruned scans, top-k without a global sort."""

import pytest

from eventlane.plans import audits
from eventlane.reports import navigation, ranking, tags, users, volume
from tests.conftest import folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def store(spark):
    return spark.read.parquet(f"{folder('sf0.001')}/activity_store.parquet")


@pytest.mark.parametrize(
    "report",
    [ranking.most_active_companies, tags.top_tags, navigation.navigation_transitions, users.inter_event_gaps,
     navigation.sessionize_events, volume.activity_trend],
)
def test_no_python_evaluation(store, report):
    plan = _plan(report(store))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_top_k_is_take_ordered(store):
    plan = _plan(ranking.most_active_users(store))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(store):
    plan = _plan(ranking.most_active_companies(store))
    assert "ReadSchema: struct<company:string>" in plan


def test_raw_audit_pushes_no_whole_row_windows(spark):
    raw = spark.read.parquet(f"{folder('sf0.001')}/activity_raw.parquet")
    plan = _plan(audits.find_duplicate_ids(raw))
    # Counting per id is a (partial) aggregation, not a window over each id.
    assert "HashAggregate" in plan and "Window" not in plan


def _all_reports():
    from eventlane.reports import approx, ranking, similarity, tags, users, volume

    return [
        volume.number_of_events, volume.activity_rollup, volume.daily_volume_anomalies, volume.activity_trend,
        ranking.top_users_per_company, ranking.uri_action_correlation, ranking.country_action_cube,
        tags.tag_cooccurrence, tags.tag_trend, users.monthly_retention_cohorts, users.user_activity_streaks,
        users.behavior_shift, navigation.next_uri_suggestions, navigation.frequent_paths,
        navigation.session_stats, navigation.entry_exit_pages, similarity.similar_uris,
        approx.approx_gap_percentiles, approx.approx_distinct_users_per_day,
    ]


@pytest.mark.parametrize("report", _all_reports(), ids=lambda f: f.__name__)
def test_no_nested_loop_or_cartesian_joins(store, report):
    plan = _plan(report(store))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_audits_use_equi_joins_only(spark):
    raw = spark.read.parquet(f"{folder('sf0.001')}/activity_raw.parquet")
    files = spark.read.parquet(f"{folder('sf0.001')}/landing_files.parquet")
    for df in (audits.flag_id_collisions(raw, files), audits.file_quality_report(raw, files),
               audits.redelivery_diff(raw, files), audits.find_duplicate_ids(raw)):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_sequences_shuffle_events_once(store):
    """Window, join and sessions share one exchange of whole event rows; what else is shuffled has one row per user and day."""
    spark = store.sparkSession
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(navigation.navigation_transitions(store))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    steps = [word for line in plan.splitlines() for word in ("Exchange", "Aggregate", "Window", "Join", "FileScan") if f"{word} " in line or f"{word}(" in line]
    assert list(zip(steps, steps[1:])).count(("Exchange", "FileScan")) == 1, plan
