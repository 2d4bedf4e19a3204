"""Results do not depend on row order or on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from eventlane.plans import audits
from eventlane.reports import navigation, ranking, users
from tests.conftest import folder


@pytest.mark.parametrize(
    "report",
    [navigation.sessionize_events, navigation.frequent_paths, users.inter_event_gaps, ranking.top_users_per_company],
)
def test_reports_ignore_partitioning(spark, report):
    events = spark.read.parquet(f"{folder('odd')}/activity_store.parquet")
    shuffled = events.orderBy(F.rand(5)).repartition(13)
    a = sorted(map(tuple, report(events).collect()))
    b = sorted(map(tuple, report(shuffled).collect()))
    assert a == b


def test_collision_flags_ignore_partitioning(spark):
    raw = spark.read.parquet(f"{folder('odd')}/activity_raw.parquet")
    files = spark.read.parquet(f"{folder('odd')}/landing_files.parquet")
    a = sorted(map(tuple, audits.flag_id_collisions(raw, files).collect()))
    b = sorted(map(tuple, audits.flag_id_collisions(raw.orderBy(F.rand(3)).repartition(7), files).collect()))
    assert a == b
