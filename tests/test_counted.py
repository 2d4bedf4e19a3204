"""Stored event counts follow the target through loads.  All events are made up for the test."""

import datetime as dt
import tempfile
import uuid

import pytest

from eventlane.schema import TARGET_SCHEMA
from eventlane.sources.counted import CountedTable, count_events

DAY = dt.datetime(2024, 1, 31, 23)


def event(number, days=0, user="a", company="x"):
    return (f"id{number}", DAY + dt.timedelta(days=days), f"{user}@{company}.org", company, "FR", "/p", "view", "t")


@pytest.fixture
def table(spark):
    base = tempfile.mkdtemp(prefix="counted-")
    table = CountedTable(spark, f"t_{uuid.uuid4().hex[:8]}", f"{base}/t", f"{base}/counts").create()
    table.append(spark.createDataFrame([event(1), event(2), event(3, 1, "b"), event(4, 0, "c", "y")], TARGET_SCHEMA))
    return table


def both(table):
    stored, fresh = (sorted(map(tuple, df.collect())) for df in (table.event_counts(), count_events(table.read())))
    assert stored == fresh
    return stored


def test_counts_follow_replaced_moved_and_repeated_rows(spark, table):
    before = both(table)
    batch = spark.createDataFrame([event(2, 2, "b", "z"), event(4, 0, "c", "y"), event(5, 1)], TARGET_SCHEMA)
    table.upsert(batch)
    after = both(table)
    assert after != before and ("user", "b@z.org", 1) in after
    table.upsert(batch)
    assert both(table) == after
    table.upsert(batch.limit(0))
    assert both(table) == after
    # The last row of a company leaves no item behind.
    table.upsert(spark.createDataFrame([event(4, 0, "c", "x")], TARGET_SCHEMA))
    assert not [r for r in both(table) if r[1] == "y"]


def test_the_target_is_not_counted_again(table, monkeypatch):
    monkeypatch.setattr(CountedTable, "_count_all", None)
    monkeypatch.setattr(CountedTable, "append", None)
    table.upsert(table.read().limit(1))
    assert sum(r[2] for r in both(table) if r[0] == "day") == 4
