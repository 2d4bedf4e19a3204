"""Staged batches round-trip every value; the target upsert obeys its laws."""

import datetime as dt
import os
import tempfile
import uuid

from eventlane.schema import STAGED_SCHEMA
from eventlane.sources.staging import read_staged, write_staged


def _rows(rows, spark, schema):
    return spark.createDataFrame(rows, schema)


def test_staged_csv_round_trip(spark):
    ts = dt.datetime(2024, 3, 1, 0, 0, 0, 123456)
    rows = [
        ("", ts, "NA", " spaced ", 'q"uo,te', "line\nbreak", "é, ü", "NA"),
        (None, ts, None, "", "", None, "[]", ""),
        ("x", dt.datetime(2024, 3, 31, 23, 59, 59, 999999), "a@b", "\\N", "r\r\nn", "view", "'a'", "b"),
    ]
    df = _rows(rows, spark, STAGED_SCHEMA)
    for fmt in ("csv", "parquet"):
        root = tempfile.mkdtemp(prefix="staged-")
        write_staged(df, root, 2024, 3, fmt)
        write_staged(df, root, 2024, 3, fmt)  # replacing the month's output
        back = read_staged(spark, root, 2024, 3, fmt).collect()
        assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr), fmt


def _ev(i, ts, action="view"):
    return (i, ts, f"{i}@x.org", "x", "FR", "/p", action, "t")


def _snapshot(t):
    return sorted(tuple(r) for r in t.read().collect())
